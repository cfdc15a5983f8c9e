"""Silver layer: typed, cleaned records and data quality checks for each daily batch."""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.numbers import parse_number, parse_whole_number
from market_lake.functions.text import normalize_symbol
from market_lake.functions.times import parse_instant
from market_lake.operators.bronze import explode_records
from market_lake.operators.days import fill_calendar
from market_lake.operators.ordering import add_running_totals

REQUIRED_FIELDS = schemas.RECORD.names
NUMERIC_FIELDS = [
    field.name for field in schemas.RECORD if field.dataType != schemas.STRING
]
_FEW_DOCUMENTS = 200_000


def typed_columns(record: Column) -> dict[str, Column]:
    """Parse a raw record into the twelve Silver columns. Unparseable values become null."""
    return {
        "coin_id": record["id"],
        "symbol": normalize_symbol(record["symbol"]),
        "name": record["name"],
        "current_price": parse_number(record["current_price"]),
        "market_cap": parse_number(record["market_cap"]),
        "market_cap_rank": parse_whole_number(record["market_cap_rank"]),
        "total_volume": parse_number(record["total_volume"]),
        "high_24h": parse_number(record["high_24h"]),
        "low_24h": parse_number(record["low_24h"]),
        "price_change_24h": parse_number(record["price_change_24h"]),
        "price_change_pct_24h": parse_number(record["price_change_percentage_24h"]),
        "collected_at": parse_instant(record["last_updated"]),
    }


def drop_reason() -> Column:
    """Return the reason for dropping an incomplete typed record, or null if it is kept."""
    return (
        F.when(F.col("coin_id").isNull(), "no_id")
        .when(F.col("current_price").isNull(), "no_price")
        .when(F.col("market_cap").isNull(), "no_market_cap")
    )


def clean_records(documents: DataFrame) -> DataFrame:
    """Convert documents to typed records, parsing each body once and without a shuffle.

    Dropped records are retained with ``kept`` false, and each empty or unparseable document yields one
    row with a null ``record_index``, so ``compute_batch_checks`` and ``silver_rows`` can share the result.
    """
    record = F.col("record")
    has_timestamp = F.coalesce(record["last_updated"], F.lit("")) != ""
    return (
        explode_records(documents)
        .withColumns(typed_columns(record))
        .select(
            "run_date",
            "object_key",
            "record_index",
            *schemas.CLEAN_QUOTE.names,
            "readable",
            drop_reason().isNull().alias("kept"),
            (has_timestamp & F.col("collected_at").isNull()).alias("bad_time"),
            _field_presence_bitmask(record).alias("field_bits"),
        )
    )


def silver_rows(cleaned: DataFrame, documents_per_day: Collection[int]) -> DataFrame:
    """Return the kept rows of materialized ``clean_records`` output, with ``pos`` in daily feed order.

    ``pos`` is the record's index plus the record count of the day's earlier documents. Only per-document
    counts are sorted; the number of documents determines how those counts are summed and joined.
    """
    records = cleaned.filter("kept").withColumn(
        "pos", F.col("record_index").cast("long")
    )
    if max(documents_per_day, default=0) > 1:
        record_counts = cleaned.groupBy("run_date", "object_key").agg(
            F.count("record_index").alias("size")
        )
        if sum(documents_per_day) <= _FEW_DOCUMENTS:
            feed_window = Window.partitionBy("run_date").orderBy("object_key")
            end_offsets = F.broadcast(
                record_counts.withColumn("end", F.sum("size").over(feed_window))
            )
        else:
            end_offsets = add_running_totals(
                record_counts, ["run_date"], ["object_key"], {"end": F.col("size")}
            )
        pos = F.col("pos") + F.col("end") - F.col("size")
        records = records.join(end_offsets, ["run_date", "object_key"]).withColumn(
            "pos", pos
        )
    return records.select(schemas.SILVER.names)


def compute_batch_checks(cleaned: DataFrame, every_day: bool = False) -> DataFrame:
    """Count kept records, dropped records and rule violations per day of ``clean_records`` output.

    A day without records reports all fields as missing. With ``every_day``, intervening days without
    documents are included and reported the same way.
    """
    is_kept = F.col("kept")
    counts = cleaned.groupBy("run_date").agg(
        F.count_if(F.coalesce("record_index", F.lit(0)) == 0).alias("documents"),
        F.count_if(~F.col("readable")).alias("unreadable_documents"),
        F.bit_or("field_bits").alias("missing_fields"),
        F.count_if(F.col("record_index").isNotNull() & ~is_kept).alias(
            "dropped_records"
        ),
        F.count_if(is_kept & F.col("bad_time")).alias("unreadable_times"),
        *_rule_counts(is_kept),
    )
    if every_day:
        counts = fill_calendar(counts)
    return counts.withColumn("missing_fields", _missing_fields(F.col("missing_fields")))


def build_validation_report(silver: DataFrame) -> DataFrame:
    """Apply the batch rules to each calendar day of stored Silver data and report its first failure."""
    counts = fill_calendar(silver.groupBy("run_date").agg(*_rule_counts(F.lit(True))))
    return counts.withColumn(
        "first_failure",
        F.when(F.col("row_count") == 0, "empty")
        .when(F.col("repeated_coins") > 0, "repeated_coin")
        .when(F.col("bad_prices") > 0, "price")
        .when(F.col("bad_market_caps") > 0, "market_cap")
        .when(F.col("null_ranks") > 0, "rank"),
    )


def _rule_counts(row_filter: Column) -> list[Column]:
    price = F.col("current_price")
    market_cap = F.col("market_cap")
    distinct_coin_count = F.count_distinct(F.when(row_filter, F.col("coin_id")))
    return [
        F.count_if(row_filter).alias("row_count"),
        (F.count_if(row_filter) - distinct_coin_count).alias("repeated_coins"),
        F.count_if(row_filter & (F.isnan(price) | (price <= 0))).alias("bad_prices"),
        F.count_if(row_filter & (F.isnan(market_cap) | (market_cap < 0))).alias(
            "bad_market_caps"
        ),
        F.count_if(row_filter & F.col("market_cap_rank").isNull()).alias("null_ranks"),
    ]


def _field_presence_bitmask(record: Column) -> Column:
    """Build a bitmask of the required fields present in a record, even if null. Requires typed columns."""
    # A non-null parsed value implies the field exists, so most records skip the map key lookup.
    bits = (
        F.when(
            F.col(column).isNotNull() | F.map_contains_key(record, name), 1 << index
        ).otherwise(0)
        for index, (name, column) in enumerate(
            zip(REQUIRED_FIELDS, schemas.CLEAN_QUOTE.names)
        )
    )
    return reduce(operator.add, bits)


def _missing_fields(bits: Column) -> Column:
    return F.filter(F.lit(REQUIRED_FIELDS), lambda _, index: F.getbit(bits, index) == 0)
