"""Bronze layer: rank the feed into daily snapshots, and serialise and parse their JSON envelopes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from market_lake import schemas
from market_lake.functions.numbers import nan_to_null
from market_lake.functions.times import (
    date_partition_path,
    day_of_object_key,
    parse_instant,
    utc_day,
)
from market_lake.operators.days import filter_by_run_dates
from market_lake.operators.joins import broadcast_if_small
from market_lake.operators.ordering import (
    last_per_group,
    add_row_numbers,
    top_per_group,
)
from market_lake.schemas import LONG, STRING

PAGE_SIZE = 50
# A daily page of this many ids is about 1 MB a year, so it can be broadcast without a size check.
_SMALL_PAGE = 100

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_READ_OPTIONS = {"allowSingleQuotes": "false"}


def quotes_fetched_on(quotes: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter quotes to the given UTC days, pushing a ``fetched_at`` range down to the Parquet scan."""
    if days:
        start, end = (
            F.expr(f"TIMESTAMP'{day.isoformat()}T00:00:00Z'")
            for day in (min(days), max(days) + timedelta(days=1))
        )
        quotes = quotes.filter(
            (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
        )
    return filter_by_run_dates(
        quotes.withColumn("run_date", utc_day("fetched_at")), days
    ).drop("run_date")


def ranked_snapshots(
    quotes: DataFrame, page_size: int = PAGE_SIZE, page: int | None = 1
) -> DataFrame:
    """Rank the latest quote per coin and day by descending market cap, and paginate the result.

    Returns ``run_date``, ``page`` (1-based), ``pos`` (0-based within the page) and the ``record``.
    With ``page=None`` all pages are kept. Rows that share a ``quote_id`` must be exact duplicates.
    """
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("page_size and page must be at least 1")
    fields = [
        name for name in quotes.columns if name not in schemas.DELIVERY_METADATA.names
    ]
    by_market_cap = [nan_to_null("market_cap").desc_nulls_last(), "id"]
    if page is None:
        ranked = add_row_numbers(
            _latest_daily_quotes(quotes), ["run_date"], by_market_cap, "_rank"
        )
    else:
        # One page is a tiny fraction of the feed, so rank on four columns and join back for the rest.
        candidates = _latest_daily_quotes(
            quotes.select(*schemas.DELIVERY_METADATA.names, "id", "market_cap")
        )
        ranks = top_per_group(
            candidates, ["run_date"], by_market_cap, page * page_size, "_rank"
        )
        ranks = ranks.filter(F.col("_rank") > (page - 1) * page_size)
        ranks = ranks.select("quote_id", "run_date", "_rank")
        rank_lookup = (
            F.broadcast(ranks)
            if page_size <= _SMALL_PAGE
            else broadcast_if_small(ranks)
        )
        ranked = quotes.join(rank_lookup, "quote_id").dropDuplicates(["quote_id"])
    offset = F.col("_rank") - 1
    return ranked.select(
        "run_date",
        (F.floor(offset / page_size) + 1).alias("page"),
        (offset % page_size).alias("pos"),
        F.struct(*fields).alias("record"),
    )


def _latest_daily_quotes(quotes: DataFrame) -> DataFrame:
    dated = quotes.filter(F.col("id").isNotNull()).withColumn(
        "run_date", utc_day("fetched_at")
    )
    return last_per_group(dated, ["run_date", "id"], ["fetched_at", "quote_id"])


def collection_start_times(quotes: DataFrame) -> DataFrame:
    """Return the earliest fetch time of each ``run_date`` as ``collected_at``."""
    by_day = quotes.groupBy(utc_day("fetched_at").alias("run_date"))
    return by_day.agg(F.min("fetched_at").alias("collected_at"))


def pack_envelopes(
    quotes: DataFrame,
    start_times: DataFrame,
    page_size: int = PAGE_SIZE,
    page: int | None = 1,
    source: str = "market_quotes",
    currency: str = "usd",
) -> DataFrame:
    """Build one JSON document per day and page, with its records unchanged and in rank order.

    ``start_times`` is ``collection_start_times(quotes)``. A single page is named ``raw.json``; with
    ``page=None``, names start at ``raw-000001.json``. Nulls are written explicitly; NaN and infinities
    become strings to keep the JSON valid.
    """
    pages = (
        ranked_snapshots(quotes, page_size, page)
        .groupBy("run_date", "page")
        .agg(
            F.count("*").alias("record_count"),
            F.collect_list(F.struct("pos", "record")).alias("records"),
        )
    )
    records = F.array_sort(
        "records", lambda a, b: F.signum(a["pos"] - b["pos"]).cast("int")
    )
    envelope = F.struct(
        "collected_at",
        F.lit(source).alias("source"),
        F.lit(currency).alias("vs_currency"),
        F.col("record_count").alias("count"),
        records["record"].alias("data"),
    )
    file_name = (
        F.format_string("/raw-%06d.json", "page")
        if page is None
        else F.lit("/raw.json")
    )
    return pages.join(F.broadcast(start_times), "run_date").select(
        "run_date",
        F.concat(date_partition_path(F.col("run_date")), file_name).alias("object_key"),
        "record_count",
        F.to_json(envelope, _WRITE_OPTIONS).alias("body"),
    )


def parse_typed_envelopes(
    documents: DataFrame, record_schema: StructType = schemas.FULL_RECORD
) -> DataFrame:
    """Parse documents written by ``pack_envelopes`` back into typed records."""
    schema = schemas.columns(
        collected_at=STRING,
        source=STRING,
        vs_currency=STRING,
        count=LONG,
        data=ArrayType(record_schema),
    )
    parsed = documents.withColumn("envelope", F.from_json("body", schema))
    return parsed.select(
        "run_date",
        "object_key",
        F.regexp_extract("object_key", r"-(\d+)\.json$", 1)
        .try_cast("long")
        .alias("page"),
        F.col("envelope.collected_at").alias("collected_at"),
        "envelope.source",
        "envelope.vs_currency",
        F.col("envelope.count").alias("record_count"),
        "envelope.data",
    ).withColumn("collected_at", parse_instant(F.col("collected_at")))


def with_run_date(
    envelopes: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Add ``run_date`` from each object key's date partition path, dropping keys without one."""
    if days:
        # Keys sort by day, so this range lets the Parquet scan skip the other days' row groups.
        first, last = (
            day.isoformat().replace("-", "/") for day in (min(days), max(days))
        )
        envelopes = envelopes.filter(F.col("object_key").between(first, last + "0"))
    dated = envelopes.withColumn("run_date", day_of_object_key("object_key"))
    return (
        dated.filter(F.col("run_date").isNotNull())
        if days is None
        else filter_by_run_dates(dated, days)
    )


def latest_documents(
    envelopes: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the latest write of each date-partitioned object key."""
    return deduplicate_writes(
        with_run_date(envelopes, days), "envelope_id", F.max("envelope_id")
    )


def original_documents(
    envelopes: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the first write of each date-partitioned object key."""
    return deduplicate_writes(
        with_run_date(envelopes, days), "envelope_id", F.min("envelope_id")
    )


def deduplicate_writes(writes: DataFrame, id_col: str, id_agg: Column) -> DataFrame:
    """For each object key, keep the write whose ``id_col`` equals the aggregate ``id_agg``.

    Few keys have multiple writes, so a broadcast join normally avoids shuffling the bodies.
    """
    selected_ids = writes.groupBy("object_key").agg(
        F.when(F.count("*") > 1, id_agg).alias("chosen")
    )
    duplicate_keys = broadcast_if_small(
        selected_ids.filter(F.col("chosen").isNotNull())
    )
    should_keep = F.col("chosen").isNull() | (F.col("chosen") == F.col(id_col))
    return (
        writes.join(duplicate_keys, "object_key", "left")
        .filter(should_keep)
        .select(writes.columns)
    )


def find_corrected_days(envelopes: DataFrame) -> DataFrame:
    """Return the run dates on which any object key's latest body differs from its first."""
    # Compare digests to avoid shuffling the bodies.
    digest = F.sha2("body", 256)
    changed = F.min_by(digest, "envelope_id") != F.max_by(digest, "envelope_id")
    keys = (
        with_run_date(envelopes)
        .groupBy("run_date", "object_key")
        .agg(changed.alias("changed"))
    )
    return keys.filter("changed").select("run_date").distinct()


def parse_envelopes(documents: DataFrame, value_type: str = "string") -> DataFrame:
    """Replace ``body`` with ``collected_at``, ``declared_count`` and ``records``, all untyped.

    Records are maps, because a struct could neither distinguish missing fields from nulls nor preserve
    numbers sent as strings. ``records`` is null unless the body is JSON with a ``data`` array.
    """
    record_type = f"map<string, {value_type}>"
    # A scalar among the records fails the first parse. Only then fall back to per-record parsing.
    fallback_records = F.transform(
        _parse_body("string")["envelope"]["data"],
        lambda text: F.from_json(text, record_type, _READ_OPTIONS),
    )
    records = F.when(
        F.col("parsed.complete"), F.coalesce("parsed.envelope.data", fallback_records)
    )
    return documents.withColumn("parsed", _parse_body(record_type)).select(
        *(column for column in documents.columns if column != "body"),
        "parsed.envelope.collected_at",
        F.col("parsed.envelope.count").alias("declared_count"),
        records.alias("records"),
    )


def _parse_body(record_type: str) -> Column:
    """Parse the body inside a wrapper object, since ``from_json`` alone ignores trailing content."""
    wrapped = F.concat(F.lit('{"envelope":'), "body", F.lit(',"complete":true}'))
    envelope = (
        f"struct<collected_at: string, count: string, data: array<{record_type}>>"
    )
    return F.from_json(wrapped, f"envelope {envelope}, complete boolean", _READ_OPTIONS)


def explode_records(documents: DataFrame, value_type: str = "string") -> DataFrame:
    """Return one row per record, in document order, with a 0-based ``record_index``.

    A document that is empty or not ``readable`` yields one row with a null index instead.
    """
    return parse_envelopes(documents, value_type).select(
        "run_date",
        "envelope_id",
        "object_key",
        F.col("records").isNotNull().alias("readable"),
        F.posexplode_outer("records").alias("record_index", "record"),
    )
