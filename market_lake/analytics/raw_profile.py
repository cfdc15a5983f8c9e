"""Data profiling for raw documents: ingestion summaries, schema drift and data lost in cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.functions.numbers import parse_number, parse_whole_number
from market_lake.functions.times import day_of_object_key, parse_instant
from market_lake.operators.bronze import parse_envelopes, explode_records
from market_lake.operators.silver import (
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    drop_reason,
    typed_columns,
)
from market_lake.sources.scratch import materialize

_VALUE_TYPES = ("numbers", "numeric_text", "missing", "junk")


def envelope_summary(envelopes: DataFrame) -> DataFrame:
    """Summarize each envelope: collection time, declared and actual record counts, and first coin."""
    is_readable = F.col("records").isNotNull()
    first_record = F.get("records", 0)
    # Summarize before the join to avoid shuffling the payloads.
    summaries = parse_envelopes(envelopes).select(
        "envelope_id",
        day_of_object_key("object_key").alias("run_date"),
        is_readable.alias("readable"),
        F.when(is_readable, parse_instant(F.col("collected_at"))).alias("collected_at"),
        F.when(is_readable, parse_whole_number(F.col("declared_count"))).alias(
            "declared_count"
        ),
        F.array_size("records").cast("long").alias("record_count"),
        first_record["name"].alias("first_name"),
        parse_number(first_record["current_price"]).alias("first_price"),
    )
    latest_envelopes = envelopes.groupBy("object_key").agg(
        F.max("envelope_id").alias("envelope_id")
    )
    return summaries.join(latest_envelopes, "envelope_id", "left").select(
        "envelope_id",
        "run_date",
        F.col("object_key").isNotNull().alias("is_current"),
        *summaries.columns[2:],
    )


def field_presence(documents: DataFrame) -> DataFrame:
    """Count, per day and field, the records that contain the field and those where it is null.

    Required fields are always included, so a field dropped from the feed is reported as missing.
    """
    fields = explode_records(documents).select(
        "run_date",
        "readable",
        "record_index",
        F.posexplode_outer("record").alias("field_index", "field", "value"),
    )
    is_record_start = F.col("record_index").isNotNull() & (
        F.coalesce("field_index", F.lit(0)) == 0
    )
    field_counts = fields.groupBy("run_date", "field").agg(
        F.bool_or("readable").alias("readable"),
        F.count_if(is_record_start).alias("opened"),
        F.count("*").alias("present"),
        F.count_if(F.col("value").isNull()).alias("explicit_nulls"),
    )
    field_counts = materialize(field_counts.filter("readable"))
    daily_counts = field_counts.groupBy("run_date").agg(
        F.sum("opened").alias("records")
    )
    required_fields = daily_counts.select(
        "run_date", F.explode(F.lit(REQUIRED_FIELDS)).alias("field")
    )
    is_required = F.col("field").isin(REQUIRED_FIELDS)
    return (
        field_counts.filter(F.col("field").isNotNull())
        .join(required_fields, ["run_date", "field"], "full")
        .fillna(0, ["present", "explicit_nulls"])
        .join(F.broadcast(daily_counts), "run_date")
        .select(
            "run_date",
            "field",
            "records",
            "present",
            "explicit_nulls",
            is_required.alias("is_required"),
            (is_required & (F.col("present") == 0)).alias("is_missing"),
        )
    )


def coercion_report(documents: DataFrame) -> DataFrame:
    """Count numbers, numeric strings, missing values and invalid values per day and numeric field."""
    records = explode_records(documents, "variant").filter(
        F.col("record_index").isNotNull()
    )
    values = records.select(
        "run_date", *(F.col("record")[name].alias(name) for name in NUMERIC_FIELDS)
    ).unpivot("run_date", NUMERIC_FIELDS, "field", "value")
    return (
        values.withColumn("kind", _classify_value(F.col("value")))
        .groupBy("run_date", "field")
        .agg(
            *(
                F.count_if(F.col("kind") == value_type).alias(value_type)
                for value_type in _VALUE_TYPES
            )
        )
    )


def _classify_value(value: Column) -> Column:
    json_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    is_numeric_string = parse_number(value.try_cast("string")).isNotNull()
    return (
        F.when(value.isNull() | F.is_variant_null(value), "missing")
        .when(json_type.isin("BIGINT", "DECIMAL", "DOUBLE"), "numbers")
        .when(is_numeric_string, "numeric_text")
        .otherwise("junk")
    )


def dropped_records(documents: DataFrame) -> DataFrame:
    """Return the records dropped as incomplete during cleaning, with their position and drop reason."""
    records = explode_records(documents).filter(F.col("record_index").isNotNull())
    return (
        records.withColumns(typed_columns(F.col("record")))
        .select(
            "envelope_id",
            F.col("record_index").cast("long"),
            "run_date",
            "coin_id",
            "name",
            drop_reason().alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )
