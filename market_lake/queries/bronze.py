"""Queries that ingest the quote feed into Bronze and profile the raw documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.analytics import raw_profile
from market_lake.operators.bronze import (
    ranked_snapshots,
    explode_records,
    parse_typed_envelopes,
)
from market_lake.operators.silver import REQUIRED_FIELDS
from market_lake.plans.ingest import ingest_bronze
from market_lake.queries import inputs
from market_lake.queries import sql_parts as sql
from market_lake.sources.tables import read_table


def snapshot_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Preview an ingest without writing: return the latest quotes for each day's top 50 coins."""
    snapshots = ranked_snapshots(read_table(spark, folder, "market_quotes"))
    return snapshots.select(
        "run_date", "pos", *(f"record.{field}" for field in REQUIRED_FIELDS)
    )


DAILY_SNAPSHOTS_SQL = f"""
WITH {sql.DAILY_RANKING}
SELECT run_date, pos, COLUMNS({sql.REQUIRED_FIELDS}) FROM ranking WHERE pos < 50
"""


def job_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each day's top 50 coins as one Bronze document and read its records back."""
    lake = inputs.create_lake(spark)
    ingest_bronze(read_table(spark, folder, "market_quotes"), lake)
    records = parse_typed_envelopes(lake.bronze.read()).select(
        "run_date",
        "collected_at",
        "record_count",
        F.posexplode_outer("data").alias("pos", "record"),
    )
    output_fields = (
        "id",
        "symbol",
        "name",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "last_updated",
    )
    return records.select(
        "run_date",
        F.col("pos").cast("long"),
        "collected_at",
        "record_count",
        *(f"record.{field}" for field in output_fields),
    )


LANDED_RECORDS_SQL = f"""
WITH {sql.DAILY_RANKING},
started AS (SELECT run_date, {sql.to_utc("min(fetched_at)")} AS collected_at FROM fetched GROUP BY 1)
SELECT run_date, pos, collected_at, count(*) OVER (PARTITION BY run_date) AS record_count,
    id, symbol, name, current_price, market_cap, market_cap_rank, last_updated
FROM ranking JOIN started USING (run_date) WHERE pos < 50
"""


def job_bronze_ingest_paged(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all coins into Bronze as ranked pages of 50 and list the stored pages."""
    lake = inputs.create_lake(spark)
    ingest_bronze(read_table(spark, folder, "market_quotes"), lake, page=None)
    return parse_typed_envelopes(lake.bronze.read()).select(
        "run_date",
        "page",
        "object_key",
        "record_count",
        F.col("data.id").alias("coin_ids"),
    )


LANDED_PAGES_SQL = f"""
WITH {sql.DAILY_RANKING},
paged AS (SELECT *, pos // 50 + 1 AS page FROM ranking)
SELECT run_date, page, strftime(run_date, '%Y/%m/%d/') || printf('raw-%06d.json', page) AS object_key,
    count(*) AS record_count, list(id ORDER BY pos) AS coin_ids
FROM paged GROUP BY run_date, page
"""


def bronze_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index and raw field values of each record in the latest Bronze documents."""
    records = explode_records(inputs.read_raw_documents(spark, folder))
    return records.filter(F.col("record_index").isNotNull()).select(
        "run_date",
        "envelope_id",
        F.col("record_index").cast("long"),
        *(F.col("record")[field].alias(field) for field in REQUIRED_FIELDS),
    )


def bronze_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each Bronze document with its collection time, record counts and first coin."""
    return raw_profile.envelope_summary(read_table(spark, folder, "bronze_envelopes"))


ENVELOPE_SUMMARY_SQL = f"""
WITH {sql.ENVELOPES}
SELECT envelope_id, run_date, is_current, data IS NOT NULL AS readable,
    CASE WHEN readable THEN {sql.parse_timestamp("(doc->>'collected_at')")} END AS collected_at,
    CASE WHEN readable THEN TRY_CAST(doc->>'count' AS BIGINT) END AS declared_count,
    len(data) AS record_count, data[1]->>'name' AS first_name,
    {sql.parse_number("(data[1]->>'current_price')")} AS first_price
FROM envelopes
"""


def bronze_field_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily schema drift: missing required fields and unexpected extra fields."""
    return raw_profile.field_presence(inputs.read_raw_documents(spark, folder))


FIELD_PRESENCE_SQL = f"""
WITH {sql.RAW_RECORDS},
days AS (
    SELECT run_date, sum(len(data))::BIGINT AS records FROM documents
    WHERE data IS NOT NULL GROUP BY 1),
seen AS (SELECT run_date, r, unnest(json_keys(r)) AS field FROM records),
fields AS (
    SELECT run_date, field FROM seen UNION SELECT run_date, unnest({sql.REQUIRED_FIELDS}) FROM days)
SELECT run_date, field, records, count(r) AS present,
    count(*) FILTER (json_type(r, '/' || field) = 'NULL') AS explicit_nulls,
    list_contains({sql.REQUIRED_FIELDS}, field) AS is_required,
    is_required AND present = 0 AS is_missing
FROM fields JOIN days USING (run_date) LEFT JOIN seen USING (run_date, field)
GROUP BY run_date, field, records
"""


def bronze_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count numbers, numeric strings, missing values and invalid values per day and numeric field."""
    return raw_profile.coercion_report(inputs.read_raw_documents(spark, folder))


COERCION_REPORT_SQL = f"""
WITH {sql.RAW_RECORDS},
fields AS (SELECT run_date, r, unnest({sql.REQUIRED_FIELDS}[4:11]) AS field FROM records),
kinds AS (
    SELECT run_date, field, coalesce(json_type(r, '/' || field), 'NULL') AS kind,
        {sql.parse_number("(r->>field)")} AS value
    FROM fields)
SELECT run_date, field,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
    count(value) FILTER (kind = 'VARCHAR') AS numeric_text,
    count(*) FILTER (kind = 'NULL') AS missing,
    count(*) - numbers - numeric_text - missing AS junk
FROM kinds GROUP BY run_date, field
"""
