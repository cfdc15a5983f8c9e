"""Queries that clean raw documents into Silver, and validate and profile stored Silver batches."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import raw_profile
from market_lake.analytics.silver_profile import (
    column_profile,
    first_rows,
    price_summary,
)
from market_lake.operators.silver import (
    compute_batch_checks,
    clean_records,
    build_validation_report,
)
from market_lake.plans.transform import transform_silver
from market_lake.queries import inputs
from market_lake.queries import sql_parts as sql
from market_lake.schemas import CLEAN_QUOTE
from market_lake.sources.tables import read_table


def job_silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and validate each daily raw batch and return the Silver rows of the valid batches."""
    lake = inputs.create_lake(spark)
    transform_silver(inputs.read_raw_documents(spark, folder), lake)
    return lake.silver.read()


VALIDATED_SILVER_SQL = f"""
WITH {sql.RAW_RECORDS}, silver AS ({sql.build_silver_query("documents")}) SELECT * FROM silver
"""


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned records for all run dates, including batches that would fail validation."""
    cleaned = clean_records(inputs.read_raw_documents(spark, folder))
    return cleaned.filter("kept").select("run_date", *CLEAN_QUOTE.names)


CLEANED_RECORDS_SQL = f"""
WITH {sql.RAW_RECORDS}, {sql.build_cleaning_ctes("documents")} SELECT * EXCLUDE (pos, time_text) FROM kept
"""


def silver_batch_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run validation and report all rule violations per calendar day, not just the first."""
    return compute_batch_checks(
        clean_records(inputs.read_raw_documents(spark, folder)), every_day=True
    )


BATCH_CHECKS_SQL = f"""
WITH {sql.RAW_RECORDS}, {sql.build_cleaning_ctes("documents")},
days AS (
    SELECT run_date, count(body) AS documents, count(body) - count(data) AS unreadable_documents,
        coalesce(sum(len(data)), 0)::BIGINT AS records
    FROM ({sql.date_spine("documents")}) LEFT JOIN documents USING (run_date) GROUP BY run_date),
fields AS (SELECT run_date, list_distinct(flatten(list(json_keys(r)))) AS seen FROM listed GROUP BY 1)
SELECT run_date, documents, unreadable_documents,
    [f FOR f IN {sql.REQUIRED_FIELDS} IF NOT list_contains(coalesce(seen, []), f)] AS missing_fields,
    records - count(pos) AS dropped_records,
    count(*) FILTER (collected_at IS NULL AND time_text <> '') AS unreadable_times,
    count(pos) AS row_count, count(pos) - count(DISTINCT coin_id) AS repeated_coins,
    count(*) FILTER (current_price <= 0) AS bad_prices,
    count(*) FILTER (market_cap < 0) AS bad_market_caps,
    count(pos) - count(market_cap_rank) AS null_ranks
FROM days LEFT JOIN fields USING (run_date) LEFT JOIN kept USING (run_date)
GROUP BY run_date, documents, unreadable_documents, records, seen
"""


def silver_dropped_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records dropped during cleaning, with their source position and drop reason."""
    return raw_profile.dropped_records(inputs.read_raw_documents(spark, folder))


DROPPED_RECORDS_SQL = f"""
WITH {sql.RAW_RECORDS}
SELECT envelope_id, record_index, run_date, r->>'id' AS coin_id, r->>'name' AS name,
    CASE WHEN coin_id IS NULL THEN 'no_id'
        WHEN {sql.parse_number("(r->>'current_price')")} IS NULL THEN 'no_price'
        WHEN {sql.parse_number("(r->>'market_cap')")} IS NULL THEN 'no_market_cap' END AS reason
FROM records WHERE reason IS NOT NULL
"""


def silver_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report violations of the five validation rules and the first failed rule per stored batch."""
    return build_validation_report(read_table(spark, folder, "silver_quotes"))


GATE_REPORT_SQL = f"""
WITH days AS ({sql.date_spine("silver_quotes")})
SELECT run_date, count(pos) AS row_count, row_count - count(DISTINCT coin_id) AS repeated_coins,
    count(*) FILTER (isnan(current_price) OR current_price <= 0) AS bad_prices,
    count(*) FILTER (isnan(market_cap) OR market_cap < 0) AS bad_market_caps,
    row_count - count(market_cap_rank) AS null_ranks,
    CASE WHEN row_count = 0 THEN 'empty' WHEN repeated_coins > 0 THEN 'repeated_coin'
        WHEN bad_prices > 0 THEN 'price' WHEN bad_market_caps > 0 THEN 'market_cap'
        WHEN null_ranks > 0 THEN 'rank' END AS first_failure
FROM days LEFT JOIN silver_quotes USING (run_date) GROUP BY run_date
"""


def silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and column counts per run date, with each column's data type and null count."""
    return column_profile(read_table(spark, folder, "silver_quotes"))


COLUMN_PROFILE_SQL = """
WITH texts AS (SELECT run_date, COLUMNS(* EXCLUDE (run_date, pos))::VARCHAR FROM silver_quotes),
cells AS (
    SELECT *,
        CASE WHEN column_name IN ('coin_id', 'symbol', 'name') THEN 'string'
            WHEN column_name = 'market_cap_rank' THEN 'bigint'
            WHEN column_name = 'collected_at' THEN 'timestamp' ELSE 'double' END AS data_type
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_date)))))
SELECT run_date, column_name, data_type, count(*) AS row_count, 12::BIGINT AS column_count,
    count(*) FILTER (value IS NULL OR (data_type = 'double' AND suffix(value, 'nan'))) AS null_count
FROM cells GROUP BY run_date, column_name, data_type
"""


def silver_price_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics of prices for each run date."""
    return price_summary(read_table(spark, folder, "silver_quotes"))


PRICE_SUMMARY_SQL = f"""
WITH prices AS (SELECT run_date, {sql.finite_or_default("current_price", "NULL")} AS p FROM silver_quotes)
SELECT run_date, count(p) AS price_count, count(*) - count(p) AS non_finite, avg(p) AS mean,
    stddev_samp(p) AS std, min(p) AS min_price, quantile_cont(p, 0.25) AS p25,
    quantile_cont(p, 0.5) AS p50, quantile_cont(p, 0.75) AS p75, max(p) AS max_price
FROM prices GROUP BY run_date
"""


def silver_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows for each run date, in feed order."""
    return first_rows(read_table(spark, folder, "silver_quotes"))


FIRST_ROWS_SQL = f"""
SELECT * REPLACE ({sql.to_utc("collected_at")} AS collected_at) FROM silver_quotes
QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY pos) <= 5
"""
