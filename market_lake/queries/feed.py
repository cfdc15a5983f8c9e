"""Data quality checks on the polled quote feed."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import feed
from market_lake.queries import sql_parts as sql
from market_lake.sources.tables import read_table


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily update-to-fetch lag and the number of quotes updated on a different date."""
    return feed.freshness(read_table(spark, folder, "market_quotes"))


FRESHNESS_SQL = f"""
WITH {sql.VALID_QUOTES},
lags AS (
    SELECT {sql.to_utc("fetched_at")}::DATE AS run_date, updated_at,
        (epoch_us(fetched_at) - epoch_us(updated_at)) / 1e6 AS seconds
    FROM timed)
SELECT run_date, count(*) AS quotes, count(*) - count(seconds) AS undated,
    count(*) FILTER (updated_at::DATE <> run_date) AS other_day,
    quantile_cont(seconds, 0.5) AS median_lag, quantile_cont(seconds, 0.99) AS p99_lag,
    max(seconds) AS max_lag
FROM lags GROUP BY run_date
"""


def quote_change_24h_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each quote's reported 24-hour change with one derived from the coin's quote history."""
    return feed.check_reported_changes(read_table(spark, folder, "market_quotes"))


REPORTED_CHANGE_SQL = f"""
WITH {sql.VALID_QUOTES},
bases AS (SELECT * FROM usable QUALIFY quote_id = max(quote_id) OVER (PARTITION BY id, updated_at))
SELECT q.quote_id, q.id, b.quote_id AS base_quote_id,
    (epoch_us(q.updated_at) - epoch_us(b.updated_at)) / 3.6e9 AS base_age_hours,
    q.current_price - b.current_price AS derived_change,
    {sql.finite_or_default("q.price_change_24h", "NULL")} AS reported_change
FROM usable q ASOF JOIN bases b ON b.id = q.id AND b.updated_at <= q.updated_at - INTERVAL 24 HOUR
"""
