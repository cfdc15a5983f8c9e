"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.queries import sql_parts as sql
from market_lake.schemas import FACT_TABLE
from market_lake.sources.scratch import new_scratch_path
from market_lake.sources.tables import read_table, stream_table
from market_lake.streaming.alerts import FeedOutages, PriceJumps
from market_lake.streaming.quotes import LatestQuotes, QuoteUpdates
from market_lake.streaming.totals import DashboardTotals
from market_lake.streaming.windows import HourlyCandles, SlidingRanges


def stream_quote_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate quotes by coin and update time, keeping the latest correction."""
    job = QuoteUpdates(spark, new_scratch_path(spark, "stream"))
    job.catch_up(stream_table(spark, folder, "market_quotes"))
    return job.result()


QUOTE_UPDATES_SQL = f"""
WITH {sql.VALID_QUOTES}
SELECT id, updated_at, quote_id, current_price, market_cap FROM usable
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY fetched_at DESC, quote_id DESC) = 1
"""


def stream_latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's latest quote, cleaned and enriched with category and platform keys."""
    job = LatestQuotes(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, folder, "coin_mapping"),
    )
    job.catch_up(stream_table(spark, folder, "market_quotes"))
    return job.result()


LATEST_QUOTES_SQL = f"""
WITH {sql.VALID_QUOTES}
SELECT id AS coin_id, quote_id, updated_at, {sql.normalize_symbol("symbol")} AS symbol, name, current_price,
    market_cap, coalesce(category_key, 8) AS category_key, coalesce(platform_key, 9) AS platform_key
FROM usable LEFT JOIN coin_mapping m ON m.coin_id = id
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC, fetched_at DESC, quote_id DESC) = 1
"""


def stream_hourly_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly open, high, low and close (OHLC) candles per coin, using event time."""
    job = HourlyCandles(spark, new_scratch_path(spark, "stream"))
    job.catch_up(stream_table(spark, folder, "market_quotes"))
    return job.result()


HOURLY_CANDLES_SQL = f"""
WITH {sql.VALID_QUOTES}
SELECT id, date_trunc('hour', updated_at) AS hour_start,
    first(current_price ORDER BY updated_at, quote_id) AS open_price,
    max(current_price) AS high_price, min(current_price) AS low_price,
    last(current_price ORDER BY updated_at, quote_id) AS close_price, count(*) AS quotes
FROM usable GROUP BY id, hour_start
"""


def stream_sliding_24h_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's price range over 24-hour windows that slide every six hours."""
    job = SlidingRanges(spark, new_scratch_path(spark, "stream"))
    job.catch_up(stream_table(spark, folder, "market_quotes"))
    return job.result()


SLIDING_RANGES_SQL = f"""
WITH {sql.VALID_QUOTES},
periods AS (
    SELECT id, current_price,
        time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM usable)
SELECT id, period_start, max(current_price) AS high_price, min(current_price) AS low_price,
    high_price - low_price AS price_range
FROM periods GROUP BY id, period_start
"""


def stream_feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect polling gaps longer than 24 hours for each coin, including ongoing outages."""
    job = FeedOutages(spark, new_scratch_path(spark, "stream"))
    job.catch_up(stream_table(spark, folder, "market_quotes"))
    return job.result()


FEED_OUTAGES_SQL = f"""
WITH polls AS (
    SELECT DISTINCT id, {sql.to_utc("fetched_at")} AS silent_from FROM market_quotes WHERE id IS NOT NULL)
SELECT id, silent_from, lead(silent_from) OVER (PARTITION BY id ORDER BY silent_from) AS resumed_at
FROM polls QUALIFY coalesce(resumed_at, max(silent_from) OVER ()) > silent_from + INTERVAL 24 HOUR
"""


def stream_price_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect quotes priced above 1.25 or below 0.8 times the coin's previous quote."""
    job = PriceJumps(spark, new_scratch_path(spark, "stream"))
    job.catch_up(stream_table(spark, folder, "market_quotes"))
    return job.result()


PRICE_JUMPS_SQL = f"""
WITH {sql.VALID_QUOTES}
SELECT quote_id, id, updated_at, lag(quote_id) OVER line AS previous_quote_id,
    current_price / lag(current_price) OVER line AS price_ratio
FROM usable WINDOW line AS (PARTITION BY id ORDER BY updated_at, quote_id)
QUALIFY price_ratio > 1.25 OR price_ratio < 0.8
"""


def stream_dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate dashboard totals per coin name as fact rows are appended."""
    job = DashboardTotals(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, folder, "dim_crypto"),
    )
    job.catch_up(stream_table(spark, folder, FACT_TABLE))
    return job.result()


NAME_TOTALS_SQL = f"""
WITH {sql.NAMED_FACTS}
SELECT name, count(*) AS facts, sum(current_price) AS total_price,
    sum(market_cap) AS total_market_cap, sum(high_24h - low_24h) AS total_range,
    max(date_key) AS last_date_key
FROM named GROUP BY name
"""
