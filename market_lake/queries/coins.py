"""Per-coin reports: price history, attribute changes, mapping coverage and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import coins, history
from market_lake.queries import sql_parts as sql
from market_lake.schemas import FACT_TABLE
from market_lake.sources.tables import read_table, read_tables


def coin_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each coin's daily history and count the gap days loaded for other coins."""
    return history.find_history_gaps(
        *read_tables(spark, folder, FACT_TABLE, "dim_date")
    )


HISTORY_GAPS_SQL = """
WITH dated AS (SELECT crypto_key, full_date FROM fact_crypto_prices JOIN dim_date USING (date_key)),
gaps AS (
    SELECT crypto_key, full_date + 1 AS gap_start,
        lead(full_date) OVER (PARTITION BY crypto_key ORDER BY full_date) - 1 AS gap_end
    FROM dated QUALIFY gap_start <= gap_end),
loaded AS (SELECT DISTINCT full_date FROM dated)
SELECT *, gap_end - gap_start + 1 AS gap_days,
    (SELECT count(*) FROM loaded WHERE full_date BETWEEN gap_start AND gap_end) AS loaded_days
FROM gaps
"""


def latest_market_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each coin's latest price, market cap and rank, with its 7-day and 30-day returns."""
    return history.latest_coin_snapshot(
        *read_tables(spark, folder, FACT_TABLE, "dim_crypto", "dim_date")
    )


LATEST_BOARD_SQL = f"""
WITH {sql.PRICED_DAYS},
latest AS (SELECT * FROM priced QUALIFY full_date = max(full_date) OVER (PARTITION BY crypto_key))
SELECT coin_id, name, full_date, full_date = (SELECT max(full_date) FROM priced) AS is_current,
    current_price, market_cap, market_cap_rank,
    current_price / (SELECT arg_max(p.current_price, p.full_date) FROM priced p
        WHERE p.crypto_key = l.crypto_key AND p.full_date <= l.full_date - 7) - 1 AS return_7d,
    current_price / (SELECT arg_max(p.current_price, p.full_date) FROM priced p
        WHERE p.crypto_key = l.crypto_key AND p.full_date <= l.full_date - 30) - 1 AS return_30d
FROM latest l JOIN dim_crypto USING (crypto_key)
"""


def weekly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly open, high, low, close and volume (OHLCV) bars for each coin."""
    return history.weekly_bars(*read_tables(spark, folder, FACT_TABLE, "dim_date"))


WEEKLY_BARS_SQL = f"""
WITH {sql.PRICED_DAYS}
SELECT crypto_key, date_trunc('week', full_date)::DATE AS week_start,
    first(current_price ORDER BY full_date) AS open_price, max(high_24h) AS high_price,
    min(low_24h) AS low_price, last(current_price ORDER BY full_date) AS close_price,
    sum(total_volume) AS total_volume, count(*) AS days
FROM priced GROUP BY crypto_key, week_start
"""


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages and rolling volatility for each coin."""
    return history.rolling_stats(*read_tables(spark, folder, FACT_TABLE, "dim_date"))


ROLLING_STATS_SQL = f"""
WITH {sql.PRICED_DAYS}
SELECT a.crypto_key, a.full_date,
    avg(b.current_price) FILTER (b.full_date > a.full_date - 7) AS avg_price_7d,
    avg(b.current_price) AS avg_price_30d, count(*) AS facts_30d,
    stddev_samp(b.price_change_pct_24h) AS change_std_30d
FROM priced a
JOIN priced b ON b.crypto_key = a.crypto_key AND b.full_date BETWEEN a.full_date - 29 AND a.full_date
GROUP BY a.crypto_key, a.full_date
"""


def coin_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each coin's maximum drawdown and its recovery date, if any."""
    return history.max_drawdowns(read_table(spark, folder, FACT_TABLE))


MAX_DRAWDOWNS_SQL = """
WITH falls AS (
    SELECT crypto_key, date_key, current_price,
        max(current_price) OVER (PARTITION BY crypto_key ORDER BY date_key) AS peak,
        1 - current_price / peak AS fall
    FROM fact_crypto_prices WHERE current_price > 0),
worst AS (
    SELECT * FROM falls
    QUALIFY row_number() OVER (PARTITION BY crypto_key ORDER BY fall DESC, date_key) = 1)
SELECT w.crypto_key, w.fall AS max_drawdown,
    min(f.date_key) FILTER (f.current_price = w.peak) AS peak_date_key,
    min(f.date_key) FILTER (f.date_key = w.date_key) AS trough_date_key,
    min(f.date_key) FILTER (f.date_key > w.date_key AND f.current_price >= w.peak)
        AS recovery_date_key
FROM worst w LEFT JOIN falls f ON f.crypto_key = w.crypto_key AND w.fall > 0
GROUP BY w.crypto_key, w.fall
"""


def price_ema_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 12- and 26-period exponential moving averages of each coin's price."""
    return history.exponential_moving_averages(read_table(spark, folder, FACT_TABLE))


EXPONENTIAL_AVERAGES_SQL = """
WITH histories AS (
    SELECT crypto_key, date_key,
        list(current_price) OVER (PARTITION BY crypto_key ORDER BY date_key) AS prices
    FROM fact_crypto_prices WHERE current_price > 0)
SELECT crypto_key, date_key,
    list_reduce(prices, lambda mean, price: 2 / 13 * price + 11 / 13 * mean) AS ema_12,
    list_reduce(prices, lambda mean, price: 2 / 27 * price + 25 / 27 * mean) AS ema_26
FROM histories
"""


def coin_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each coin's name and symbol."""
    return coins.build_attribute_history(read_table(spark, folder, "silver_quotes"))


ATTRIBUTE_HISTORY_SQL = """
WITH daily AS (
    SELECT * FROM silver_quotes QUALIFY pos = min(pos) OVER (PARTITION BY coin_id, run_date)),
starts AS (
    SELECT *, row_number() OVER history AS run, count(*) OVER (PARTITION BY coin_id) AS all_runs
    FROM daily WINDOW history AS (PARTITION BY coin_id ORDER BY run_date)
    QUALIFY run = 1 OR name IS DISTINCT FROM lag(name) OVER history
        OR symbol IS DISTINCT FROM lag(symbol) OVER history)
SELECT coin_id, row_number() OVER history AS version, name, symbol, run_date AS valid_from,
    lead(run_date) OVER history AS valid_to,
    coalesce(lead(run) OVER history, all_runs + 1) - run AS runs
FROM starts WINDOW history AS (PARTITION BY coin_id ORDER BY run_date)
"""


def unmapped_coin_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List coins that fall back to the default category, with likely typos in the mapping."""
    return coins.find_unmapped_coins(
        *read_tables(spark, folder, "silver_quotes", "coin_mapping")
    )


UNMAPPED_COINS_SQL = """
SELECT coin_id, first(name ORDER BY run_date DESC, pos) AS name, min(run_date) AS first_seen,
    max(run_date) AS last_seen, count(DISTINCT run_date) AS runs, min(market_cap_rank) AS best_rank,
    first(market_cap ORDER BY run_date DESC, pos) AS market_cap,
    (SELECT min(m.coin_id) FROM coin_mapping m
        WHERE lower(trim(m.coin_id, ' ')) = lower(trim(s.coin_id, ' '))) AS near_match
FROM silver_quotes s ANTI JOIN coin_mapping USING (coin_id) GROUP BY coin_id
"""


def coin_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group coin IDs into connected components linked by shared names or symbols."""
    return coins.resolve_coin_identities(read_table(spark, folder, "market_quotes"))


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE spellings AS (
    SELECT id, 'name' AS kind, {sql.normalize_symbol("name")} AS label FROM market_quotes
    UNION SELECT id, 'symbol', {sql.normalize_symbol("symbol")} FROM market_quotes),
links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM spellings a JOIN spellings b USING (kind, label) WHERE label <> '' AND a.id <> b.id),
reach AS (
    SELECT id, id AS reached FROM spellings WHERE id IS NOT NULL
    UNION SELECT id, other FROM reach JOIN links ON one = reached)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
"""
