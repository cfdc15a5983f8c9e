"""Market-wide reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import market
from market_lake.queries.inputs import read_warehouse_tables
from market_lake.schemas import FACT_TABLE
from market_lake.sources.tables import read_table, read_tables

_PREVIOUS_DATES_CTE = """
steps AS (
    SELECT date_key, lag(date_key) OVER (ORDER BY date_key) AS previous_date_key
    FROM fact_crypto_prices GROUP BY date_key)"""


def top_ten_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten fact rows by market cap rank, with coin names."""
    return market.top_ranked_facts(
        *read_tables(spark, folder, FACT_TABLE, "dim_crypto")
    )


BEST_RANKED_SQL = """
SELECT row_number() OVER (ORDER BY market_cap_rank, date_key DESC, coin_id) AS position,
    coin_id, date_key, name, symbol, current_price, market_cap, market_cap_rank
FROM fact_crypto_prices JOIN dim_crypto USING (crypto_key) QUALIFY position <= 10
"""


def market_cap_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank coins by stored market cap for each date and compare with the feed's rank."""
    return market.rerank_by_cap(read_table(spark, folder, FACT_TABLE))


CAP_RANKS_SQL = """
SELECT date_key, crypto_key, row_number() OVER by_cap AS cap_rank,
    market_cap_rank - cap_rank AS rank_error,
    sum(market_cap) OVER by_cap / nullif(sum(market_cap) OVER (PARTITION BY date_key), 0)
        AS covered_share
FROM fact_crypto_prices WINDOW by_cap AS (PARTITION BY date_key ORDER BY market_cap DESC, crypto_key)
"""


def top_fifty_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coins that enter or exit the top 50 between consecutive loaded dates."""
    return market.entries_and_exits(read_table(spark, folder, FACT_TABLE))


ENTRIES_AND_EXITS_SQL = f"""
WITH {_PREVIOUS_DATES_CTE},
earlier AS (
    SELECT s.date_key, crypto_key, market_cap_rank AS rank_before
    FROM steps s JOIN fact_crypto_prices f ON f.date_key = s.previous_date_key),
later AS (SELECT date_key, crypto_key, market_cap_rank AS rank_now FROM fact_crypto_prices)
SELECT date_key, crypto_key, previous_date_key,
    if(rank_now BETWEEN 1 AND 50, 'entry', 'exit') AS movement, rank_before, rank_now
FROM earlier FULL JOIN later USING (date_key, crypto_key) JOIN steps USING (date_key)
WHERE previous_date_key IS NOT NULL
    AND coalesce(rank_before BETWEEN 1 AND 50, false) <> coalesce(rank_now BETWEEN 1 AND 50, false)
"""


def category_dominance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market cap, volume, market share and cap-weighted price change by category."""
    return market.category_dominance(
        *read_tables(spark, folder, FACT_TABLE, "dim_category")
    )


CATEGORY_DOMINANCE_SQL = """
SELECT date_key, category_key, category_name, count(*) AS coins, sum(market_cap) AS total_market_cap,
    sum(total_volume) AS total_volume,
    sum(market_cap) / nullif(sum(sum(market_cap)) OVER (PARTITION BY date_key), 0) AS cap_share,
    sum(price_change_pct_24h * market_cap) / nullif(sum(market_cap), 0) AS weighted_change_pct
FROM fact_crypto_prices LEFT JOIN dim_category USING (category_key)
GROUP BY date_key, category_key, category_name
"""


def category_platform_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly coin counts and volume by category and platform, with all subtotals."""
    return market.monthly_rollup(read_warehouse_tables(spark, folder))


MONTHLY_ROLLUP_SQL = """
SELECT year, month,
    CASE WHEN grouping(category_name) = 0 THEN if(grouping(platform_name) = 0, 'both', 'category')
        ELSE if(grouping(platform_name) = 0, 'platform', 'total') END AS grain,
    category_name, platform_name, count(*) AS facts, count(DISTINCT crypto_key) AS coins,
    sum(total_volume) AS total_volume
FROM fact_crypto_prices
JOIN dim_date USING (date_key)
JOIN dim_category USING (category_key)
JOIN dim_platform USING (platform_key)
GROUP BY year, month, CUBE (category_name, platform_name)
"""


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each date."""
    return market.top_movers(*read_tables(spark, folder, FACT_TABLE, "dim_crypto"))


TOP_MOVERS_SQL = """
SELECT date_key, if(price_change_pct_24h > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY date_key, side ORDER BY abs(price_change_pct_24h) DESC, crypto_key) AS position,
    crypto_key, (SELECT min(name) FROM dim_crypto c WHERE c.crypto_key = f.crypto_key) AS name,
    price_change_pct_24h, current_price
FROM fact_crypto_prices f WHERE price_change_pct_24h <> 0 QUALIFY position <= 10
"""


def market_cap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chain-linked, cap-weighted index of the whole market."""
    return market.cap_weighted_index(read_table(spark, folder, FACT_TABLE))


CAP_WEIGHTED_INDEX_SQL = f"""
WITH {_PREVIOUS_DATES_CTE},
members AS (
    SELECT s.date_key, b.current_price / a.current_price AS ratio, a.market_cap AS weight
    FROM steps s
    JOIN fact_crypto_prices a ON a.date_key = s.previous_date_key
    JOIN fact_crypto_prices b ON b.date_key = s.date_key AND b.crypto_key = a.crypto_key
    WHERE a.current_price > 0 AND b.current_price > 0 AND a.market_cap > 0),
returns AS (
    SELECT date_key, count(ratio) AS members,
        coalesce(sum(ratio * weight) / sum(weight) - 1, 0) AS index_return
    FROM steps LEFT JOIN members USING (date_key) GROUP BY date_key)
SELECT *, product(1 + index_return) OVER (ORDER BY date_key) AS index_level FROM returns
"""


def capped_index_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market cap weights, capped at 10% per coin."""
    return market.capped_weights(read_table(spark, folder, FACT_TABLE))


CAPPED_WEIGHTS_SQL = """
WITH RECURSIVE passes AS (
    SELECT date_key, crypto_key, market_cap / sum(market_cap) OVER day AS raw_weight,
        if(count(*) OVER day <= 10, 1 / count(*) OVER day, raw_weight) AS weight,
        count(*) OVER day AS coins, 0 AS pass
    FROM fact_crypto_prices WHERE market_cap > 0 WINDOW day AS (PARTITION BY date_key)
    UNION ALL
    SELECT date_key, crypto_key, raw_weight,
        CASE WHEN coins <= 10 THEN weight WHEN weight >= 0.1 THEN 0.1
            ELSE weight * (1 - 0.1 * count(*) FILTER (weight >= 0.1) OVER day)
                / sum(weight) FILTER (weight < 0.1) OVER day END,
        coins, pass + 1
    FROM passes WHERE pass < 11 WINDOW day AS (PARTITION BY date_key))
SELECT date_key, crypto_key, raw_weight, weight FROM passes WHERE pass = 11
"""


def top_fifty_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the top 50 coins by market cap."""
    return market.leader_correlations(read_table(spark, folder, FACT_TABLE))


LEADER_CORRELATIONS_SQL = """
WITH changes AS (
    SELECT crypto_key, date_key, price_change_pct_24h AS change FROM fact_crypto_prices
    WHERE crypto_key IN (
        SELECT crypto_key FROM fact_crypto_prices GROUP BY crypto_key
        ORDER BY sum(market_cap) DESC, crypto_key LIMIT 50))
SELECT a.crypto_key AS key_a, b.crypto_key AS key_b, count(*) AS shared_days,
    CASE WHEN count(*) >= 3 AND count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
        THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.date_key = b.date_key AND a.crypto_key < b.crypto_key
GROUP BY key_a, key_b
"""
