"""Approximate aggregations and similarity search, with exact SQL baselines for measuring error."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.analytics import sketches
from market_lake.analytics.lookalikes import find_correlated_pairs
from market_lake.plans.summaries import NameSketches
from market_lake.queries import sql_parts as sql
from market_lake.queries.inputs import read_warehouse_tables
from market_lake.schemas import FACT_TABLE
from market_lake.sources.scratch import new_scratch_path
from market_lake.sources.tables import read_table


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price quartiles per day and over the whole feed."""
    return sketches.approx_price_quartiles(read_table(spark, folder, "market_quotes"))


FINITE_PRICES_SQL = f"""
SELECT {sql.to_utc("fetched_at")}::DATE AS run_date, current_price FROM market_quotes
WHERE isfinite(current_price)
"""


def approx_most_quoted_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Find coins that account for at least 0.1% of feed rows (heavy hitters), using bounded memory."""
    return sketches.find_frequent_coins(read_table(spark, folder, "market_quotes"))


def approx_distinct_coin_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct coin name counts per category and platform from stored daily sketches."""
    name_sketches = NameSketches(spark, new_scratch_path(spark, "summaries"))
    name_sketches.store(read_warehouse_tables(spark, folder))
    return name_sketches.distinct_names()


EXACT_DISTINCT_NAMES_SQL = f"""
WITH {sql.NAMED_FACTS}
SELECT 'category' AS sheet, category_name AS label, count(DISTINCT date_key) AS days,
    count(DISTINCT name) AS coin_names
FROM named JOIN dim_category USING (category_key) GROUP BY category_name
UNION ALL
SELECT 'platform', platform_name, count(DISTINCT date_key), count(DISTINCT name)
FROM named JOIN dim_platform USING (platform_key) GROUP BY platform_name
"""


def approx_lookalike_coins(spark: SparkSession, folder: str) -> DataFrame:
    """Find coin pairs with a daily return correlation of 0.9 or more over at least 60 shared days."""
    return find_correlated_pairs(read_table(spark, folder, FACT_TABLE))


ALL_LOOKALIKE_PAIRS_SQL = """
SELECT a.crypto_key AS key_a, b.crypto_key AS key_b, count(*) AS shared_days,
    corr(a.price_change_pct_24h, b.price_change_pct_24h) AS correlation
FROM fact_crypto_prices a JOIN fact_crypto_prices b USING (date_key)
WHERE key_a < key_b GROUP BY key_a, key_b
HAVING shared_days >= 60 AND isfinite(correlation) AND correlation >= 0.9
"""
