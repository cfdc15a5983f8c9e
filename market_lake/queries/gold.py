"""Queries that build Gold facts and dimensions from Silver runs and check referential integrity."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.operators.gold import (
    build_coin_dimension,
    build_date_dimension,
    build_price_facts,
)
from market_lake.operators.integrity import check_referential_integrity
from market_lake.plans.model import model_gold
from market_lake.queries import inputs
from market_lake.queries import sql_parts as sql
from market_lake.schemas import FACT_TABLE
from market_lake.seeds import read_seeds
from market_lake.sources.tables import read_table, read_tables


def gold_dim_crypto(spark: SparkSession, folder: str) -> DataFrame:
    """Build each run's coin dimension with category, platform and surrogate keys in feed order."""
    return build_coin_dimension(
        *read_tables(spark, folder, "silver_quotes", "coin_mapping")
    )


COIN_DIMENSION_SQL = """
WITH firsts AS (
    SELECT * FROM silver_quotes QUALIFY pos = min(pos) OVER (PARTITION BY run_date, coin_id))
SELECT run_date, row_number() OVER (PARTITION BY run_date ORDER BY pos) AS crypto_key,
    coin_id, name, symbol,
    coalesce(category_key, 8) AS category_key, coalesce(platform_key, 9) AS platform_key
FROM firsts LEFT JOIN coin_mapping USING (coin_id)
"""


def gold_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build each run's date dimension from the distinct dates of its quotes."""
    return build_date_dimension(read_table(spark, folder, "silver_quotes"))


DATE_DIMENSION_SQL = f"""
WITH days AS (SELECT DISTINCT run_date, {sql.to_utc("collected_at")}::DATE AS d FROM silver_quotes)
SELECT run_date, {sql.date_key("d")} AS date_key, d AS full_date, year(d) AS year,
    quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name, week(d) AS week,
    day(d) AS day, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM days WHERE d IS NOT NULL
"""


def fact_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Build price facts for every Silver run, including runs that would fail Gold validation."""
    return build_price_facts(
        read_table(spark, folder, "silver_quotes"), gold_dim_crypto(spark, folder)
    )


PRICE_FACTS_SQL = f"""
WITH dated AS (SELECT *, {sql.date_key(sql.to_utc("collected_at"))} AS date_key FROM silver_quotes)
SELECT run_date, (crypto_key::VARCHAR || date_key)::BIGINT AS fact_id, crypto_key, date_key,
    category_key, platform_key, current_price, high_24h, low_24h, price_change_24h,
    price_change_pct_24h, total_volume, market_cap, market_cap_rank
FROM dated JOIN ({COIN_DIMENSION_SQL}) USING (run_date, coin_id)
"""


def job_gold_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate Gold tables for each Silver run, write valid runs and read their facts back."""
    lake = inputs.create_lake(spark)
    model_gold(
        read_table(spark, folder, "silver_quotes"), read_seeds(spark, folder), lake
    )
    return lake.gold(FACT_TABLE).read()


CHECKED_FACTS_SQL = f"""
WITH silver AS (SELECT * REPLACE ({sql.to_utc("collected_at")} AS collected_at) FROM silver_quotes),
gold AS ({sql.build_gold_query("silver")})
SELECT * FROM ({PRICE_FACTS_SQL}) SEMI JOIN gold USING (run_date)
"""


def gold_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pending run's orphan facts on all four foreign keys and flag the first failed check."""
    return check_referential_integrity(inputs.gold_runs(spark, folder))


ORPHAN_FACTS_SQL = """
WITH flags AS (
    SELECT run_date,
        unnest(['crypto_key', 'date_key', 'category_key', 'platform_key']) AS key_name,
        unnest(range(1, 5)) AS check_order,
        unnest([
            crypto_key NOT IN (SELECT crypto_key FROM gold_coins c WHERE c.run_date = f.run_date),
            date_key NOT IN (SELECT date_key FROM gold_dates d WHERE d.run_date = f.run_date),
            category_key NOT IN (SELECT category_key FROM dim_category),
            platform_key NOT IN (SELECT platform_key FROM dim_platform)]) AS orphan
    FROM gold_facts f),
counts AS (
    SELECT run_date, key_name, check_order, count(*) FILTER (orphan) AS orphan_facts,
        orphan_facts = 0 AS passed
    FROM flags GROUP BY run_date, key_name, check_order)
SELECT *, check_order IS NOT DISTINCT FROM
    min(check_order) FILTER (NOT passed) OVER (PARTITION BY run_date) AS first_failure
FROM counts
"""
