"""Queries that fit models to warehouse history and the quote feed."""

from pyspark.sql import DataFrame, SparkSession

from market_lake.models.anomalies import score_quotes
from market_lake.models.behaviour import cluster_by_behaviour, predict_categories
from market_lake.models.factors import market_betas, return_factors
from market_lake.models.forecast import forecast_ranges
from market_lake.queries import sql_parts as sql
from market_lake.schemas import FACT_TABLE
from market_lake.sources.tables import read_table, read_tables


def coin_category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each coin's category from trading features, training on manually mapped coins."""
    tables = read_tables(
        spark, folder, FACT_TABLE, "dim_crypto", "coin_mapping", "dim_category"
    )
    return predict_categories(*tables)


def coin_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group coins into eight clusters by price level, daily range and turnover."""
    return cluster_by_behaviour(read_table(spark, folder, FACT_TABLE))


# Covers all output columns except the cluster assignment.
CLUSTERING_FEATURES_SQL = """
SELECT crypto_key, avg(log10(current_price)) AS price_level,
    avg((high_24h - low_24h) / current_price) AS relative_range,
    avg(total_volume / market_cap) AS turnover
FROM fact_crypto_prices WHERE current_price > 0 AND market_cap > 0 GROUP BY crypto_key
"""


def next_day_range_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-ahead price range forecasts and actuals per coin for the last two weeks."""
    return forecast_ranges(
        *read_tables(spark, folder, FACT_TABLE, "dim_date")
    ).forecasts


# Covers all output columns except the prediction.
TEST_PERIOD_RANGES_SQL = f"""
WITH {sql.PRICED_DAYS},
ranges AS (SELECT crypto_key, full_date, (high_24h - low_24h) / current_price AS share FROM priced)
SELECT a.crypto_key, a.full_date, a.share AS actual, b.share AS baseline
FROM ranges a JOIN ranges b ON b.crypto_key = a.crypto_key AND b.full_date = a.full_date - 1
WHERE a.full_date > (SELECT max(full_date) - 14 FROM ranges)
"""


def coin_market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each coin's beta against the cap-weighted market return."""
    return market_betas(read_table(spark, folder, FACT_TABLE))


MARKET_BETAS_SQL = """
WITH market AS (
    SELECT date_key, sum(price_change_pct_24h * market_cap) / sum(market_cap) AS x
    FROM fact_crypto_prices WHERE market_cap > 0 GROUP BY date_key),
points AS (
    SELECT crypto_key, x, price_change_pct_24h AS y
    FROM fact_crypto_prices JOIN market USING (date_key)),
lines AS (
    SELECT crypto_key, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
        CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
    FROM points GROUP BY crypto_key HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
SELECT * FROM (SELECT crypto_key, count(*) AS days FROM points GROUP BY crypto_key)
LEFT JOIN lines USING (crypto_key)
"""


def market_return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the three daily factors that explain the most variance in returns across coins."""
    return return_factors(read_table(spark, folder, FACT_TABLE))


def quote_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote's anomaly score and reason, using per-coin and feed-wide baselines."""
    return score_quotes(read_table(spark, folder, "market_quotes"))
