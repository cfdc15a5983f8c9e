"""Factor models of daily coin returns: market betas and principal components."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.statistics import correlation, has_variance
from market_lake.operators.series import build_change_series, get_loaded_date_keys
from market_lake.schemas import DOUBLE, LONG
from market_lake.sources.scratch import materialize
from market_lake.sources.tables import create_small_dataframe

_LOADINGS_SCHEMA = schemas.columns(
    component=LONG, date_key=LONG, loading=DOUBLE, variance_share=DOUBLE
)


def market_betas(facts: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit an OLS regression of each coin's daily return on the cap-weighted market return."""
    coin_return = F.col("price_change_pct_24h")
    market_return = F.col("market_change")
    weighted_mean = F.sum(coin_return * F.col("market_cap")) / F.sum("market_cap")
    # If all returns are equal, use that exact value so rounding adds no variance to a flat market.
    market_returns = (
        facts.filter(F.col("market_cap") > 0)
        .groupBy("date_key")
        .agg(
            F.when(has_variance(coin_return), weighted_mean)
            .otherwise(F.min(coin_return))
            .alias("market_change")
        )
    )
    can_fit = (F.count("*") >= min_days) & has_variance(market_return)
    slope = F.when(
        has_variance(coin_return), F.regr_slope(coin_return, market_return)
    ).otherwise(0.0)
    return (
        facts.join(F.broadcast(market_returns), "date_key")
        .groupBy("crypto_key")
        .agg(
            F.count("*").alias("days"),
            F.when(can_fit, F.avg(coin_return) - slope * F.avg(market_return)).alias(
                "alpha"
            ),
            F.when(can_fit, slope).alias("beta"),
            F.when(can_fit, correlation(coin_return, market_return) ** 2).alias(
                "r_squared"
            ),
        )
    )


def return_factors(facts: DataFrame, components: int = 3) -> DataFrame:
    """Compute the principal components of daily coin returns, with one variable per loaded date.

    Missing days count as zero returns. Executors aggregate the covariance matrix, whose size
    depends only on the number of days. The result is empty if there are too few coins or dates.
    """
    date_keys = get_loaded_date_keys(facts)
    series = materialize(build_change_series(facts, date_keys, gap_value=0.0))
    n_coins, series_differ = series.agg(
        F.count("*"), has_variance(F.xxhash64("changes"))
    ).first()
    if n_coins <= components or len(date_keys) < components:
        return create_small_dataframe(facts.sparkSession, [], _LOADINGS_SCHEMA)
    points = series.select(array_to_vector(F.col("changes")).alias("features"))
    model = PCA(k=components, inputCol="features").fit(points)
    eigenvectors = model.pc.toArray().T.tolist()
    variance_shares = model.explainedVariance.toArray().tolist()
    loadings = [
        (component, date_key, loading, share if series_differ else None)
        for component, (eigenvector, share) in enumerate(
            zip(eigenvectors, variance_shares), start=1
        )
        for date_key, loading in zip(date_keys, eigenvector)
    ]
    return create_small_dataframe(facts.sparkSession, loadings, _LOADINGS_SCHEMA)
