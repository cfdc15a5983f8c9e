"""Next-day price range forecasts for each coin, backtested on the most recent days."""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake.analytics.history import filter_priced_facts
from market_lake.functions.facts import relative_range
from market_lake.functions.numbers import finite_or_null
from market_lake.operators.days import with_full_date
from market_lake.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = ("constant", "last_day", "last_3_days", "last_30_days", "recent_moves")
# Shrinks the weights towards 0, where the forecast is the coin's weekly level. Minor given enough data.
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class Backtest:
    """Test-period forecasts, with the mean absolute error of the model and a previous-day baseline.

    With no ``training_rows``, all weights are 0 and each forecast is its coin's weekly level.
    """

    forecasts: DataFrame
    training_rows: int
    rows: int
    error: float | None
    baseline_error: float | None


def forecast_ranges(
    facts: DataFrame, dates: DataFrame, test_days: int = 14
) -> Backtest:
    """Train on the facts before the last ``test_days``, then forecast each test day one day ahead.

    Volatility clusters in time, so a linear model pooled across coins combines each coin's rolling
    means over several horizons (after Corsi, "A Simple Approximate Long-Memory Model of Realized
    Volatility", 2009). It is fitted in log space, so bad ticks have little influence and large ranges
    need no cap. All features come from facts before the forecast date.
    """
    dated_facts = with_full_date(filter_priced_facts(facts), dates)
    last_day = dated_facts.agg(F.max("epoch_day")).scalar()
    examples = materialize(
        _build_examples(dated_facts).withColumn(
            "is_test", F.col("epoch_day") > last_day - test_days
        )
    )
    forecast, training_rows = _fit_ridge(examples.filter(~F.col("is_test")))
    forecasts = examples.filter("is_test").select(
        "crypto_key", "full_date", "actual", "baseline", forecast.alias("predicted")
    )
    errors = (
        F.avg(F.abs(F.col(name) - F.col("actual")))
        for name in ("predicted", "baseline")
    )
    backtest = Backtest(
        forecasts, training_rows, *forecasts.agg(F.count("*"), *errors).first()
    )
    log.info(
        "Range forecast over %d rows: mean absolute error %s, baseline %s",
        backtest.rows,
        backtest.error,
        backtest.baseline_error,
    )
    return backtest


def _build_examples(dated_facts: DataFrame) -> DataFrame:
    """Build a row of lagged features for each fact whose coin also has a fact on the previous day.

    ``level`` is the mean log range of the prior week; ``target`` and the features are relative to it.
    """
    coin_window = Window.partitionBy("crypto_key").orderBy("epoch_day")
    # A non-positive range means an imputed or swapped high and low. Its log is null, so it is ignored.
    log_range = finite_or_null(F.log("actual"))

    def trailing_mean(value: Column, days: int) -> Column:
        return F.avg(value).over(coin_window.rangeBetween(-days, -1))

    log_features = {
        "last_day": trailing_mean(log_range, 1),
        "last_3_days": trailing_mean(log_range, 3),
        "last_30_days": trailing_mean(log_range, 30),
        "recent_moves": trailing_mean(F.log(F.abs("price_change_pct_24h") / 100), 7),
    }
    level = F.coalesce(trailing_mean(log_range, 7), trailing_mean(log_range, 30))
    return (
        dated_facts.withColumn("actual", relative_range())
        .withColumns(
            {
                "baseline": trailing_mean(F.col("actual"), 1),
                "level": level,
                **log_features,
            }
        )
        .filter(F.col("baseline").isNotNull())
        .select(
            "crypto_key",
            "full_date",
            "epoch_day",
            "actual",
            "baseline",
            "level",
            (log_range - F.col("level")).alias("target"),
            F.lit(1.0).alias("constant"),
            *(
                F.coalesce(F.col(name) - F.col("level"), F.lit(0.0)).alias(name)
                for name in log_features
            ),
        )
    )


def _fit_ridge(training: DataFrame) -> tuple[Column, int]:
    """Solve the ridge normal equations and return the forecast expression and training row count.

    The forecast is 0 for a coin with no positive range in the last 30 days.
    """
    products = (
        F.sum(F.col(a) * F.col(b)) for a in _FEATURES for b in (*_FEATURES, "target")
    )
    n_rows, *sums = (
        training.dropna(subset="target").agg(F.count("*"), *products).first()
    )
    moments = np.array([total or 0.0 for total in sums]).reshape(len(_FEATURES), -1)
    weights = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), moments[:, -1]
    )
    terms = (F.col(name) * float(weight) for name, weight in zip(_FEATURES, weights))
    return (
        F.coalesce(finite_or_null(F.exp(sum(terms, F.col("level")))), F.lit(0.0)),
        n_rows,
    )
