"""Anomaly scoring for bad quotes that pass rule-based validation, such as a price off by a factor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.functions.numbers import finite_or_null, is_finite
from market_lake.functions.times import MICROS_PER_SECOND, micros_between, parse_instant
from market_lake.operators.joins import with_group_summary
from market_lake.schemas import DOUBLE, FULL_RECORD
from market_lake.sources.scratch import materialize

# Minimum scale (z-score denominator) for each signal, however low the feed's variance is.
_RESOLUTION = {
    "price_off_own_level": 1.5,
    "volume_off_own_level": 0.1,
    "range_off_own_level": 0.1,
    "cap_off_supply": 0.01,
    "price_outside_range": 0.01,
    "high_below_low": 0.0001,
    "change_off_percentage": 0.002,
    "quote_age": 0.1,
    "dated_ahead": 10.0,
    "non_finite_values": 0.1,
}
_BASELINE_MEASURES = ("price", "volume", "range")
_ASSUMED_RANGE = 0.1
# The 95th percentile of a normal distribution, in standard deviations.
_Z_95 = 1.645


def score_quotes(quotes: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each quote's ``score``, its highest-scoring signal as ``reason``, and ``is_anomaly``.

    Signals compare a quote with its coin's baseline and check its fields for consistency. Each
    signal's median and lower and upper scales are estimated from percentiles of the whole feed,
    so they are robust to outliers. The score is the largest robust z-score across signals.
    ``level_quotes`` is the number of quotes in the coin's baseline; a single quote is its own baseline.
    """
    signals = materialize(_compute_signals(quotes))
    signal_stats = signals.agg(
        *(F.percentile_approx(s, [0.05, 0.5, 0.95], 1000) for s in _RESOLUTION)
    )
    deviations = [
        F.struct(
            _deviation(name, percentiles).alias("score"), F.lit(name).alias("reason")
        )
        for name, percentiles in zip(_RESOLUTION, signal_stats.first())
    ]
    score = F.col("worst.score")
    return signals.withColumn("worst", F.greatest(*deviations)).select(
        "quote_id",
        "id",
        "fetched_at",
        "current_price",
        score,
        F.when(score > 0, F.col("worst.reason")).alias("reason"),
        (score >= threshold).alias("is_anomaly"),
        "level_quotes",
    )


def _deviation(signal: str, percentiles: list[float] | None) -> Column:
    p05, median, p95 = percentiles or (0.0, 0.0, 0.0)
    lower_scale, upper_scale = (
        max(gap / _Z_95, _RESOLUTION[signal]) for gap in (median - p05, p95 - median)
    )
    value = F.col(signal)
    return F.greatest(
        (median - value) / lower_scale, (value - median) / upper_scale, F.lit(0.0)
    )


def _compute_signals(quotes: DataFrame) -> DataFrame:
    """Return one row of signals per quote. A signal with missing inputs is null."""

    def ln(name: str) -> Column:
        return F.log(finite_or_null(F.col(name)))

    price = ln("current_price")
    high = ln("high_24h")
    low = ln("low_24h")
    price_24h_ago = F.col("current_price") - F.col("price_change_24h")
    age = (
        micros_between(parse_instant(F.col("last_updated")), "fetched_at")
        / MICROS_PER_SECOND
    )
    measures = [field.name for field in FULL_RECORD if field.dataType == DOUBLE]
    metrics = {
        "price": price,
        "volume": ln("total_volume"),
        "range": F.log(high - low),
        "cap_off_supply": ln("market_cap") - price - ln("circulating_supply"),
        "price_outside_range": F.when(
            high >= low, F.greatest(price - high, low - price, F.lit(0.0))
        ),
        "high_below_low": F.greatest(low - high, F.lit(0.0)),
        "change_off_percentage": finite_or_null(
            price
            - F.log(price_24h_ago)
            - F.log1p(F.col("price_change_percentage_24h") / 100)
        ),
        "quote_age": F.log1p(F.greatest(age, F.lit(0.0)) / 3600),
        "dated_ahead": F.greatest(-age, F.lit(0.0)),
        "non_finite_values": sum(
            F.when(~is_finite(m), 1.0).otherwise(0.0) for m in measures
        ),
    }
    quote_cols = ("quote_id", "id", "fetched_at", "current_price")
    quote_metrics = materialize(
        quotes.withColumns(metrics).select(*quote_cols, *metrics).distinct()
    )
    return _with_baseline_deviations(quote_metrics).select(
        *quote_cols, *_RESOLUTION, "level_quotes"
    )


def _with_baseline_deviations(df: DataFrame) -> DataFrame:
    """Add each baseline measure's deviation from its coin's median, even for coins with few quotes."""

    def median(name: str) -> Column:
        # Average the lower and upper medians, so the baseline of two quotes is their midpoint.
        lower, upper = (
            sign * F.percentile_approx(sign * F.col(name), 0.5, 100) for sign in (1, -1)
        )
        return ((lower + upper) / 2).alias(f"own_{name}")

    counts = F.count("*").alias("level_quotes"), F.count("range").alias("ranges")
    with_baselines = with_group_summary(
        df, "id", "quote_id", *counts, *map(median, _BASELINE_MEASURES)
    )
    with_baselines = with_baselines.unionByName(
        df.filter(F.col("id").isNull()), allowMissingColumns=True
    )
    deviations = {
        f"{n}_off_own_level": F.col(n) - F.col(f"own_{n}") for n in _BASELINE_MEASURES
    }

    # Scale price deviation by the coin's typical daily range: 5% is anomalous only for a pegged coin.
    # Shrink that range towards the feed median, weighted as one quote, to stabilise it for new coins.
    feed_range = df.agg(F.percentile_approx("range", 0.5, 1000)).scalar()
    feed_range = F.coalesce(feed_range, F.log(F.lit(_ASSUMED_RANGE)))
    coin_offset = (
        (F.col("own_range") - feed_range) * F.col("ranges") / (F.col("ranges") + 1)
    )
    typical_range = F.exp(feed_range + F.coalesce(coin_offset, F.lit(0.0)))
    deviations["price_off_own_level"] = F.try_divide(
        deviations["price_off_own_level"], typical_range
    )
    return with_baselines.withColumns(deviations).fillna({"level_quotes": 0})
