"""Price history reports per coin.

A key has at most one fact per day, so window partitions are bounded by the number of days and there
are no hot keys. Each report shuffles the facts once, by key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from market_lake.operators.days import loaded_dates, with_full_date
from market_lake.operators.joins import prepare_for_skew_join

# Steps per block in which the EMA is computed as a weighted sum; small enough to avoid overflow.
_EMA_BLOCK_SIZE = 64


def filter_priced_facts(facts: DataFrame) -> DataFrame:
    """Return facts with a positive price. Missing prices are imputed as 0 on load."""
    return facts.filter(F.col("current_price") > 0)


def find_history_gaps(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Find date gaps between each key's facts. ``loaded_days`` is 0 for a warehouse-wide gap."""
    dated_facts = with_full_date(facts, dates)
    numbered = dated_facts.join(F.broadcast(loaded_dates(dated_facts)), "date_key")
    previous = F.lag(F.struct("full_date", "date_number")).over(_date_key_window())
    return (
        numbered.withColumn("before", previous)
        .select(
            "crypto_key",
            F.date_add("before.full_date", 1).alias("gap_start"),
            F.date_sub("full_date", 1).alias("gap_end"),
            (F.datediff("full_date", "before.full_date") - 1)
            .cast("long")
            .alias("gap_days"),
            (F.col("date_number") - F.col("before.date_number") - 1)
            .cast("long")
            .alias("loaded_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def latest_coin_snapshot(
    facts: DataFrame, coins: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return each coin's latest price, market cap and rank, with returns over at least 7 and 30 days."""
    dated_facts = with_full_date(filter_priced_facts(facts), dates)

    def trailing_return(days: int) -> Column:
        lookback_window = _epoch_day_window().rangeBetween(
            Window.unboundedPreceding, -days
        )
        return (
            F.col("current_price") / F.last("current_price").over(lookback_window) - 1
        )

    latest = dated_facts.withColumns(
        {
            "return_7d": trailing_return(7),
            "return_30d": trailing_return(30),
            "is_last": F.lead("date_key").over(_epoch_day_window()).isNull(),
        }
    ).filter("is_last")
    max_date = dated_facts.agg(F.max("full_date")).scalar()
    return (
        prepare_for_skew_join(latest)
        .join(coins.select("crypto_key", "coin_id", "name"), "crypto_key")
        .select(
            "coin_id",
            "name",
            "full_date",
            (F.col("full_date") == max_date).alias("is_current"),
            "current_price",
            "market_cap",
            "market_cap_rank",
            "return_7d",
            "return_30d",
        )
    )


def weekly_bars(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate facts into weekly (Monday to Sunday) OHLCV bars per key."""
    week_start = F.date_sub("full_date", F.weekday("full_date"))
    return (
        with_full_date(filter_priced_facts(facts), dates)
        .groupBy("crypto_key", week_start.alias("week_start"))
        .agg(
            F.min_by("current_price", "date_key").alias("open_price"),
            F.max("high_24h").alias("high_price"),
            F.min("low_24h").alias("low_price"),
            F.max_by("current_price", "date_key").alias("close_price"),
            F.sum("total_volume").alias("total_volume"),
            F.count("*").alias("days"),
        )
    )


def rolling_stats(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute moving price averages and the standard deviation of daily changes over calendar days."""
    window_7d, window_30d = (
        _epoch_day_window().rangeBetween(1 - days, Window.currentRow)
        for days in (7, 30)
    )
    return with_full_date(filter_priced_facts(facts), dates).select(
        "crypto_key",
        "full_date",
        F.avg("current_price").over(window_7d).alias("avg_price_7d"),
        F.avg("current_price").over(window_30d).alias("avg_price_30d"),
        F.count("*").over(window_30d).alias("facts_30d"),
        F.stddev_samp("price_change_pct_24h").over(window_30d).alias("change_std_30d"),
    )


def max_drawdowns(facts: DataFrame) -> DataFrame:
    """Return each key's maximum drawdown, with its peak, trough and recovery dates."""
    price = F.col("current_price")
    date_key = F.col("date_key")
    full_window = _date_key_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Negate the date so that the struct maximum breaks ties by earliest date.
    peak = F.max(F.struct(price.alias("price"), -date_key, date_key)).over(
        _date_key_window()
    )
    drawdown = F.struct(
        (1 - price / F.col("peak.price")).alias("depth"), -date_key, date_key, "peak"
    )
    max_drawdown = F.col("worst")
    is_recovered = (date_key > max_drawdown["date_key"]) & (
        price >= max_drawdown["peak"]["price"]
    )
    has_drawdown = max_drawdown["depth"] > 0
    return (
        filter_priced_facts(facts)
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(full_window))
        .groupBy("crypto_key")
        .agg(
            F.max(max_drawdown["depth"]).alias("max_drawdown"),
            F.min(F.when(has_drawdown, max_drawdown["peak"]["date_key"])).alias(
                "peak_date_key"
            ),
            F.min(F.when(has_drawdown, max_drawdown["date_key"])).alias(
                "trough_date_key"
            ),
            F.min(F.when(has_drawdown & is_recovered, date_key)).alias(
                "recovery_date_key"
            ),
        )
    )


def exponential_moving_averages(
    facts: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute an ``ema_<span>`` column per span, with a smoothing factor of 2 / (span + 1) per fact.

    The recurrence is unrolled into window sums so that it runs in the JVM. Within a block of steps,
    the EMA is a running sum of rescaled prices. Earlier blocks contribute their own sums, each decayed
    by its age, so the full history is included and no power grows large enough to overflow.
    """
    if min(spans) < 2:
        raise ValueError("A span must be at least 2")
    step = F.col("step")
    offset = F.col("step") % _EMA_BLOCK_SIZE
    block_window = Window.partitionBy("crypto_key", "block").orderBy("date_key")
    prior_window = _date_key_window().rowsBetween(Window.unboundedPreceding, -1)
    decays = {f"ema_{span}": 1 - 2 / (span + 1) for span in spans}

    def sum_current_block(decay: float) -> Column:
        weighted_price = F.when(step == 0, 1.0).otherwise(1 - decay) * F.col(
            "current_price"
        )
        return F.sum(weighted_price * F.pow(decay, -offset)).over(block_window) * F.pow(
            decay, offset
        )

    def sum_prior_blocks(name: str, decay: float) -> Column:
        block_sums = F.collect_list(
            F.when(offset == _EMA_BLOCK_SIZE - 1, F.col(name))
        ).over(prior_window)
        carryover = F.aggregate(
            block_sums, F.lit(0.0), lambda acc, x: acc * decay**_EMA_BLOCK_SIZE + x
        )
        return carryover * F.pow(decay, offset + 1)

    return (
        filter_priced_facts(facts)
        .withColumn("step", F.row_number().over(_date_key_window()) - 1)
        .withColumn("block", step - offset)
        .withColumns({name: sum_current_block(decay) for name, decay in decays.items()})
        .select(
            "crypto_key",
            "date_key",
            *(
                (F.col(n) + sum_prior_blocks(n, decay)).alias(n)
                for n, decay in decays.items()
            ),
        )
    )


def _date_key_window() -> WindowSpec:
    return Window.partitionBy("crypto_key").orderBy("date_key")


def _epoch_day_window() -> WindowSpec:
    return Window.partitionBy("crypto_key").orderBy("epoch_day")
