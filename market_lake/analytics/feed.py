"""Data quality checks on the polled quote feed, which may be heavily skewed toward one coin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.functions.numbers import finite_or_null
from market_lake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    parse_instant,
    utc_day,
)
from market_lake.operators.ordering import add_previous_non_null
from market_lake.operators.percentiles import exact_percentiles
from market_lake.operators.quotes import filter_valid_quotes
from market_lake.sources.scratch import materialize


def freshness(quotes: DataFrame) -> DataFrame:
    """Report daily update-to-fetch lag in seconds and the number of quotes updated on another day."""
    deliveries = quotes.select(
        "quote_id",
        "fetched_at",
        parse_instant(F.col("last_updated")).alias("updated_at"),
    ).distinct()
    lags = materialize(
        deliveries.select(
            utc_day("fetched_at").alias("run_date"),
            (micros_between("updated_at", "fetched_at") / MICROS_PER_SECOND).alias(
                "lag"
            ),
            (utc_day("updated_at") != utc_day("fetched_at")).alias("other_day"),
        )
    )
    counts = lags.groupBy("run_date").agg(
        F.count("*").alias("quotes"),
        F.count_if(F.col("lag").isNull()).alias("undated"),
        F.count_if("other_day").alias("other_day"),
        F.max("lag").alias("max_lag"),
    )
    percentiles = exact_percentiles(
        lags, "run_date", "lag", {"median_lag": 0.5, "p99_lag": 0.99}
    )
    return counts.join(F.broadcast(percentiles), "run_date", "left").select(
        "run_date", "quotes", "undated", "other_day", "median_lag", "p99_lag", "max_lag"
    )


def check_reported_changes(quotes: DataFrame) -> DataFrame:
    """Return each quote's reported 24-hour change alongside the change derived from a base quote.

    The base is the same coin's latest quote that is at least 24 hours older. To perform this as-of
    lookup without a self-join, each quote is added to its coin's timeline twice: as a base row at its
    own timestamp, and as a probe row 24 hours earlier, sorted after base rows with the same timestamp.
    Each probe row then matches the last preceding base row.
    """
    valid_quotes = filter_valid_quotes(quotes).select(
        "quote_id", "id", "updated_at", "current_price", "price_change_24h"
    )
    is_probe = F.col("is_question")
    timeline = (
        valid_quotes.distinct()
        .withColumn("is_question", F.explode(F.lit([False, True])))
        .withColumn(
            "moment",
            F.unix_micros("updated_at") - is_probe.cast("long") * MICROS_PER_DAY,
        )
    )
    base = F.when(~is_probe, F.struct("quote_id", "updated_at", "current_price"))
    with_base = add_previous_non_null(
        timeline, "id", ["moment", "is_question", "quote_id"], base, "base"
    )
    return with_base.filter(is_probe & F.col("base").isNotNull()).select(
        "quote_id",
        "id",
        F.col("base.quote_id").alias("base_quote_id"),
        (micros_between("base.updated_at", "updated_at") / MICROS_PER_HOUR).alias(
            "base_age_hours"
        ),
        (F.col("current_price") - F.col("base.current_price")).alias("derived_change"),
        finite_or_null(F.col("price_change_24h")).alias("reported_change"),
    )
