"""Single-pass, bounded-memory approximations for tables too large to sort or count exactly."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from market_lake import schemas
from market_lake.analytics.dashboards import distinct_key_names
from market_lake.functions.numbers import is_finite
from market_lake.functions.times import key_of_day, utc_day
from market_lake.schemas import LONG, STRING
from market_lake.sources.scratch import materialize
from market_lake.star import Star

NAME_SKETCHES = schemas.columns(
    date_key=LONG, sheet=STRING, label=STRING, sketch=BinaryType()
)

# 2^14 registers give a standard error of 0.8% at about 8 KB per sketch.
_HLL_PRECISION = 14
_SKETCH_POOLS = 1000


def approx_price_quartiles(
    quotes: DataFrame, rank_error: float = 0.001, max_tasks: int = 20_000
) -> DataFrame:
    """Estimate quartiles of finite prices per day, plus an overall row with a null ``run_date``.

    Each task emits one summary per day to be merged, so the scan is limited to ``max_tasks`` tasks.
    """
    prices = quotes.filter(is_finite("current_price")).select(
        utc_day("fetched_at").alias("run_date"), F.col("current_price").alias("price")
    )
    quartiles = F.percentile_approx(
        "price", [0.25, 0.5, 0.75], math.ceil(1 / rank_error)
    )
    return (
        prices.coalesce(max_tasks)
        .rollup("run_date")
        .agg(
            F.count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
            F.max("price").alias("max_price"),
        )
    )


def find_frequent_coins(quotes: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all IDs with at least ``min_share`` of the rows, and none below half that.

    Input partitions are grouped into a bounded number of frequent-items sketches, so no task has to
    merge a sketch from every partition. A sketch with m counters overcounts by at most 3.5 / m of its
    rows, here ``min_share / 8``, and any ID it omits has a share below ``min_share / 4``. The summed
    counts are therefore accurate enough for a threshold of ``0.7 * min_share`` to meet both guarantees.
    """
    k = math.ceil(8 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("id"), F.lit(k), F.lit(math.ceil(3.5 * k))
    )
    partial_counts = materialize(
        quotes.filter(F.col("id").isNotNull())
        .groupBy((F.spark_partition_id() % _SKETCH_POOLS).alias("pool"))
        .agg(top_k.alias("top"), F.count("*").alias("quotes"))
    )
    return (
        partial_counts.select(F.inline("top").alias("id", "quotes"))
        .groupBy("id")
        .agg(F.sum("quotes").alias("approx_quotes"))
        .withColumn("total_quotes", partial_counts.agg(F.sum("quotes")).scalar())
        .filter(F.col("approx_quotes") >= 0.7 * min_share * F.col("total_quotes"))
    )


def daily_name_sketches(model: Star) -> DataFrame:
    """Build daily HyperLogLog sketches of coin names, per category and per platform."""
    named_facts = model.facts.join(distinct_key_names(model.coins), "crypto_key")
    # Hash the names first because the sketch ignores empty strings.
    name_hashes = (
        named_facts.select(
            "date_key", F.xxhash64("name").alias("name"), "category_key", "platform_key"
        )
        .toDF("date_key", "name", "category", "platform")
        .unpivot(["date_key", "name"], ["category", "platform"], "sheet", "key")
    )
    labels = model.categories.select(
        F.lit("category"), "category_key", "category_name"
    ).union(model.platforms.select(F.lit("platform"), "platform_key", "platform_name"))
    return (
        name_hashes.join(labels.toDF("sheet", "key", "label"), ["sheet", "key"])
        .groupBy("date_key", "sheet", "label")
        .agg(F.hll_sketch_agg("name", _HLL_PRECISION).alias("sketch"))
    )


def distinct_names(
    sketches: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Estimate distinct name counts for a date range by merging the output of ``daily_name_sketches``."""
    return (
        sketches.filter(
            F.col("date_key").between(key_of_day(start_date), key_of_day(end_date))
        )
        .groupBy("sheet", "label")
        .agg(
            F.count("*").alias("days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_names"),
        )
    )
