"""Operational audits of layer coverage and of data that a load would lose or misattribute."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake.functions.facts import imputed_measures
from market_lake.functions.times import date_key, date_from_key, utc_day
from market_lake.operators.bronze import with_run_date
from market_lake.operators.days import fill_calendar
from market_lake.operators.loading import with_coin_ids
from market_lake.operators.ordering import top_per_group
from market_lake.schemas import MEASURES, MODEL
from market_lake.sources.scratch import materialize
from market_lake.star import Star


def count_table_rows(warehouse: Star, gold: Mapping[str, DataFrame]) -> DataFrame:
    """Count the total rows in each warehouse table and the rows per run in each given Gold table."""
    warehouse_counts = (
        warehouse.table(name).agg(
            F.lit("warehouse").alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(None).cast("date").alias("run_date"),
            F.count("*").alias("row_count"),
        )
        for name in MODEL
    )
    gold_counts = (
        _union_by_name(
            *(_count_rows_per_run(table, name) for name, table in gold.items())
        )
        .groupBy("run_date")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in gold))
        .unpivot("run_date", list(gold), "table_name", "row_count")
    )
    return _union_by_name(
        *warehouse_counts, gold_counts.withColumn("layer", F.lit("gold"))
    )


def check_daily_loads(facts: DataFrame, gold_facts: DataFrame) -> DataFrame:
    """Check that facts are loaded for each day in the date range of the warehouse and pending runs."""
    pending = gold_facts.select("run_date").distinct()
    return fill_calendar(
        _union_by_name(_count_facts_per_day(facts, "fact_count"), pending)
    ).select(
        "run_date",
        date_key("run_date").alias("date_key"),
        "fact_count",
        (F.col("fact_count") > 0).alias("passed"),
    )


def layer_coverage(
    quotes: DataFrame,
    envelopes: DataFrame,
    silver: DataFrame,
    gold_facts: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Return each day's record counts per layer and the next stage a backfill must run."""
    counts = _union_by_name(
        quotes.groupBy(utc_day("fetched_at").alias("run_date")).agg(
            F.count_distinct("quote_id").alias("feed_quotes")
        ),
        with_run_date(envelopes)
        .groupBy("run_date")
        .agg(F.count_distinct("object_key").alias("bronze_documents")),
        _count_rows_per_run(silver, "silver_rows"),
        _count_rows_per_run(gold_facts, "gold_rows"),
        _count_facts_per_day(facts, "warehouse_facts"),
    )
    return fill_calendar(counts).withColumn(
        "next_stage",
        F.when(F.col("warehouse_facts") > 0, "none")
        .when(F.col("gold_rows") > 0, "load")
        .when(F.col("silver_rows") > 0, "gold")
        .when(F.col("bronze_documents") > 0, "silver")
        .when(F.col("feed_quotes") > 0, "bronze")
        .otherwise("lost"),
    )


def audit_late_facts(gold_facts: DataFrame, facts: DataFrame) -> DataFrame:
    """Report, per pending run and date, whether the facts would load or what blocks them.

    Once a date has any facts, later runs cannot load it, so a small ``holder_facts`` means that a few
    stale quotes block a whole day.
    """
    batches = gold_facts.groupBy("run_date", "date_key").agg(
        F.count("*").alias("facts")
    )
    loaded_counts = facts.groupBy("date_key").agg(F.count("*").alias("stored"))
    earliest_batch = F.min(F.struct("run_date", "facts")).over(
        Window.partitionBy("date_key")
    )
    in_warehouse = F.col("stored").isNotNull()
    return (
        batches.withColumn("earliest", earliest_batch)
        .join(F.broadcast(loaded_counts), "date_key", "left")
        .select(
            "run_date",
            "date_key",
            "facts",
            F.datediff("run_date", date_from_key(F.col("date_key")))
            .cast("long")
            .alias("days_late"),
            F.when(in_warehouse, "in_warehouse")
            .when(F.col("earliest.run_date") < F.col("run_date"), "earlier_run")
            .otherwise("loads")
            .alias("outcome"),
            F.when(~in_warehouse, F.col("earliest.run_date")).alias("holder_run"),
            F.coalesce("stored", "earliest.facts").alias("holder_facts"),
        )
    )


def count_imputed_values(gold_facts: DataFrame) -> DataFrame:
    """Count the values that a load would impute with 0 or the price, per pending run and measure.

    Imputed values are indistinguishable from real ones after loading, so they must be counted first.
    """

    def count_invalid(measure: str) -> Column:
        value = F.col(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("facts"),
            F.count_if(value.isNull()).alias("nulls"),
            F.count_if(F.isnan(value)).alias("nans"),
            F.count_if(F.abs(value) == math.inf).alias("infinities"),
        )

    counts = gold_facts.groupBy("run_date").agg(
        F.array(*map(count_invalid, MEASURES)).alias("measures")
    )
    return counts.select("run_date", F.inline("measures"))


def reconcile_loaded_dates(gold: Star, warehouse: Star) -> DataFrame:
    """Reconcile Gold with the warehouse per coin, for dates present in both.

    The warehouse keeps only the first load of a date, so corrected or late runs can silently diverge.
    Each Gold fact on these dates gets the status 'same', 'differs' (see ``changed_columns``),
    'not_loaded' or 'unknown_coin'.
    """
    value_cols = [*MEASURES, "market_cap_rank"]
    gold_dates, loaded_dates = (
        t.select("date_key").distinct() for t in (gold.facts, warehouse.facts)
    )
    shared_dates = F.broadcast(materialize(gold_dates.intersect(loaded_dates)))
    loaded_facts = warehouse.facts.join(shared_dates, "date_key", "left_semi").select(
        F.col("crypto_key").alias("warehouse_key"),
        "date_key",
        F.struct(*value_cols).alias("stored"),
    )
    warehouse_keys = warehouse.coins.select(
        "coin_id", F.col("crypto_key").alias("warehouse_key")
    )
    changed_cols = F.concat_ws(
        ",", *(F.when(F.col(c) != F.col("stored")[c], c) for c in value_cols)
    )
    return (
        with_coin_ids(
            gold.facts.join(shared_dates, "date_key", "left_semi"), gold.coins
        )
        .withColumns(imputed_measures())
        .join(warehouse_keys, "coin_id", "left")
        .join(loaded_facts, ["warehouse_key", "date_key"], "left")
        .select(
            "run_date",
            "crypto_key",
            "date_key",
            "coin_id",
            "warehouse_key",
            F.when(F.col("warehouse_key").isNull(), "unknown_coin")
            .when(F.col("stored").isNull(), "not_loaded")
            .when(changed_cols == "", "same")
            .otherwise("differs")
            .alias("status"),
            F.nullif(changed_cols, F.lit("")).alias("changed_columns"),
        )
    )


def detect_key_drift(run_coins: DataFrame, stored_coins: DataFrame) -> DataFrame:
    """Report, per run and coin, which coin its facts would map to under the run's surrogate key."""
    # The two smallest coin ids per key are enough to find the smallest one other than a given coin.
    ranked_coins = top_per_group(stored_coins, ["crypto_key"], ["coin_id"], 2, "place")
    coins_per_key = (
        ranked_coins.groupBy("crypto_key")
        .agg(
            F.min("coin_id").alias("first_holder"),
            F.min(F.when(F.col("place") == 2, F.col("coin_id"))).alias("second_holder"),
        )
        .join(
            stored_coins.groupBy("crypto_key").agg(F.count("*").alias("holders")),
            "crypto_key",
        )
    )
    warehouse_keys = stored_coins.select(
        "coin_id", F.col("crypto_key").alias("warehouse_key")
    )
    keys_match = F.col("warehouse_key").eqNullSafe(F.col("crypto_key"))
    return (
        run_coins.join(warehouse_keys, "coin_id", "left")
        .join(coins_per_key, "crypto_key", "left")
        .select(
            "run_date",
            "crypto_key",
            "coin_id",
            "warehouse_key",
            (F.coalesce("holders", F.lit(0)) - keys_match.cast("long")).alias(
                "other_coins"
            ),
            F.when(F.col("first_holder") == F.col("coin_id"), F.col("second_holder"))
            .otherwise(F.col("first_holder"))
            .alias("credited_to"),
            F.when(keys_match, "same")
            .when(F.col("warehouse_key").isNotNull(), "moved")
            .when(F.col("holders").isNotNull(), "new_taken")
            .otherwise("new_free")
            .alias("status"),
        )
    )


def _count_rows_per_run(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("run_date").agg(F.count("*").alias(count_col))


def _count_facts_per_day(facts: DataFrame, count_col: str) -> DataFrame:
    counts = facts.groupBy("date_key").agg(F.count("*").alias(count_col))
    return counts.select(date_from_key(F.col("date_key")).alias("run_date"), count_col)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
