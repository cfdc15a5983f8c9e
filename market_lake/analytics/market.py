"""Daily market-wide analytics: rankings, market shares and indices.

Each day has one fact per coin, so no window here partitions the fact table by day alone. Facts are
first aggregated, reduced to the top N rows within each task, or split into smaller partitions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake.functions.statistics import correlation
from market_lake.operators.days import loaded_dates
from market_lake.operators.joins import broadcast_if_small
from market_lake.operators.ordering import add_running_totals, top_per_group
from market_lake.sources.scratch import materialize
from market_lake.star import Star


def top_ranked_facts(facts: DataFrame, coins: DataFrame, count: int = 10) -> DataFrame:
    """Return the top facts by feed rank across all days, newest first on ties, with coin details.

    If joining a small set of top-ranked candidates already yields enough rows, worse ranks cannot
    appear in the result and are filtered out before the join. Otherwise, all facts are joined.
    """
    rank = F.col("market_cap_rank")
    coins = coins.select("crypto_key", "coin_id", "name", "symbol")
    candidates = facts.select("crypto_key", rank).orderBy(rank).limit(10 * count)
    match_count, max_rank = (
        coins.join(F.broadcast(candidates), "crypto_key")
        .agg(F.count("*"), F.max(rank))
        .first()
    )
    if match_count >= count:
        facts = facts.filter(rank <= max_rank)
    joined = facts.join(coins, "crypto_key").select(
        "coin_id", "date_key", "name", "symbol", "current_price", "market_cap", rank
    )
    sort_keys = [rank, F.desc("date_key"), "coin_id"]
    return top_per_group(joined, [], sort_keys, count, "position").select(
        "position", *joined.columns
    )


def rerank_by_cap(facts: DataFrame) -> DataFrame:
    """Compute each fact's daily market cap rank, feed rank error and cumulative market share."""
    ranked = add_running_totals(
        facts.select("date_key", "crypto_key", "market_cap", "market_cap_rank"),
        ["date_key"],
        [F.desc("market_cap"), "crypto_key"],
        {"cap_rank": F.lit(1), "covered": F.col("market_cap")},
    )
    daily_totals = facts.groupBy("date_key").agg(
        F.count("*").alias("coins"), F.sum("market_cap").alias("total")
    )
    # The two sums accumulate in different orders and can round differently, so set the last row to 1.
    cumulative_share = F.when(F.col("cap_rank") == F.col("coins"), 1.0).otherwise(
        F.try_divide("covered", "total")
    )
    return ranked.join(F.broadcast(daily_totals), "date_key").select(
        "date_key",
        "crypto_key",
        "cap_rank",
        (F.col("market_cap_rank") - F.col("cap_rank")).alias("rank_error"),
        F.when(F.col("total") != 0, cumulative_share).alias("covered_share"),
    )


def entries_and_exits(facts: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the coins that enter or exit the feed's top N between consecutive loaded days."""
    rank = F.col("market_cap_rank")
    candidate_keys = (
        facts.filter(rank.between(1, top_n)).select("crypto_key").distinct()
    )
    ranks = facts.join(
        broadcast_if_small(candidate_keys), "crypto_key", "left_semi"
    ).join(F.broadcast(loaded_dates(facts)), "date_key")

    def make_date_pair(earlier_col: str, later_col: str) -> Column:
        return F.struct(
            F.col(earlier_col).alias("earlier"), F.col(later_col).alias("later")
        )

    # Each fact belongs to two pairs of loaded days: (previous, current) and (current, next).
    date_pairs = F.array(
        make_date_pair("previous_date_key", "date_key"),
        make_date_pair("date_key", "next_date_key"),
    )
    rank_changes = (
        ranks.select("crypto_key", "date_key", rank, F.inline(date_pairs))
        .dropna(subset=["earlier", "later"])
        .groupBy("crypto_key", "earlier", "later")
        .agg(
            F.min(F.when(F.col("date_key") == F.col("earlier"), rank)).alias(
                "rank_before"
            ),
            F.min(F.when(F.col("date_key") == F.col("later"), rank)).alias("rank_now"),
        )
    )
    was_in_top, is_in_top = (
        F.coalesce(c, F.lit(0)).between(1, top_n) for c in ("rank_before", "rank_now")
    )
    return rank_changes.filter(was_in_top != is_in_top).select(
        F.col("later").alias("date_key"),
        "crypto_key",
        F.col("earlier").alias("previous_date_key"),
        F.when(is_in_top, "entry").otherwise("exit").alias("movement"),
        "rank_before",
        "rank_now",
    )


def category_dominance(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each category's daily size, volume, market share and cap-weighted price change."""
    daily_totals = facts.groupBy("date_key", "category_key").agg(
        F.count("*").alias("coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.sum(F.col("price_change_pct_24h") * F.col("market_cap")).alias(
            "weighted_change"
        ),
    )
    market_total = F.sum("total_market_cap").over(Window.partitionBy("date_key"))
    return daily_totals.join(categories, "category_key", "left").select(
        "date_key",
        "category_key",
        "category_name",
        "coins",
        "total_market_cap",
        "total_volume",
        F.try_divide("total_market_cap", market_total).alias("cap_share"),
        F.try_divide("weighted_change", "total_market_cap").alias(
            "weighted_change_pct"
        ),
    )


def monthly_rollup(model: Star) -> DataFrame:
    """Aggregate monthly facts, distinct coins and volume by category and platform, with all subtotals."""
    month_cols = ["year", "month"]
    category_col = "category_name"
    platform_col = "platform_name"
    # Pre-aggregate by coin and month so the four grouping sets expand far fewer rows.
    per_coin = (
        model.facts.join(
            F.broadcast(model.dates.select("date_key", *month_cols)), "date_key"
        )
        .groupBy(*month_cols, "category_key", "platform_key", "crypto_key")
        .agg(F.count("*").alias("facts"), F.sum("total_volume").alias("total_volume"))
        .join(model.categories, "category_key")
        .join(model.platforms, "platform_key")
    )
    grains = [
        [*month_cols, category_col, platform_col],
        [*month_cols, category_col],
        [*month_cols, platform_col],
        month_cols,
    ]
    grain_label = F.get(
        F.lit(["both", "category", "platform", "total"]), F.grouping_id().cast("int")
    )
    return (
        per_coin.groupingSets(grains, *grains[0])
        .agg(
            grain_label.alias("grain"),
            F.sum("facts").alias("facts"),
            F.count_distinct("crypto_key").alias("coins"),
            F.sum("total_volume").alias("total_volume"),
        )
        .select(
            *month_cols,
            "grain",
            category_col,
            platform_col,
            "facts",
            "coins",
            "total_volume"
        )
    )


def top_movers(facts: DataFrame, coins: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers, using the name that sorts first for each coin key."""
    pct_change = F.col("price_change_pct_24h")
    price_moves = facts.filter(pct_change != 0).select(
        "date_key",
        F.when(pct_change > 0, "gainer").otherwise("loser").alias("side"),
        "crypto_key",
        pct_change,
        "current_price",
    )
    sort_keys = [F.abs(pct_change).desc(), "crypto_key"]
    movers = top_per_group(
        price_moves, ["date_key", "side"], sort_keys, count, "position"
    )
    names = coins.groupBy("crypto_key").agg(F.min("name").alias("name"))
    return movers.join(names, "crypto_key", "left").select(
        "date_key",
        "side",
        "position",
        "crypto_key",
        "name",
        pct_change,
        "current_price",
    )


def cap_weighted_index(facts: DataFrame) -> DataFrame:
    """Compute a chain-linked index weighted by market cap.

    Each return uses only coins priced on both days, so listings and delistings do not move the index.
    """
    dates = materialize(loaded_dates(facts))
    coin_window = Window.partitionBy("crypto_key").orderBy("date_key")
    previous_fact = F.lag(F.struct("date_key", "current_price", "market_cap")).over(
        coin_window
    )
    weight = F.col("before.market_cap")
    daily_returns = (
        facts.filter(F.col("current_price") > 0)
        .withColumn("before", previous_fact)
        .join(F.broadcast(dates), "date_key")
        .filter((F.col("before.date_key") == F.col("previous_date_key")) & (weight > 0))
        .groupBy("date_key")
        .agg(
            F.count("*").alias("members"),
            (
                F.sum(
                    weight
                    * (F.col("current_price") / F.col("before.current_price") - 1)
                )
                / F.sum(weight)
            ).alias("index_return"),
        )
    )
    index_level = F.product(1 + F.col("index_return")).over(Window.orderBy("date_key"))
    return (
        dates.select("date_key")
        .join(F.broadcast(daily_returns), "date_key", "left")
        .fillna({"members": 0, "index_return": 0.0})
        .withColumn("index_level", index_level)
    )


def capped_weights(facts: DataFrame, limit: float = 0.1) -> DataFrame:
    """Compute daily market cap weights capped at ``limit``, redistributing the excess pro rata.

    Iterative capping converges to weight = min(limit, scale * market_cap). With the k largest coins
    capped, scale is (1 - k * limit) / (total market cap of the rest), and the correct k maximizes it.
    At most 1 / limit coins can be capped, so only those are ranked and no iteration is needed.
    Days with too few coins to satisfy the limit fall back to equal weights.
    """
    if not 0 < limit <= 1:
        raise ValueError("limit must lie in (0, 1]")
    market_caps = facts.filter(F.col("market_cap") > 0).select(
        "date_key", "crypto_key", "market_cap"
    )
    sort_keys = [F.desc("market_cap"), "crypto_key"]
    top_coins = materialize(
        top_per_group(
            market_caps, ["date_key"], sort_keys, math.ceil(1 / limit), "place"
        )
    )
    # Sum the tail directly: subtracting the top coins from the total would lose it to rounding error.
    tail_totals = (
        market_caps.join(
            F.broadcast(top_coins), ["date_key", "crypto_key"], "left_anti"
        )
        .groupBy("date_key")
        .agg(F.sum("market_cap").alias("tail_cap"), F.count("*").alias("tail_coins"))
    )
    reverse_rank_window = Window.partitionBy("date_key").orderBy(F.desc("place"))
    daily_scales = (
        top_coins.join(F.broadcast(tail_totals), "date_key", "left")
        .fillna({"tail_cap": 0.0, "tail_coins": 0})
        .withColumn(
            "uncapped",
            F.col("tail_cap") + F.sum("market_cap").over(reverse_rank_window),
        )
        .groupBy("date_key")
        .agg(
            F.max((1 - (F.col("place") - 1) * limit) / F.col("uncapped")).alias(
                "scale"
            ),
            F.max("uncapped").alias("total"),
            (F.count("*") + F.max("tail_coins")).alias("coins"),
        )
    )
    capped_weight = F.least(F.lit(limit), F.col("scale") * F.col("market_cap"))
    return market_caps.join(F.broadcast(daily_scales), "date_key").select(
        "date_key",
        "crypto_key",
        (F.col("market_cap") / F.col("total")).alias("raw_weight"),
        F.when(F.col("coins") * limit <= 1, 1 / F.col("coins"))
        .otherwise(capped_weight)
        .alias("weight"),
    )


def leader_correlations(facts: DataFrame, count: int = 50) -> DataFrame:
    """Compute pairwise correlations of daily price changes for the top coins by summed market cap.

    ``count`` bounds the size of the correlation matrix, regardless of the total number of coins.
    """
    top_coins = (
        facts.groupBy("crypto_key")
        .agg(F.sum("market_cap").alias("total"))
        .orderBy(F.desc("total"), "crypto_key")
        .limit(count)
    )
    changes = facts.join(F.broadcast(top_coins), "crypto_key", "left_semi")
    changes = materialize(
        changes.select("date_key", "crypto_key", "price_change_pct_24h")
    )
    return (
        changes.toDF("date_key", "key_a", "a")
        .join(changes.toDF("date_key", "key_b", "b"), "date_key")
        .filter(F.col("key_a") < F.col("key_b"))
        .groupBy("key_a", "key_b")
        .agg(
            F.count("*").alias("shared_days"),
            F.when(F.count("*") >= 3, correlation("a", "b")).alias("correlation"),
        )
    )
