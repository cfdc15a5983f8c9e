"""Attribute facts to coins in a warehouse where surrogate keys were reused.

Facts have no coin id, so the coin is inferred from evidence. From strongest to weakest:

``gold_run``     a retained Gold run has the same quote, which identifies the coin
``sole_holder``  the key was only ever assigned to one coin
``supply``       the implied supply (market cap / price) matches the coin's supply in Gold
``first_seen``   the history segment starts with the coin's first-seen category and platform
``elimination``  only one segment and one coin remain unmatched for the key
``guess``        several remain; they are paired in order, which at least keeps the segments separate

Unattributed facts are marked ``orphan`` (no coin has the key) or ``displaced`` (the coin has a
fact with stronger evidence for that day).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.facts import fact_id, imputed_measures
from market_lake.functions.times import date_from_key
from market_lake.operators.joins import broadcast_if_small
from market_lake.operators.loading import with_coin_ids, assign_surrogate_keys
from market_lake.operators.ordering import first_per_group, top_per_group
from market_lake.sources.scratch import materialize

# Changes in log supply or log price above these thresholds suggest that a key was reassigned.
_SUPPLY_TOLERANCE = 0.05
_PRICE_TOLERANCE = 1.0
_NEARBY_DAYS = 3

_QUOTE_COLUMNS = [
    "date_key",
    "current_price",
    "market_cap",
    "total_volume",
    "market_cap_rank",
]
_SEGMENT_KEY = ["crypto_key", "tenure"]


def attribute_facts(
    facts: DataFrame, coins: DataFrame, gold_facts: DataFrame, gold_coins: DataFrame
) -> DataFrame:
    """Add the inferred ``coin_id`` and its supporting ``evidence`` to every fact."""
    gold_quotes = with_coin_ids(gold_facts, gold_coins).withColumns(imputed_measures())
    gold_quotes = materialize(
        gold_quotes.select("coin_id", *_QUOTE_COLUMNS).join(
            coins, "coin_id", "left_semi"
        )
    )
    key_holders = coins.groupBy("crypto_key").agg(
        F.count("*").alias("holders"), F.min("coin_id").alias("holder")
    )
    # Only dates still retained in Gold can match, so filter to them before shuffling the facts.
    recent_facts = facts.join(
        F.broadcast(gold_quotes.select("date_key").distinct()), "date_key", "left_semi"
    )
    gold_matches = recent_facts.join(
        _filter_single_row_keys(gold_quotes.distinct(), _QUOTE_COLUMNS, "coin_id"),
        _QUOTE_COLUMNS,
    )
    gold_matches = broadcast_if_small(
        gold_matches.select("fact_id", F.col("coin_id").alias("quoted_coin"))
    )
    enriched = materialize(
        facts.join(gold_matches, "fact_id", "left").join(
            key_holders, "crypto_key", "left"
        )
    )
    ambiguous = enriched.filter(F.col("quoted_coin").isNull() & (F.col("holders") > 1))
    ambiguous = materialize(_with_history_segments(ambiguous))
    segment_matches = ambiguous.join(
        _match_segment_owners(ambiguous, coins, gold_quotes), _SEGMENT_KEY
    )
    segment_matches = broadcast_if_small(
        segment_matches.select("fact_id", "coin_id", "evidence")
    )
    sole_holder = F.when(F.col("holders") == 1, F.col("holder"))
    return enriched.join(segment_matches, "fact_id", "left").select(
        *schemas.FACT.names,
        F.coalesce("quoted_coin", sole_holder, "coin_id").alias("coin_id"),
        F.when(F.col("quoted_coin").isNotNull(), "gold_run")
        .when(F.col("holders") == 1, "sole_holder")
        .otherwise(F.coalesce("evidence", F.lit("orphan")))
        .alias("evidence"),
    )


def resolve_key_collisions(coins: DataFrame, attributed: DataFrame) -> DataFrame:
    """Return the coin dimension with unique keys. The coin with the earliest fact keeps a shared key."""
    first_dates = attributed.groupBy("coin_id").agg(F.min("date_key").alias("debut"))
    sort_keys = [F.col("debut").isNull(), "debut", "coin_id"]
    unchanged = first_per_group(
        coins.join(first_dates, "coin_id", "left"), ["crypto_key"], sort_keys
    )
    unchanged = materialize(unchanged.select(coins.columns))
    # New keys must also exceed the keys of orphan facts, which would otherwise join to a re-keyed coin.
    used_keys = coins.select("crypto_key").union(attributed.select("crypto_key"))
    rekeyed = assign_surrogate_keys(
        coins.join(unchanged, "coin_id", "left_anti"), used_keys, ["coin_id"]
    )
    return unchanged.unionByName(rekeyed)


def rekey_facts(attributed: DataFrame, coins: DataFrame) -> DataFrame:
    """Assign each fact its coin's key, preserving ``old_fact_id`` and ``old_crypto_key``.

    An orphan keeps its key. A displaced fact has its key negated, so that it joins to no coin.
    """
    # Most coins keep their key, so join only the changed keys to the facts.
    key_changes = (
        attributed.select("coin_id", "crypto_key")
        .distinct()
        .join(coins.select("coin_id", F.col("crypto_key").alias("new_key")), "coin_id")
        .filter(F.col("new_key") != F.col("crypto_key"))
    )
    rekeyed = (
        attributed.join(
            broadcast_if_small(key_changes), ["coin_id", "crypto_key"], "left"
        )
        .withColumnsRenamed({"fact_id": "old_fact_id", "crypto_key": "old_crypto_key"})
        .withColumn("crypto_key", F.coalesce("new_key", "old_crypto_key"))
    )
    evidence_window = Window.partitionBy("crypto_key", "date_key").orderBy(
        F.col("evidence") != "gold_run", "old_fact_id"
    )
    is_displaced = F.col("_claim") > 1
    return (
        rekeyed.withColumn("_claim", F.row_number().over(evidence_window))
        .withColumns(
            {
                "crypto_key": F.when(is_displaced, -F.col("old_crypto_key")).otherwise(
                    F.col("crypto_key")
                ),
                "coin_id": F.when(~is_displaced, F.col("coin_id")),
                "evidence": F.when(is_displaced, "displaced").otherwise(
                    F.col("evidence")
                ),
            }
        )
        .withColumn("fact_id", fact_id())
        .select(
            *schemas.FACT.names, "coin_id", "evidence", "old_fact_id", "old_crypto_key"
        )
    )


def _log_supply() -> Column:
    return F.log("market_cap") - F.log("current_price")


def _with_history_segments(facts: DataFrame) -> DataFrame:
    """Segment the history of a key shared by n coins at up to n - 1 of its largest supply or price jumps."""
    history_window = Window.partitionBy("crypto_key").orderBy("day")
    # For facts loaded with a zero price or market cap, impute the supply from a nearby day.
    supply = F.coalesce(
        F.last(_log_supply(), ignorenulls=True).over(
            history_window.rangeBetween(-_NEARBY_DAYS, 0)
        ),
        F.first(_log_supply(), ignorenulls=True).over(
            history_window.rangeBetween(0, _NEARBY_DAYS)
        ),
    )

    def measure_level_shift(current: Column) -> Column:
        """Return the size of a sustained change, ignoring a single outlier between equal values."""
        previous = F.lag(current).over(history_window)
        return F.least(
            F.abs(current - previous),
            F.abs(current - F.lag(current, 2).over(history_window)),
            F.abs(F.lead(current).over(history_window) - previous),
        )

    jump_score = F.greatest(
        measure_level_shift(F.col("supply")) / _SUPPLY_TOLERANCE,
        measure_level_shift(F.log("current_price")) / _PRICE_TOLERANCE,
    )
    jump_window = Window.partitionBy("crypto_key").orderBy(
        F.desc_nulls_last("jump"), "day"
    )
    is_change_point = (F.col("jump") > 1) & (
        F.row_number().over(jump_window) < F.col("holders")
    )
    return (
        facts.withColumn("day", F.unix_date(date_from_key(F.col("date_key"))))
        .withColumn("supply", supply)
        .withColumn("jump", jump_score)
        .withColumn("cut", is_change_point)
        .withColumn("tenure", F.count_if("cut").over(history_window))
        .select(
            "fact_id",
            *_SEGMENT_KEY,
            "date_key",
            "category_key",
            "platform_key",
            "supply",
        )
    )


def _match_segment_owners(
    facts: DataFrame, coins: DataFrame, gold_quotes: DataFrame
) -> DataFrame:
    """Match each history segment to a coin with the same key, trying the strongest evidence first."""
    segments = facts.groupBy(_SEGMENT_KEY).agg(
        F.min_by("category_key", "date_key").alias("category_key"),
        F.min_by("platform_key", "date_key").alias("platform_key"),
        F.median("supply").alias("supply"),
    )
    coins = coins.join(segments, "crypto_key", "left_semi")
    supplies = gold_quotes.groupBy("coin_id").agg(
        F.percentile_approx(_log_supply(), 0.5).alias("known")
    )
    segments = materialize(segments)
    coins = materialize(coins.join(supplies, "coin_id", "left"))
    output_columns = [*_SEGMENT_KEY, "coin_id", "evidence"]
    matched = _match_supply(segments, coins).select(output_columns)
    for matcher in (_match_first_seen, _match_remaining):
        matched = materialize(matched)
        unmatched_segments = segments.join(matched, _SEGMENT_KEY, "left_anti")
        unmatched_coins = coins.join(matched, "coin_id", "left_anti")
        matched = matched.union(
            matcher(unmatched_segments, unmatched_coins).select(output_columns)
        )
    return matched


def _match_supply(tenures: DataFrame, coins: DataFrame) -> DataFrame:
    candidates = (
        tenures.join(coins.select("crypto_key", "coin_id", "known"), "crypto_key")
        .withColumn("distance", F.abs(F.col("supply") - F.col("known")))
        .filter(F.col("distance") <= _SUPPLY_TOLERANCE)
    )
    best_matches = first_per_group(candidates, _SEGMENT_KEY, ["distance", "coin_id"])
    best_matches = first_per_group(best_matches, ["coin_id"], ["distance", "tenure"])
    return best_matches.withColumn("evidence", F.lit("supply"))


def _match_first_seen(tenures: DataFrame, coins: DataFrame) -> DataFrame:
    keys = ["crypto_key", "category_key", "platform_key"]
    matches = _filter_single_row_keys(tenures, keys, "tenure").join(
        _filter_single_row_keys(coins, keys, "coin_id"), keys
    )
    return matches.withColumn("evidence", F.lit("first_seen"))


def _match_remaining(tenures: DataFrame, coins: DataFrame) -> DataFrame:
    """Pair the remaining segments and coins by rank, assigning the latest segments to active coins."""
    recency_window = Window.partitionBy("crypto_key").orderBy(F.desc("tenure"))
    tenures = tenures.withColumn("place", F.row_number().over(recency_window))
    max_rank = tenures.agg(F.max("place")).first()[0] or 1
    sort_keys = [F.col("known").isNull(), F.desc("coin_id")]
    ranked_coins = top_per_group(coins, ["crypto_key"], sort_keys, max_rank, "place")
    evidence = (
        F.when(F.count("*") == 1, "elimination").otherwise("guess").alias("evidence")
    )
    return tenures.join(ranked_coins, ["crypto_key", "place"]).join(
        coins.groupBy("crypto_key").agg(evidence), "crypto_key"
    )


def _filter_single_row_keys(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return the keys that occur in exactly one row, along with that row's ``column`` value."""
    groups = df.groupBy(keys).agg(
        F.min(column).alias(column), F.count("*").alias("_rows")
    )
    return groups.filter(F.col("_rows") == 1).drop("_rows")
