"""Coin identity reports: attribute history, missing mappings and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_lake.functions.text import normalize_symbol
from market_lake.operators.components import connected_components
from market_lake.operators.joins import with_group_summary
from market_lake.operators.ordering import first_per_group
from market_lake.sources.scratch import materialize


def build_attribute_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's name and symbol, with validity ranges by run date."""
    attributes = silver.select("coin_id", "run_date", "pos", "name", "symbol")
    daily = first_per_group(attributes, ["coin_id", "run_date"], ["pos"])
    coin_window = Window.partitionBy("coin_id").orderBy("run_date")
    tracked_attrs = F.struct("name", "symbol")
    versions = (
        daily.withColumn(
            "changed", ~tracked_attrs.eqNullSafe(F.lag(tracked_attrs).over(coin_window))
        )
        .withColumn("version", F.count_if("changed").over(coin_window))
        .groupBy("coin_id", "version", "name", "symbol")
        .agg(F.min("run_date").alias("valid_from"), F.count("*").alias("runs"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("coin_id").orderBy("version")
    )
    return versions.select(
        "coin_id",
        "version",
        "name",
        "symbol",
        "valid_from",
        valid_to.alias("valid_to"),
        "runs",
    )


def find_unmapped_coins(silver: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the coins missing from the mapping.

    ``near_match`` is a mapped id that differs only in case or surrounding spaces.
    """
    recency_key = F.struct("run_date", F.bitwise_not("pos"))
    coins = silver.groupBy("coin_id").agg(
        F.max_by(F.struct("name", "market_cap"), recency_key).alias("latest"),
        F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"),
        F.count_distinct("run_date").alias("runs"),
        F.min("market_cap_rank").alias("best_rank"),
    )
    normalized_id = F.lower(F.trim("coin_id"))
    lookup = mapping.groupBy(normalized_id.alias("loose_id")).agg(
        F.min("coin_id").alias("near_match")
    )
    return (
        coins.join(mapping, "coin_id", "left_anti")
        .withColumn("loose_id", normalized_id)
        .join(lookup, "loose_id", "left")
        .select(
            "coin_id",
            "latest.name",
            "first_seen",
            "last_seen",
            "runs",
            "best_rank",
            "latest.market_cap",
            "near_match",
        )
    )


def resolve_coin_identities(quotes: DataFrame) -> DataFrame:
    """Group coin ids that share a name or symbol, directly or transitively.

    Each id is linked to the smallest id with the same label rather than pairwise, so even a very
    common label adds only one edge per id.
    """
    aliases = materialize(
        quotes.select("id", "name", "symbol").dropna(subset="id").distinct()
    )
    labels = (
        aliases.unpivot("id", ["name", "symbol"], "kind", "text")
        .withColumn("text", normalize_symbol("text"))
        .filter(F.col("text") != "")
        .select(
            F.col("id").alias("node"), F.concat_ws(":", "kind", "text").alias("label")
        )
    )
    edges = with_group_summary(labels, "label", "node", F.min("node").alias("parent"))
    members = (
        aliases.select("id")
        .distinct()
        .join(connected_components(edges).toDF("id", "smallest"), "id", "left")
        .select("id", F.coalesce("smallest", "id").alias("group_id"))
    )
    group_size = F.count("*").alias("group_size")
    groups = with_group_summary(materialize(members), "group_id", "id", group_size)
    return groups.select("id", "group_id", "group_size")
