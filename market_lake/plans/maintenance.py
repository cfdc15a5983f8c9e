"""Maintenance jobs that correct warehouse rows, which the regular load never updates."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.operators.gold import with_mapped_keys
from market_lake.operators.integrity import meets_text_constraints
from market_lake.operators.joins import broadcast_if_small
from market_lake.operators.key_repair import (
    attribute_facts,
    rekey_facts,
    resolve_key_collisions,
)
from market_lake.operators.loading import assign_surrogate_keys
from market_lake.sources import files
from market_lake.sources.scratch import materialize
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star

_COIN_ATTRIBUTES = ("name", "symbol", "category_key", "platform_key")


def upsert_coins(
    warehouse: Warehouse, silver: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Upsert renames, mapping changes and new coins into the coin dimension, preserving surrogate keys.

    Each coin's attributes come from its latest Silver row that meets the warehouse constraints.
    Returns every ``coin_id`` with an ``action`` of 'inserted', 'updated' or 'kept'.
    """
    existing_df = warehouse.create().table("dim_crypto")
    recency_order = F.struct("run_date", F.bitwise_not("pos"))
    incoming_df = (
        silver.filter(
            meets_text_constraints("dim_crypto", ["coin_id", "name", "symbol"])
        )
        .groupBy("coin_id")
        .agg(
            F.max_by(F.struct("name", "symbol"), recency_order).alias("latest"),
            F.min(F.struct("run_date", "pos")).alias("first"),
        )
        .select("coin_id", "latest.*", "first.*")
    )
    incoming_df = materialize(with_mapped_keys(incoming_df, mapping))
    inserted_df = assign_surrogate_keys(
        incoming_df.join(existing_df, "coin_id", "left_anti"),
        existing_df,
        ["run_date", "pos"],
    ).select(*schemas.DIM_CRYPTO.names, F.lit("inserted").alias("action"))

    attributes = F.struct(*_COIN_ATTRIBUTES)
    updated_df = existing_df.join(
        incoming_df.select("coin_id", attributes.alias("new")), "coin_id", "left"
    )
    updated_df = updated_df.select(
        "crypto_key",
        "coin_id",
        *(
            F.coalesce(F.col("new")[name], name).alias(name)
            for name in _COIN_ATTRIBUTES
        ),
        F.when(F.col("new") != attributes, "updated").otherwise("kept").alias("action"),
    )
    merged_df = materialize(updated_df.unionByName(inserted_df))
    if not merged_df.filter(F.col("action") != "kept").isEmpty():
        warehouse.replace_dimension("dim_crypto", merged_df)
    return merged_df.select("coin_id", "action")


def restate_fact_mapping(warehouse: Warehouse, mapping: DataFrame) -> DataFrame:
    """Restate each coin's full history with the category and platform from the current mapping.

    Facts whose key matches no coin or multiple coins are left unchanged, and only affected dates
    are rewritten. Returns the changed facts with their old and new keys.
    """
    warehouse.create()
    unambiguous_coins = (
        warehouse.table("dim_crypto")
        .groupBy("crypto_key")
        .agg(F.min("coin_id").alias("coin_id"), F.count("*").alias("coins"))
        .filter(F.col("coins") == 1)
    )
    target_keys = with_mapped_keys(unambiguous_coins, mapping).select(
        "crypto_key",
        F.struct("coin_id", "category_key", "platform_key").alias("target"),
    )
    key_cols = ("category_key", "platform_key")
    changes = materialize(
        warehouse.table(schemas.FACT_TABLE)
        .join(target_keys, "crypto_key")
        .filter(F.struct(*key_cols) != F.struct(*(f"target.{key}" for key in key_cols)))
        .select(
            "fact_id",
            "crypto_key",
            "target.coin_id",
            "date_key",
            *(F.col(key).alias(f"old_{key}") for key in key_cols),
            *(F.col(f"target.{key}").alias(f"new_{key}") for key in key_cols),
        )
    )
    date_keys = [
        row.date_key for row in changes.select("date_key").distinct().collect()
    ]
    if date_keys:
        key_updates = changes.select(
            "crypto_key", *(f"new_{key}" for key in key_cols)
        ).distinct()
        facts = warehouse.facts_with_lineage(date_keys)
        facts = facts.join(broadcast_if_small(key_updates), "crypto_key", "left")
        warehouse.replace_fact_dates(
            facts.withColumns({k: F.coalesce(f"new_{k}", k) for k in key_cols})
        )
    return changes.drop("crypto_key")


def repair_keys(source: Star, gold: Star, target: Warehouse) -> DataFrame:
    """Build a copy of a warehouse with a unique key per coin and facts rekeyed to match.

    Fact attribution is inferred, so the copy is written to a new location for review before it
    replaces the original. Returns every fact with its coin, the evidence, and its old and new keys.
    """
    if files.exists(target.spark, target.location):
        raise FileExistsError(
            f"The repaired warehouse needs a new location: {target.location}"
        )
    attributed_facts = attribute_facts(
        source.facts, source.coins, gold.facts, gold.coins
    )
    coins = materialize(resolve_key_collisions(source.coins, attributed_facts))
    repaired = replace(
        source, coins=coins, facts=materialize(rekey_facts(attributed_facts, coins))
    )
    replace(
        target, starting_rows={name: repaired.table(name) for name in schemas.MODEL}
    ).create()
    return repaired.facts
