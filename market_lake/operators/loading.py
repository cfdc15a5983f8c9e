"""Incremental warehouse load logic. Multiple runs are processed together, as if loaded oldest first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.facts import fact_id
from market_lake.operators.ordering import SortKeys, first_per_group, add_row_numbers
from market_lake.sources.scratch import materialize


def get_new_dimension_rows(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the dimension rows whose key is not in ``existing``, each from its earliest run."""
    if "run_date" in incoming.columns:
        incoming = first_per_group(incoming, [key], ["run_date"])
    return incoming.join(existing, key, "left_anti")


def get_new_coins(
    incoming: DataFrame, existing: DataFrame, stable_keys: bool = True
) -> DataFrame:
    """Return the first occurrence of each coin that is not in ``existing``.

    With ``stable_keys``, new coins get unused surrogate keys. Otherwise they keep their positional
    key from the run, which may collide with another coin's key.
    """
    sort_keys = ["run_date", "crypto_key"]
    coins = first_per_group(incoming, ["coin_id"], sort_keys).join(
        existing, "coin_id", "left_anti"
    )
    coins = (
        assign_surrogate_keys(coins, existing, sort_keys)
        if stable_keys
        else materialize(coins)
    )
    return coins.select("run_date", *schemas.DIM_CRYPTO.names)


def assign_surrogate_keys(
    coins: DataFrame, existing: DataFrame, sort_keys: SortKeys
) -> DataFrame:
    """Assign sequential ``crypto_key`` values in sort order, starting after the highest existing key."""
    max_key = existing.agg(F.coalesce(F.max("crypto_key"), F.lit(0))).scalar()
    numbered = add_row_numbers(coins, [], sort_keys, "_number")
    return numbered.withColumn("crypto_key", max_key + F.col("_number")).drop("_number")


def with_coin_ids(facts: DataFrame, run_coins: DataFrame) -> DataFrame:
    """Add each fact's ``coin_id`` from its run's coin dimension, or null if there is no match."""
    coin_ids = run_coins.select("run_date", "crypto_key", "coin_id")
    return facts.join(coin_ids, ["run_date", "crypto_key"], "left")


def map_to_warehouse_keys(facts: DataFrame, existing_coins: DataFrame) -> DataFrame:
    """Map facts to warehouse keys by ``coin_id``, preserving the per-run key as ``run_key``.

    Facts without a matching coin are dropped.
    """
    warehouse_keys = existing_coins.select("coin_id", "crypto_key")
    rekeyed = facts.withColumnRenamed("crypto_key", "run_key").join(
        warehouse_keys, "coin_id"
    )
    return rekeyed.withColumn("fact_id", fact_id())


def skip_loaded_dates(facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """For each date not yet loaded, keep the facts from the earliest run that contains it.

    Adds ``batch_size``, the number of facts kept for the row's date.
    """
    batches = facts.groupBy("run_date", "date_key").agg(
        F.count("*").alias("batch_size")
    )
    loaded_dates = existing_facts.select("date_key").distinct()
    earliest_batches = (
        batches.join(F.broadcast(loaded_dates), "date_key", "left_anti")
        .withColumn("first_run", F.min("run_date").over(Window.partitionBy("date_key")))
        .filter(F.col("run_date") == F.col("first_run"))
        .drop("first_run")
    )
    # There is at most one row per date, so broadcast the batches to avoid shuffling the facts.
    return facts.join(F.broadcast(earliest_batches), ["run_date", "date_key"])


def skip_loaded_coin_dates(facts: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Keep the earliest incoming fact for each warehouse key and date not yet loaded."""
    grain = ["crypto_key", "date_key"]
    deduplicated = first_per_group(facts, grain, ["run_date", "run_key"])
    return deduplicated.join(existing_facts.select(grain), grain, "left_anti")
