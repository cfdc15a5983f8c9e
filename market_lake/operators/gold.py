"""Gold layer: build a self-contained star schema for each daily run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.facts import fact_id
from market_lake.functions.times import calendar_attributes, date_key, utc_day
from market_lake.operators.days import cross_join_run_dates, filter_by_run_dates
from market_lake.operators.ordering import first_per_group, add_row_numbers
from market_lake.seeds import UNMAPPED_CATEGORY_KEY, UNMAPPED_PLATFORM_KEY, Seeds
from market_lake.star import Star


def with_mapped_keys(coins: DataFrame, mapping: DataFrame) -> DataFrame:
    """Look up category and platform keys by exact ``coin_id``, defaulting to the unmapped keys."""
    return coins.join(
        mapping.select(schemas.COIN_MAPPING.names), "coin_id", "left"
    ).fillna(
        {"category_key": UNMAPPED_CATEGORY_KEY, "platform_key": UNMAPPED_PLATFORM_KEY}
    )


def build_coin_dimension(silver: DataFrame, mapping: DataFrame) -> DataFrame:
    """Deduplicate each run's coins, keeping the first row, and assign keys 1..N in feed order."""
    coin_rows = silver.select("run_date", "coin_id", "pos", "name", "symbol")
    coins = with_mapped_keys(
        first_per_group(coin_rows, ["run_date", "coin_id"], ["pos"]), mapping
    )
    numbered = add_row_numbers(coins, ["run_date"], ["pos"], "crypto_key")
    return numbered.select("run_date", *schemas.DIM_CRYPTO.names)


def build_date_dimension(silver: DataFrame) -> DataFrame:
    """Build one row per distinct UTC quote date in each run. Gaps are not filled."""
    days = (
        silver.select("run_date", utc_day("collected_at").alias("full_date"))
        .dropna()
        .distinct()
    )
    return days.select("run_date", *calendar_attributes(F.col("full_date")))


def build_price_facts(silver: DataFrame, coins: DataFrame) -> DataFrame:
    """Build one fact per Silver row, with its run's coin key and a date key from the quote timestamp.

    Rows with no match in ``coins`` keep null keys so that the foreign-key check can count them.
    """
    coin_keys = coins.select(
        "run_date", "coin_id", "crypto_key", "category_key", "platform_key"
    )
    return (
        silver.join(coin_keys, ["run_date", "coin_id"], "left")
        .withColumn("date_key", date_key(utc_day("collected_at")))
        .withColumn("fact_id", fact_id())
        .select("run_date", *schemas.FACT.names)
    )


def build_star_schema(
    silver: DataFrame, seeds: Seeds, run_dates: Sequence[date]
) -> Star:
    """Build all five tables for the given run dates, without validating them."""
    silver = filter_by_run_dates(silver, run_dates)
    coins = build_coin_dimension(silver, seeds.mapping)
    return Star(
        categories=cross_join_run_dates(seeds.categories, run_dates),
        platforms=cross_join_run_dates(seeds.platforms, run_dates),
        coins=coins,
        dates=build_date_dimension(silver),
        facts=build_price_facts(silver, coins),
    )


def filter_runs(runs: Star, run_dates: Sequence[date]) -> Star:
    """Filter each table to the given run dates. Static tables without ``run_date`` are not filtered."""

    def filter_table(table_name: str) -> DataFrame:
        table = (
            runs.table(table_name).coalesce(1)
            if table_name in schemas.SMALL_DIMENSIONS
            else runs.table(table_name)
        )
        return (
            filter_by_run_dates(table, run_dates)
            if "run_date" in table.columns
            else table
        )

    return Star.read(filter_table)
