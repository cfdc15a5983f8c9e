"""Helpers that read input tables into library types and create scratch copies for jobs to write to."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from market_lake.operators.bronze import latest_documents, with_run_date
from market_lake.operators.days import days_spanned
from market_lake.plans.pipeline import Pipeline
from market_lake.schemas import MODEL
from market_lake.seeds import read_seeds
from market_lake.sources.lake import Lake
from market_lake.sources.scratch import new_scratch_path
from market_lake.sources.tables import read_table
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star


def read_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    return latest_documents(read_table(spark, folder, "bronze_envelopes"))


def read_raw_days(spark: SparkSession, folder: str) -> list[date]:
    return days_spanned(with_run_date(read_table(spark, folder, "bronze_envelopes")))


def gold_runs(spark: SparkSession, folder: str) -> Star:
    """Return the Gold runs pending load. All runs share the category and platform dimensions."""
    table_names = (
        "dim_category",
        "dim_platform",
        "gold_coins",
        "gold_dates",
        "gold_facts",
    )
    return Star(*(partial(read_table, spark, folder, name) for name in table_names))


def read_warehouse_tables(spark: SparkSession, folder: str) -> Star:
    return Star.read(lambda name: read_table(spark, folder, name))


def create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    location = new_scratch_path(spark, "warehouse")
    return Warehouse(spark, location.rpartition("/")[2], location)


def create_warehouse_copy(
    spark: SparkSession, folder: str, tables: Iterable[str] = MODEL
) -> Warehouse:
    """Return a scratch warehouse that is seeded from the given input tables when a job creates it."""
    starting_rows = {name: read_table(spark, folder, name) for name in tables}
    return replace(create_scratch_warehouse(spark), starting_rows=starting_rows)


def create_pipeline(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline(
        create_lake(spark),
        create_warehouse_copy(spark, folder),
        read_seeds(spark, folder),
    )
