"""Read Silver and Gold written by external tools: one Parquet file per table in ``YYYY/MM/DD`` folders."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from market_lake import schemas
from market_lake.functions.numbers import nan_to_null
from market_lake.functions.times import day_of_object_key
from market_lake.schemas import DOUBLE, LONG, MODEL, TIMESTAMP
from market_lake.sources import files
from market_lake.sources.tables import create_small_dataframe
from market_lake.star import Star


@dataclass(frozen=True)
class DatedLake:
    """Read-only lake that derives ``run_date`` from the path and opens only the requested days' files."""

    spark: SparkSession
    silver_folder: str
    gold_folder: str

    def silver(self, days: Collection[date]) -> DataFrame:
        """Read ``clean.parquet`` for the given days, with each row's index in its file as ``pos``."""
        return self._read(self.silver_folder, "clean", days, schemas.SILVER)

    def gold_days(self, days: Collection[date]) -> set[date]:
        """Return the subset of ``days`` for which all five Gold tables exist."""
        return set.intersection(
            *(set(self._files(self.gold_folder, name, days)) for name in MODEL)
        )

    def gold_runs(self, days: Collection[date]) -> Star:
        """Read the Gold runs for the given days, skipping incomplete runs."""
        complete_days = self.gold_days(days)

        def read_gold_table(name: str) -> DataFrame:
            return self._read(
                self.gold_folder,
                name,
                complete_days,
                schemas.with_run_date(MODEL[name].schema),
            )

        return Star.read(read_gold_table)

    def _files(self, folder: str, name: str, days: Collection[date]) -> dict[date, str]:
        day_by_path = {dated_file_path(folder, day, name): day for day in days}
        return {
            day_by_path[path]: path
            for path in files.filter_existing_paths(self.spark, folder, day_by_path)
        }

    def _read(
        self, folder: str, name: str, days: Collection[date], schema: StructType
    ) -> DataFrame:
        """Read files grouped by Parquet schema, because inferred column types vary from day to day."""
        paths_by_schema = defaultdict(list)
        for path in self._files(folder, name, days).values():
            paths_by_schema[files.parquet_schema(self.spark, path)].append(path)
        if any("NANOS" in file_schema for file_schema in paths_by_schema):
            # Spark cannot read nanosecond timestamps without this setting.
            self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        typed_dfs = [
            df.select(
                *(
                    _cast_to_declared_type(df, field).alias(field.name)
                    for field in schema
                )
            )
            for df in (
                self.spark.read.parquet(*paths) for paths in paths_by_schema.values()
            )
        ]
        return (
            reduce(DataFrame.union, typed_dfs)
            if typed_dfs
            else create_small_dataframe(self.spark, [], schema)
        )


def dated_file_path(folder: str, day: date, name: str) -> str:
    return f"{folder}/{day.isoformat().replace('-', '/')}/{name}.parquet"


def _cast_to_declared_type(df: DataFrame, field: StructField) -> Column:
    if field.name == "run_date":
        return day_of_object_key(F.substring_index("_metadata.file_path", "/", -4))
    if field.name == "pos":
        return F.col("_metadata.row_index")
    conversion = df.schema[field.name].dataType, field.dataType
    if conversion == (LONG, TIMESTAMP):
        return F.timestamp_micros(F.expr(f"{field.name} DIV 1000"))
    if conversion == (DOUBLE, LONG):
        return nan_to_null(field.name).try_cast(LONG)
    return F.col(field.name).cast(field.dataType)
