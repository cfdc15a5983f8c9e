"""Parquet datasets written with dynamic partition overwrite."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from market_lake.sources import files
from market_lake.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class PartitionedTable:
    """A dataset with a declared schema. Reads prune on the first partition column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("run_date",)

    def location(self, partition: Any) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions (all by default), listing only their folders.

        Missing partitions are treated as empty.
        """
        requested_paths = (
            [self.path] if partitions is None else map(self.location, partitions)
        )
        existing_paths = files.filter_existing_paths(
            self.spark, self.path, requested_paths
        )
        if not existing_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(self.schema.names)

    def read_existing(self, partition: Any) -> DataFrame:
        """Read one partition, raising ``FileNotFoundError`` if it does not exist."""
        if not files.exists(self.spark, self.location(partition)):
            raise FileNotFoundError(self.location(partition))
        return self.read([partition])

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched.

        Unless the rows are already ``clustered`` by partition, they are rebalanced: small
        partitions become one file each and large ones are split across multiple tasks.
        """
        df = df.select(self.schema.names)
        if not clustered:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.path)
