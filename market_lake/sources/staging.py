"""Staging for idempotent rewrites of Parquet tables.

Parquet has no atomic overwrite: a job that fails midway has already deleted the rows it needs to
recompute its output. New rows are therefore staged next to the table before being copied in.
If staging completed, a restarted job only repeats the copy.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from market_lake.sources import files


@dataclass(frozen=True)
class StagingArea:
    """Holds the staged rows for one change at a time, identified by a label."""

    spark: SparkSession
    path: str
    schema: StructType

    def stage(self, df: DataFrame, label: str) -> None:
        self.release()
        df.select(self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/rows"
        )
        files.write_marker(self.spark, f"{self.path}/label", label)

    def label(self) -> str:
        """Return the label of the fully staged change, or an empty string if there is none."""
        return files.read_marker(self.spark, f"{self.path}/label")

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")

    def release(self) -> None:
        files.write_marker(self.spark, f"{self.path}/label", "")
