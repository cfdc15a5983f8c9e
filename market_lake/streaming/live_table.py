"""Persisted tables that a stream updates per micro-batch, with exactly-once semantics.

Quotes may arrive days late and must still be included, which rules out a watermark; without one,
Spark's state store would grow without bound. The table therefore serves as the state: each batch is
reduced to a small partial aggregate and appended, and the partial aggregates are merged on read.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from market_lake import schemas
from market_lake.session import run_concurrently
from market_lake.sources import files
from market_lake.sources.partitioned import PartitionedTable
from market_lake.sources.tables import create_small_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]

_RUNS_PER_LEVEL = 8


def parts_of(rows: DataFrame) -> list[int]:
    """Return the distinct partition values, such as time slots, of the rows."""
    return [row.part for row in rows.select("part").distinct().collect()]


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read Parquet table where each batch writes only its changes, as a *sorted run*.

    ``merge`` reduces rows to one per key, and its result must not depend on earlier partial merges.
    Compaction is tiered: every eighth batch compacts the last eight into one run of the next level,
    every 64th the last 64, and so on. A row is thus rewritten once per level, and a reader merges at
    most seven runs per level. The active runs are derived from the base-8 digits of the batch count.
    A batch overwrites only an inactive run, so it is safe to interrupt or replay.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeFunction
    sorted_by: str

    def read(self, num_batches: int | None = None) -> DataFrame:
        """Return the merged rows, optionally as of the first ``num_batches`` batches.

        A batch can pass its own id to read the state that preceded it, even during a replay.
        """
        if num_batches is None:
            num_batches = int(
                files.read_marker(self.spark, f"{self.path}/batches") or 0
            )
        run_paths = self._runs(num_batches)
        df = self._rows(run_paths)
        return self.merge(df).select(self.schema.names) if len(run_paths) > 1 else df

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Commit a batch's changes. Must be called for every batch, starting from 0."""
        old_runs = self._runs(batch_id)
        new_runs = self._runs(batch_id + 1)
        (output_path,) = new_runs - old_runs
        merged = self.merge(
            changes.select(self.schema.names).unionByName(
                self._rows(old_runs - new_runs)
            )
        )
        sorted_run = merged.select(self.schema.names).sortWithinPartitions(
            self.sorted_by
        )
        sorted_run.write.mode("overwrite").parquet(output_path)
        files.write_marker(self.spark, f"{self.path}/batches", str(batch_id + 1))

    def _runs(self, num_batches: int) -> set[str]:
        run_paths, level = set(), 0
        while num_batches:
            num_batches, num_runs = divmod(num_batches, _RUNS_PER_LEVEL)
            run_paths.update(
                f"{self.path}/run-{level}-{slot}" for slot in range(num_runs)
            )
            level += 1
        return run_paths

    def _rows(self, run_paths: set[str]) -> DataFrame:
        if not run_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*sorted(run_paths))


class BatchLog:
    """An append-only table partitioned by ``part`` and batch id. A replay overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        schema = schemas.concat_schemas(
            schema, schemas.columns(part=schemas.LONG, batch=schemas.LONG)
        )
        self.table = PartitionedTable(spark, path, schema, ("part", "batch"))

    def append(self, batch_id: int, rows: DataFrame) -> list[int]:
        """Append a batch's rows and return the affected partitions."""
        log_rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        _, parts = run_concurrently(
            self.table.spark,
            partial(self.table.replace_partitions, log_rows),
            partial(parts_of, rows),
        )
        return parts

    def before(self, batch_id: int, parts: list[int]) -> DataFrame:
        """Return the rows that batches before ``batch_id`` wrote to the given partitions."""
        log_rows = self.table.read(parts if batch_id else [])
        return log_rows.filter(F.col("batch") < batch_id).drop("batch")


@dataclass(frozen=True)
class LiveJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``."""

    spark: SparkSession
    root: str

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream itself, so they can be pushed down to its scan."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Persist the results of one prepared batch. Must be idempotent when the last batch is replayed."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, with trigger interval ``every`` (e.g. '5 minutes') or once if unset."""
        self._check_settings()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.update)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(stream).awaitTermination()

    def _check_settings(self) -> None:
        """Save numeric settings, such as the slot length, on first start and raise if they later change.

        The stored tables are only valid for the settings they were built with.
        """
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        settings = repr(
            {k: float(v) for k, v in values.items() if isinstance(v, int | float)}
        )
        stored_settings = files.read_marker(self.spark, f"{self.root}/settings")
        if not stored_settings:
            files.write_marker(self.spark, f"{self.root}/settings", settings)
        elif stored_settings != settings:
            raise ValueError(
                f"{self.root} was started with {stored_settings}, not {settings}"
            )
