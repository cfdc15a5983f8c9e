"""Storage layout of the lake's layers under a single root folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import MapType

from market_lake import schemas
from market_lake.schemas import DATE, LONG, MODEL, SMALL_DIMENSIONS, STRING, TIMESTAMP
from market_lake.session import run_concurrently
from market_lake.sources.documents import DocumentFolder
from market_lake.sources.partitioned import PartitionedTable
from market_lake.sources.unfinished import UnfinishedDays
from market_lake.star import Star

RUN_LOG = schemas.columns(
    run_id=STRING,
    logged_at=TIMESTAMP,
    run_date=DATE,
    stage=STRING,
    status=STRING,
    rows_written=LONG,
    reason=STRING,
    counts=MapType(STRING, LONG),
)
RECORD_LINEAGE = schemas.columns(
    envelope_id=LONG,
    record_index=LONG,
    run_date=DATE,
    coin_id=STRING,
    outcome=STRING,
    crypto_key=LONG,
    date_key=LONG,
)


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str

    @property
    def bronze(self) -> DocumentFolder:
        return DocumentFolder(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/silver", schemas.SILVER)

    def gold(self, name: str) -> PartitionedTable:
        schema = schemas.with_run_date(MODEL[name].schema)
        return PartitionedTable(self.spark, f"{self.root}/gold/{name}", schema)

    def gold_runs(self, days: Sequence[date] | None = None) -> Star:
        return Star.read(
            lambda name: self._unfinished_gold.hide(self.gold(name).read(days))
        )

    def replace_gold_runs(self, runs: Star, days: Sequence[date]) -> None:
        """Overwrite these days in the five Gold tables. ``gold_runs`` omits them until all five are written."""
        writes = (
            partial(
                self.gold(name).replace_partitions,
                runs.table(name),
                name in SMALL_DIMENSIONS,
            )
            for name in MODEL
        )
        with self._unfinished_gold.writing(days) as completed_days:
            run_concurrently(self.spark, *writes)
            completed_days.update(days)

    @property
    def _unfinished_gold(self) -> UnfinishedDays:
        return UnfinishedDays(self.spark, f"{self.root}/gold")

    @property
    def run_log(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/run_log", RUN_LOG, ("run_id",)
        )

    @property
    def record_lineage(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/record_lineage", RECORD_LINEAGE
        )
