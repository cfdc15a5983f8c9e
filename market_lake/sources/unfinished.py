"""Exclude days that an interrupted job left partially overwritten.

A Bronze day spans many files and a Gold run spans five tables, so neither can be replaced atomically.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_lake.functions.times import day_literals
from market_lake.sources import files


@dataclass(frozen=True)
class UnfinishedDays:
    """A marker file in a layer's folder that lists the days with pending writes."""

    spark: SparkSession
    folder: str

    def days(self) -> set[date]:
        return set(
            map(date.fromisoformat, files.read_marker(self.spark, self._path).split())
        )

    def hide(self, df: DataFrame) -> DataFrame:
        """Filter out pending days so that the next stage reports them as missing."""
        pending_days = self.days()
        return (
            df.filter(~F.col("run_date").isin(day_literals(pending_days)))
            if pending_days
            else df
        )

    @contextmanager
    def writing(self, days: Iterable[date]) -> Iterator[set[date]]:
        """Mark the days as pending until the block succeeds.

        The caller adds the days it wrote to the yielded set, which also clears earlier pending entries
        for those days.
        """
        previously_pending = self.days()
        completed_days = set()
        self._list(previously_pending | set(days))
        yield completed_days
        self._list(previously_pending - completed_days)

    def _list(self, days: set[date]) -> None:
        files.write_marker(self.spark, self._path, "\n".join(map(str, sorted(days))))

    @property
    def _path(self) -> str:
        return f"{self.folder}/_unfinished"
