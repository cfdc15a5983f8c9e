"""Dashboard totals per coin name, updated incrementally as facts are appended."""

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.analytics.dashboards import distinct_key_names
from market_lake.functions.facts import daily_range
from market_lake.operators.joins import prepare_for_skew_join
from market_lake.schemas import BOOLEAN, DOUBLE, LONG, STRING
from market_lake.session import run_concurrently
from market_lake.sources import files
from market_lake.sources.scratch import materialize
from market_lake.sources.tables import create_small_dataframe
from market_lake.streaming.live_table import LiveJob, LiveTable

_SUMS_SCHEMA = schemas.columns(
    facts=LONG, total_price=DOUBLE, total_market_cap=DOUBLE, total_range=DOUBLE
)
_METRICS_SCHEMA = schemas.concat_schemas(
    _SUMS_SCHEMA, schemas.columns(last_date_key=LONG)
)
# A row with ``recount`` set supersedes rows for the same name from earlier batches.
_TOTALS_SCHEMA = schemas.concat_schemas(
    schemas.columns(name=STRING),
    _METRICS_SCHEMA,
    schemas.columns(batch=LONG, recount=BOOLEAN),
)
_FILE_SUBTOTALS_SCHEMA = schemas.concat_schemas(
    schemas.columns(file=STRING, name=STRING), _METRICS_SCHEMA
)
_SOURCE_FILES_SCHEMA = schemas.columns(file=STRING, last_date_key=LONG, gone=BOOLEAN)


@dataclass(frozen=True)
class DashboardTotals(LiveJob):
    """Adds each batch of facts to the stored totals of every name mapped to their ``crypto_key``.

    When the fact table rewrites a date, the stream redelivers it from new files. To avoid double
    counting, subtotals are stored per file. If earlier files for a batch's dates have been deleted,
    the totals of the affected names are recomputed from the remaining subtotals.
    """

    coins: DataFrame

    @property
    def totals(self) -> LiveTable:
        return LiveTable(
            self.spark, f"{self.root}/totals", _TOTALS_SCHEMA, _merge_totals, "name"
        )

    @property
    def _shares(self) -> LiveTable:
        return LiveTable(
            self.spark,
            f"{self.root}/shares",
            _FILE_SUBTOTALS_SCHEMA,
            lambda df: df,
            "file",
        )

    @property
    def _sources(self) -> LiveTable:
        return LiveTable(
            self.spark,
            f"{self.root}/sources",
            _SOURCE_FILES_SCHEMA,
            _merge_sources,
            "last_date_key",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.input_file_name().alias("file"),
            "crypto_key",
            F.lit(1).alias("facts"),
            F.col("current_price").alias("total_price"),
            F.col("market_cap").alias("total_market_cap"),
            daily_range().alias("total_range"),
            F.col("date_key").alias("last_date_key"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # Read the source files only once, because they may be rewritten while the batch is running.
        batch = materialize(batch)
        key_totals = prepare_for_skew_join(
            batch.groupBy("file", "crypto_key").agg(*_metric_aggregations())
        )
        with_names = key_totals.join(distinct_key_names(self.coins), "crypto_key")
        subtotals = materialize(
            with_names.groupBy("file", "name").agg(*_metric_aggregations())
        )
        source_files = batch.select("file", "last_date_key", F.lit(False).alias("gone"))
        changes = subtotals.drop("file").withColumn("recount", F.lit(False))
        if batch_id and (tombstones := self._vanished_files(batch, batch_id)):
            deleted_files = create_small_dataframe(
                self.spark, tombstones, _SOURCE_FILES_SCHEMA
            )
            source_files = source_files.union(deleted_files)
            changes = changes.unionByName(self._recount(deleted_files, batch_id))
        run_concurrently(
            self.spark,
            partial(self._sources.apply, batch_id, source_files),
            partial(self._shares.apply, batch_id, subtotals),
            partial(
                self.totals.apply,
                batch_id,
                changes.withColumn("batch", F.lit(batch_id)),
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("facts") > 0).drop("batch", "recount")

    def _vanished_files(self, batch: DataFrame, batch_id: int) -> list[tuple]:
        """Return tombstones for previously processed files that have since been deleted.

        Only files for the batch's dates are checked, so a new date needs no existence checks.
        """
        processed_files = self._sources.read(batch_id).filter(
            ~F.col("gone") & (F.col("file") != "")
        )
        batch_dates = F.broadcast(batch.select("last_date_key").distinct())
        return [
            (row.file, row.last_date_key, True)
            for row in processed_files.join(batch_dates, "last_date_key").collect()
            if not files.exists(self.spark, unquote(row.file))
        ]

    def _recount(self, deleted_files: DataFrame, batch_id: int) -> DataFrame:
        """Recompute the affected names' totals from earlier batches' subtotals, excluding deleted files."""
        subtotals = self._shares.read(batch_id)
        affected_names = (
            subtotals.join(deleted_files, "file", "left_semi").select("name").distinct()
        )
        remaining = subtotals.join(
            self._sources.read(batch_id).filter("gone").union(deleted_files),
            "file",
            "left_anti",
        )
        recomputed = remaining.groupBy("name").agg(*_metric_aggregations())
        return affected_names.join(recomputed, "name", "left").withColumn(
            "recount", F.lit(True)
        )


def _metric_aggregations() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in _SUMS_SCHEMA.names]
    return [*sums, F.max("last_date_key").alias("last_date_key")]


def _merge_totals(rows: DataFrame) -> DataFrame:
    last_recount_batch = F.max(F.when(F.col("recount"), F.col("batch")).otherwise(0))
    with_cutoff = rows.withColumn(
        "since", last_recount_batch.over(Window.partitionBy("name"))
    )
    version_aggs = F.max("batch").alias("batch"), F.bool_or("recount").alias("recount")
    return (
        with_cutoff.filter("batch >= since")
        .groupBy("name")
        .agg(*_metric_aggregations(), *version_aggs)
    )


def _merge_sources(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file", "last_date_key").agg(F.bool_or("gone").alias("gone"))
