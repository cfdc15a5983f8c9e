"""Incremental load of raw documents into the warehouse on arrival, instead of on a daily schedule."""

import json
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.operators.bronze import with_run_date, deduplicate_writes
from market_lake.plans.pipeline import AFTER_BRONZE, Pipeline
from market_lake.sources import files
from market_lake.sources.documents import DocumentFolder
from market_lake.streaming.live_table import BatchLog, LiveJob

_EPOCH = date(1970, 1, 1)
_LANDED_ENVELOPE_SCHEMA = schemas.concat_schemas(
    schemas.ENVELOPES, schemas.columns(delivery=schemas.STRING)
)


@dataclass(frozen=True)
class IncrementalLoad(LiveJob):
    """Runs the Silver, Gold and load stages for each run date in a micro-batch.

    Failed days are recorded in the run log and do not stop the stream. Every stage is idempotent, so
    replaying a batch adds no rows.

    With a ``DocumentFolder`` source, a day is read in full once its write is complete. Until then it
    stays pending and is rechecked on every batch and at the end of every ``catch_up``.

    With an envelope table source, documents are logged by day, so a late page or a correction is
    processed together with the rest of its day. By default the first load finalizes a date; if a day's
    pages span several batches, configure the pipeline with ``LoadMode.LATE_ROWS``.
    """

    pipeline: Pipeline

    def prepare(self, stream: DataFrame) -> DataFrame:
        if "folder" in stream.columns:
            return stream.select("folder", "run_date")
        epoch_day = F.unix_date("run_date").cast("long")
        return with_run_date(stream).select(
            *schemas.ENVELOPES.names, epoch_day.alias("part")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if "folder" in batch.columns:
            self._run_finished_days(
                set(map(tuple, batch.distinct().collect())), f"batch-{batch_id}"
            )
        else:
            self._run_logged_days(batch, batch_id)

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self._run_finished_days(set(), None)

    def _run_finished_days(
        self, arrivals: set[tuple[str, date]], run_id: str | None
    ) -> None:
        marker_path = f"{self.root}/held_days"
        deferred = json.loads(files.read_marker(self.spark, marker_path) or "[]")
        pending = arrivals | {(path, date.fromisoformat(day)) for path, day in deferred}
        for path in {path for path, _ in pending}:
            folder = DocumentFolder(self.spark, path)
            ready_days = {
                day for folder_path, day in pending if folder_path == path
            } - folder.unfinished_days()
            documents = folder.read(ready_days)
            # Recheck: a writer may have started rewriting a day while the folder was being listed.
            ready_days -= folder.unfinished_days()
            self.pipeline.run(
                sorted(ready_days), AFTER_BRONZE, None, documents, run_id, check=False
            )
            pending -= {(path, day) for day in ready_days}
        if pending or deferred:
            files.write_marker(
                self.spark, marker_path, json.dumps(sorted(pending), default=str)
            )

    def _run_logged_days(self, batch: DataFrame, batch_id: int) -> None:
        batch_log = BatchLog(self.spark, f"{self.root}/landed", _LANDED_ENVELOPE_SCHEMA)
        # A write may be delivered twice, so each delivery is logged with a unique id.
        delivery_id = F.concat(F.lit(f"{batch_id}-"), F.monotonically_increasing_id())
        epoch_days = batch_log.append(
            batch_id, batch.withColumn("delivery", delivery_id)
        )
        envelopes = with_run_date(batch_log.before(batch_id + 1, epoch_days))
        self.pipeline.run(
            [_EPOCH + timedelta(days=epoch_day) for epoch_day in epoch_days],
            AFTER_BRONZE,
            documents=deduplicate_writes(
                envelopes, "delivery", F.max_by("delivery", "envelope_id")
            ),
            run_id=f"batch-{batch_id}",
            check=False,
        )
