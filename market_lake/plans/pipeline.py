"""Orchestrate the full pipeline, or selected stages, over any number of days."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from market_lake.operators.bronze import (
    PAGE_SIZE,
    find_corrected_days,
    latest_documents,
)
from market_lake.plans.ingest import ingest_bronze
from market_lake.plans.load import LoadMode, load_warehouse
from market_lake.plans.model import model_gold
from market_lake.plans.report import FAILED, SKIPPED, Outcome, Report
from market_lake.plans.transform import transform_silver
from market_lake.seeds import Seeds
from market_lake.session import run_concurrently
from market_lake.sources.dated import DatedLake
from market_lake.sources.lake import RUN_LOG, Lake
from market_lake.sources.tables import create_small_dataframe
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star

STAGES = ("bronze", "silver", "gold", "load")
AFTER_BRONZE = STAGES[1:]
AFTER_SILVER = STAGES[2:]


@dataclass(frozen=True)
class Pipeline:
    """A lake, its downstream warehouse, and the stage configuration."""

    lake: Lake
    warehouse: Warehouse
    seeds: Seeds
    page_size: int = PAGE_SIZE
    page: int | None = 1
    load_mode: LoadMode = LoadMode.STABLE_KEYS

    def run(
        self,
        days: Sequence[date],
        stages: Sequence[str] = STAGES,
        quotes: DataFrame | None = None,
        documents: DataFrame | None = None,
        run_id: str | None = None,
        check: bool = True,
    ) -> Report:
        """Run the stages in the given order, each once over all days that have not yet failed.

        Each stage reads the previous stage's persisted output. Bronze requires ``quotes``; Silver reads
        ``documents`` if given, otherwise the lake's Bronze directory. Outcomes are written to the
        lake's run log. If ``check`` is set, any failed day then raises ``FailedDaysError``.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        if "bronze" in stages and quotes is None:
            raise ValueError("The bronze stage needs quotes")
        run_stage = partial(self._run_stage, quotes=quotes, documents=documents)
        report = self._run_logged(
            sorted(set(days)), stages, run_stage, run_id or f"run-{uuid.uuid4()}"
        )
        if check:
            report.raise_on_failure()
        return report

    def rerun_corrected_days(self, envelopes: DataFrame, check: bool = True) -> Report:
        """Reprocess only the days for which a raw document was overwritten with different content.

        Silver and Gold reflect the correction. The warehouse leaves loaded dates unchanged and adds
        those that previously failed.
        """
        days = [row.run_date for row in find_corrected_days(envelopes).collect()]
        return self.run(
            days, AFTER_BRONZE, documents=latest_documents(envelopes, days), check=check
        )

    def adopt(
        self,
        source_lake: DatedLake,
        days: Sequence[date],
        stages: Sequence[str] = AFTER_SILVER,
        check: bool = True,
    ) -> Report:
        """Migrate a lake with a ``YYYY/MM/DD`` layout without modifying it or requiring raw documents.

        ``gold`` models the source's Silver days that have no Gold run into this pipeline's lake.
        ``load`` loads both the source's Gold runs and the newly built ones. A day that lacks a
        required file fails as missing.
        """
        if unknown := set(stages) - set(AFTER_SILVER):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; choose from {AFTER_SILVER}"
            )
        gold_days = source_lake.gold_days(days)

        def run_stage(stage: str, remaining_days: list[date]) -> Report:
            existing_days = [day for day in remaining_days if day in gold_days]
            new_days = [day for day in remaining_days if day not in gold_days]
            if stage == "gold":
                gold_report = model_gold(
                    source_lake.silver(new_days), self.seeds, self.lake, new_days
                )
                skipped = [
                    Outcome(day, stage, SKIPPED, reason="it has a Gold run")
                    for day in existing_days
                ]
                return Report([*skipped, *gold_report.outcomes], gold_report.locations)
            existing_runs = source_lake.gold_runs(existing_days)
            new_runs = self.lake.gold_runs(new_days)
            runs = Star.read(
                lambda name: existing_runs.table(name).unionByName(new_runs.table(name))
            )
            return load_warehouse(runs, self.warehouse, remaining_days, self.load_mode)

        report = self._run_logged(
            sorted(set(days)), stages, run_stage, f"adopt-{uuid.uuid4()}"
        )
        if check:
            report.raise_on_failure()
        return report

    def _run_logged(
        self,
        days: list[date],
        stages: Sequence[str],
        run_stage: Callable[[str, list[date]], Report],
        run_id: str,
    ) -> Report:
        outcomes, locations, remaining_days = [], {}, days
        # Seeding a new warehouse has no upstream dependency, so run it alongside the first stage.
        setup_tasks = (
            [self.warehouse.create] if "load" in stages and stages[0] != "load" else []
        )
        try:
            for stage in stages:
                outcomes += [
                    Outcome(day, stage, SKIPPED)
                    for day in days
                    if day not in remaining_days
                ]
                stage_task = partial(run_stage, stage, remaining_days)
                result, *_ = run_concurrently(self.lake.spark, stage_task, *setup_tasks)
                outcomes += result.outcomes
                locations.update(result.locations)
                remaining_days, setup_tasks = result.passed_days, []
        except Exception as error:
            reason = f"the stage broke off with {type(error).__name__}"
            outcomes += [
                Outcome(day, stage, FAILED, reason=reason) for day in remaining_days
            ]
            raise
        finally:
            self._write_log(outcomes, run_id)
        return Report(sorted(outcomes, key=lambda outcome: outcome.run_date), locations)

    def _run_stage(
        self,
        stage: str,
        days: list[date],
        quotes: DataFrame | None,
        documents: DataFrame | None,
    ) -> Report:
        lake = self.lake
        if not days:
            return Report([])
        if stage == "bronze":
            return ingest_bronze(quotes, lake, days, self.page_size, self.page)
        if stage == "silver":
            documents = lake.bronze.read(days) if documents is None else documents
            return transform_silver(documents, lake, days)
        if stage == "gold":
            return model_gold(lake.silver.read(days), self.seeds, lake, days)
        return load_warehouse(
            lake.gold_runs(days), self.warehouse, days, self.load_mode
        )

    def _write_log(self, outcomes: list[Outcome], run_id: str) -> None:
        now = datetime.now(UTC)
        entries = [(run_id, now, *astuple(outcome)) for outcome in outcomes]
        if entries:
            log_df = create_small_dataframe(self.lake.spark, entries, RUN_LOG).coalesce(
                1
            )
            self.lake.run_log.replace_partitions(log_df, clustered=True)
