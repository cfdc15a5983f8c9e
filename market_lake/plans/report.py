"""Status and metrics reporting for each pipeline stage and run date."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from market_lake.session import run_concurrently

log = logging.getLogger("market_lake")

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Outcome:
    """Result of one stage for one day. ``counts`` holds extra metrics, such as dropped or skipped rows."""

    run_date: date
    stage: str
    status: str
    rows_written: int = 0
    reason: str | None = None
    counts: Mapping[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        counts_text = "".join(
            f", {name} {count}" for name, count in self.counts.items() if count
        )
        reason_text = f" ({self.reason})" if self.reason else ""
        return f"{self.run_date} {self.stage} {self.status}{reason_text}: {self.rows_written} rows{counts_text}"


@dataclass(frozen=True)
class Report:
    """A job's outcomes and output locations."""

    outcomes: Sequence[Outcome]
    locations: Mapping[str, str] = field(default_factory=dict)

    @property
    def failures(self) -> list[Outcome]:
        return [outcome for outcome in self.outcomes if outcome.status == FAILED]

    @property
    def passed_days(self) -> list[date]:
        failed_days = {outcome.run_date for outcome in self.failures}
        return sorted({outcome.run_date for outcome in self.outcomes} - failed_days)

    def raise_on_failure(self) -> None:
        if self.failures:
            raise FailedDaysError(self)


class FailedDaysError(ValueError):
    """Raised when some days fail. All other days were processed, and ``report`` covers both."""

    def __init__(self, report: Report):
        super().__init__("; ".join(map(str, report.failures)))
        self.report = report


def build_and_log_report(
    outcomes: Iterable[Outcome], locations: Mapping[str, str]
) -> Report:
    report = Report(list(outcomes), locations)
    for outcome in report.outcomes:
        log.log(
            logging.WARNING if outcome.status == FAILED else logging.INFO, "%s", outcome
        )
    return report


def get_first_violation(
    metrics: Mapping[str, Any], rules: Mapping[str, str]
) -> str | None:
    """Return the first violated rule's message, formatted with its metric value, or None."""
    messages = (
        template.format(metrics[name])
        for name, template in rules.items()
        if metrics.get(name)
    )
    return next(messages, None)


def by_day(*tables: DataFrame) -> dict[date, dict[str, Any]]:
    """Collect DataFrames with at most one row per ``run_date`` into a dict of metrics by day."""
    daily_metrics = {}
    for rows in run_concurrently(
        tables[0].sparkSession, *(table.collect for table in tables)
    ):
        for row in rows:
            values = row.asDict()
            daily_metrics.setdefault(values.pop("run_date"), {}).update(values)
    return daily_metrics
