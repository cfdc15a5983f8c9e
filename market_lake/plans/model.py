"""The Gold job: turn each Silver run into a validated fact table and four dimensions."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from market_lake.operators.days import days_spanned
from market_lake.operators.gold import build_star_schema, filter_runs
from market_lake.operators.integrity import check_new_fact_keys
from market_lake.plans.report import (
    DONE,
    FAILED,
    Outcome,
    Report,
    by_day,
    get_first_violation,
    build_and_log_report,
)
from market_lake.schemas import FOREIGN_KEYS, MODEL
from market_lake.seeds import Seeds
from market_lake.sources.lake import Lake
from market_lake.sources.scratch import materialize

_VALIDATION_RULES = {
    "undated": "{} quotes have no time",
    "null_ranks": "{} quotes have no rank",
    **{f"orphan_{key}": f"{{}} facts have an unknown {key}" for key in FOREIGN_KEYS},
}


def model_gold(
    silver: DataFrame, seeds: Seeds, lake: Lake, days: Sequence[date] | None = None
) -> Report:
    """Model each day independently, validate its four foreign keys, and write the days that pass.

    A failed day writes none of its five tables, so its previous output is preserved. ``days``
    defaults to Silver's full date range.
    """
    days = days_spanned(silver) if days is None else sorted(set(days))
    runs = build_star_schema(silver, seeds, days)
    runs = runs.with_tables(facts=materialize(runs.facts))
    daily_metrics = by_day(check_new_fact_keys(runs))
    outcomes = [_validate_day(day, daily_metrics.get(day)) for day in days]
    passed_days = Report(outcomes).passed_days
    if passed_days:
        lake.replace_gold_runs(filter_runs(runs, passed_days), passed_days)
    return build_and_log_report(
        outcomes, {f"gold/{name}": lake.gold(name).path for name in MODEL}
    )


def _validate_day(day: date, metrics: Mapping[str, Any] | None) -> Outcome:
    reason = (
        "missing: no Silver rows"
        if metrics is None
        else get_first_violation(metrics, _VALIDATION_RULES)
    )
    if reason:
        return Outcome(day, "gold", FAILED, reason=reason)
    return Outcome(day, "gold", DONE, metrics["facts"])
