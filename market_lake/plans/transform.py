"""The Silver job: clean raw documents and keep the days that pass validation."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from market_lake.functions.times import covering_date_range
from market_lake.operators.days import filter_by_run_dates
from market_lake.operators.silver import (
    compute_batch_checks,
    clean_records,
    silver_rows,
)
from market_lake.plans.report import (
    DONE,
    FAILED,
    Outcome,
    Report,
    by_day,
    get_first_violation,
    build_and_log_report,
)
from market_lake.sources.lake import Lake
from market_lake.sources.scratch import store

_VALIDATION_RULES = {
    "unreadable_documents": "{} documents are not JSON with a data array",
    "missing_fields": "required fields appear in no record: {}",
    "unreadable_times": "{} records have an unreadable time",
    "nothing_kept": "every record is incomplete",
    "repeated_coins": "{} records repeat a coin",
    "bad_prices": "{} prices are not positive",
    "bad_market_caps": "{} market caps are negative",
    "null_ranks": "{} records have no rank",
}


def transform_silver(
    documents: DataFrame, lake: Lake, days: Sequence[date] | None = None
) -> Report:
    """Clean and validate each day's documents, and write the days that pass.

    ``documents`` must hold one version per key: ``lake.bronze.read()``, or ``latest_documents`` of
    an envelope table. A day that fails validation writes nothing, so its previous output is
    preserved. ``days`` defaults to the full date range of the documents.
    """
    if days is not None:
        documents = filter_by_run_dates(documents, days)
    cleaned_df = store(clean_records(documents), "cleaned")
    daily_metrics = by_day(compute_batch_checks(cleaned_df))
    days = covering_date_range(daily_metrics) if days is None else sorted(set(days))
    outcomes = [_validate_day(day, daily_metrics.get(day)) for day in days]
    passed_days = Report(outcomes).passed_days
    if passed_days:
        silver_df = silver_rows(
            filter_by_run_dates(cleaned_df, passed_days),
            [daily_metrics[day]["documents"] for day in passed_days],
        )
        lake.silver.replace_partitions(silver_df)
    return build_and_log_report(outcomes, {"silver": lake.silver.path})


def _validate_day(day: date, metrics: Mapping[str, Any] | None) -> Outcome:
    if metrics is None:
        return Outcome(day, "silver", FAILED, reason="missing: no documents")
    if not (
        metrics["row_count"]
        or metrics["dropped_records"]
        or metrics["unreadable_documents"]
    ):
        return Outcome(day, "silver", FAILED, reason="the documents hold no records")
    counts = {"dropped_records": metrics["dropped_records"]}
    reason = get_first_violation(
        {**metrics, "nothing_kept": metrics["row_count"] == 0}, _VALIDATION_RULES
    )
    if reason:
        return Outcome(day, "silver", FAILED, reason=reason, counts=counts)
    return Outcome(day, "silver", DONE, metrics["row_count"], counts=counts)
