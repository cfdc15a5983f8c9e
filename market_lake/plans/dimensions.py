"""Validate Gold dimensions against warehouse constraints and apply an insert-only merge.

Stored dimension rows are never updated, so invalid rows must be rejected before they are written.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from market_lake.functions.times import covering_date_range
from market_lake.operators import loading
from market_lake.operators.gold import filter_runs
from market_lake.operators.integrity import count_constraint_violations
from market_lake.plans.report import DONE, FAILED, Outcome, Report, build_and_log_report
from market_lake.schemas import (
    BOOLEAN,
    DATE,
    DIMENSIONS,
    LONG,
    MODEL,
    SMALL_DIMENSIONS,
    STRING,
    columns,
)
from market_lake.session import run_concurrently
from market_lake.sources.tables import create_small_dataframe
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star

REJECTED = "refused"

# Error message labels for each dimension: its entity name and its length-limited columns.
_ERROR_LABELS = {
    "dim_category": ("categories", "name or description"),
    "dim_platform": ("platforms", "name or blockchain"),
    "dim_crypto": ("coins", "id, name or symbol"),
    "dim_date": ("dates", "month or day name"),
}
_FEW_ROWS = 10_000
_SUMMARY_SCHEMA = columns(
    run_date=DATE,
    table_name=STRING,
    null_values=LONG,
    long_values=LONG,
    accepted=BOOLEAN,
    inserted=LONG,
)


@dataclass(frozen=True)
class Gate:
    """Data quality gate: existing runs and their dimension constraint violations.

    Any violation rejects the entire run.
    """

    runs: set[date]
    faults: Sequence[Row]

    @classmethod
    def inspect(cls, runs: Star, names: Iterable[str] = DIMENSIONS) -> "Gate":
        checks = (count_constraint_violations(runs.table(name), name) for name in names)
        results = reduce(DataFrame.union, checks).collect()
        violations = [row for row in results if row.incomplete or row.overlong]
        return cls({row.run_date for row in results if row.run_date}, violations)

    def without_stored(self, runs: Star, stored: Star) -> "Gate":
        """Ignore violations in categories, platforms and dates that are already in the warehouse.

        Those rows would not be written, and one old error in a lookup table would otherwise block
        every future load.
        """
        names = {row.table_name for row in self.faults} & set(SMALL_DIMENSIONS)
        if not names:
            return self
        new_members = Star.read(
            lambda name: runs.table(name).join(
                stored.table(name), MODEL[name].key, "left_anti"
            )
        )
        coin_violations = (row for row in self.faults if row.table_name not in names)
        return Gate(
            self.runs, [*coin_violations, *Gate.inspect(new_members, names).faults]
        )

    def refused(self, days: Iterable[date]) -> list[date]:
        return [day for day in days if self._faulty(day)]

    def refusal(self, day: date, stage: str, exists: bool) -> Outcome | None:
        """Return a failed outcome if the run is missing or invalid, otherwise None.

        Violation counts are keyed by ``<table>.<column>.<rule>``.
        """
        if not exists:
            return Outcome(day, stage, FAILED, reason="missing: no Gold run")
        if not (violations := self._faulty(day)):
            return None
        first = violations[0]
        entity_label, column_label = _ERROR_LABELS[first.table_name]
        message = (
            "lack a required value"
            if first.incomplete
            else f"have an overlong {column_label}"
        )
        counts = {
            f"{row.table_name}.{column}.{rule}": count
            for row in violations
            for rule in ("not_null", "length")
            for column, count in row[rule].items()
            if count
        }
        reason = (
            f"{REJECTED}: {first.incomplete or first.overlong} {entity_label} {message}"
        )
        return Outcome(day, stage, FAILED, reason=reason, counts=counts)

    def _faulty(self, day: date) -> list[Row]:
        violations = (row for row in self.faults if row.run_date in (day, None))
        return sorted(violations, key=lambda row: row.table_name)


def merge_dimensions(
    gold: Star,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    names: Sequence[str] = DIMENSIONS,
) -> Report:
    """Merge the named dimensions from runs in which they all pass validation, oldest run first.

    Each merged run reports its new rows as ``<table>.inserted``. The merge is idempotent. ``days``
    defaults to the full date range of the runs.
    """
    validate = partial(
        Gate.inspect, gold if days is None else filter_runs(gold, days), names
    )
    gate, _ = run_concurrently(warehouse.spark, validate, warehouse.create)
    days = covering_date_range(gate.runs) if days is None else sorted(set(days))
    outcomes = {day: gate.refusal(day, "merge", day in gate.runs) for day in days}
    if accepted_days := [day for day in days if not outcomes[day]]:
        insert_counts = insert_new_members(
            filter_runs(gold, accepted_days), warehouse, names
        )
        for counts_by_run in insert_counts.values():
            counts_by_run[accepted_days[0]] += counts_by_run.pop(None, 0)
        for day in accepted_days:
            counts = {f"{name}.inserted": insert_counts[name][day] for name in names}
            outcomes[day] = Outcome(
                day, "merge", DONE, sum(counts.values()), counts=counts
            )
    return build_and_log_report(outcomes.values(), {"warehouse": warehouse.location})


def merge_coins(run_coins: DataFrame, warehouse: Warehouse) -> Report:
    """Merge only the coin dimension, excluding runs that contain an invalid coin."""
    tables = {"dim_crypto": run_coins}
    return merge_dimensions(Star.read(tables.get), warehouse, names=list(tables))


def build_merge_summary(spark: SparkSession, report: Report) -> DataFrame:
    """Convert a ``merge_dimensions`` report to a DataFrame with one row per run and dimension."""

    def build_row(outcome: Outcome, name: str) -> tuple:
        totals = Counter()
        for label, count in outcome.counts.items():
            table, *_, metric = label.split(".")
            totals[table, metric] += count
        violations = totals[name, "not_null"], totals[name, "length"]
        return (
            outcome.run_date,
            name,
            *violations,
            outcome.status == DONE,
            totals[name, "inserted"],
        )

    rows = [
        build_row(outcome, name) for outcome in report.outcomes for name in DIMENSIONS
    ]
    return create_small_dataframe(spark, rows, _SUMMARY_SCHEMA)


def insert_new_members(
    runs: Star,
    warehouse: Warehouse,
    names: Sequence[str] = DIMENSIONS,
    stable_keys: bool = True,
) -> dict[str, Counter]:
    """Run ``merge_dimension`` concurrently for the named dimensions of already validated runs."""
    merges = (
        partial(merge_dimension, warehouse, name, runs.table(name), stable_keys)
        for name in names
    )
    return dict(zip(names, run_concurrently(warehouse.spark, *merges)))


def merge_dimension(
    warehouse: Warehouse, name: str, offered: DataFrame, stable_keys: bool = True
) -> Counter:
    """Insert rows missing from the warehouse and return insert counts by run date.

    Rows of a lookup table shared by all runs are counted under None.
    """
    existing_df = warehouse.table(name)
    if name == "dim_crypto":
        new_df = loading.get_new_coins(offered, existing_df, stable_keys)
    else:
        new_df = loading.get_new_dimension_rows(
            offered, existing_df, existing_df.columns[0]
        )
    if "run_date" not in new_df.columns:
        new_df = new_df.withColumn("run_date", F.lit(None).cast("date"))
    # A daily load adds few rows, if any. Collect them to the driver to avoid computing them twice.
    arrow_table = new_df.limit(_FEW_ROWS + 1).toArrow()
    if arrow_table.num_rows > _FEW_ROWS:
        insert_counts = Counter(dict(new_df.groupBy("run_date").count().collect()))
    else:
        insert_counts = Counter(arrow_table["run_date"].to_pylist())
        new_df = warehouse.spark.createDataFrame(arrow_table)
    if insert_counts:
        warehouse.append(name, new_df)
    return insert_counts
