"""The warehouse job: merge Gold dimensions, then append the facts that are not yet loaded."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.functions.facts import imputed_measures
from market_lake.functions.times import covering_date_range, day_literals, key_of_day
from market_lake.operators import loading
from market_lake.operators.days import days_spanned
from market_lake.operators.gold import filter_runs
from market_lake.operators.integrity import check_fact_keys
from market_lake.plans.dimensions import Gate, insert_new_members
from market_lake.plans.report import (
    DONE,
    FAILED,
    Outcome,
    Report,
    by_day,
    build_and_log_report,
)
from market_lake.schemas import FACT_TABLE
from market_lake.session import run_concurrently
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star


class LoadMode(Enum):
    """Strategy for keying facts and detecting those that are already loaded.

    ``STABLE_KEYS``: each coin keeps one surrogate key; dates that already have facts are skipped.
    ``LATE_ROWS``: the same keys, but a fact is skipped only if one exists for its key and date.
    ``RUN_KEYS``: facts keep their run's positional key, so they join to a different coin once ranks
    change. Provided for compatibility with warehouses that have always been loaded this way.
    """

    STABLE_KEYS = "stable_keys"
    LATE_ROWS = "late_rows"
    RUN_KEYS = "run_keys"


def load_warehouse(
    gold: Star,
    warehouse: Warehouse,
    days: Sequence[date] | None = None,
    mode: LoadMode = LoadMode.STABLE_KEYS,
) -> Report:
    """Load Gold runs with the same result as loading them sequentially, oldest first.

    An entire run is rejected if a coin, or a new category, platform or date, violates a not-null or
    length constraint; key violations are only reported. A run also fails, without rollback, if its
    run date has no facts after the load. Rerunning is idempotent and completes an interrupted load.
    ``days`` defaults to Gold's full date range.
    """
    requested_runs = gold if days is None else filter_runs(gold, days)
    key_checks = (
        check_fact_keys(requested_runs)
        .withColumnRenamed("facts", "offered_facts")
        .drop("undated")
    )
    gate, daily_metrics, _ = run_concurrently(
        warehouse.spark,
        partial(Gate.inspect, requested_runs),
        partial(by_day, key_checks),
        warehouse.create,
    )
    gate = gate.without_stored(requested_runs, warehouse.star())
    run_dates = gate.runs | set(daily_metrics)
    days = covering_date_range(run_dates) if days is None else sorted(set(days))
    outcomes = {day: gate.refusal(day, "load", day in run_dates) for day in days}
    if accepted := {
        day: daily_metrics.get(day, {}) for day in days if not outcomes[day]
    }:
        outcomes.update(
            _load_accepted_runs(
                filter_runs(gold, list(accepted)), accepted, warehouse, mode
            )
        )
    return build_and_log_report(outcomes.values(), {"warehouse": warehouse.location})


def preview_load(gold: Star, stored: Star) -> DataFrame:
    """Return the facts that loading all runs with their per-run keys would add, without writing."""
    rejected_days = (
        Gate.inspect(gold)
        .without_stored(gold, stored)
        .refused(days_spanned(gold.facts))
    )
    incoming_facts = gold.facts.filter(
        ~F.col("run_date").isin(day_literals(rejected_days))
    )
    return loading.skip_loaded_dates(incoming_facts, stored.facts).withColumns(
        imputed_measures()
    )


@dataclass(frozen=True)
class _Holdings:
    """Snapshot of the fact table's state for the dates in a load."""

    facts_by_run: Counter
    first_run: Mapping[int, date]
    half_written: Mapping[int, date]

    @classmethod
    def read(cls, warehouse: Warehouse, date_keys: set[int]) -> "_Holdings":
        batches = (
            warehouse.facts_with_lineage(date_keys)
            .groupBy("date_key", "run_date")
            .agg(F.count("*"), F.max("batch_size"))
            .collect()
        )
        batches_per_date = Counter(batch.date_key for batch in batches)
        facts_by_run = Counter()
        first_run = {}
        half_written = {}
        for date_key, run_date, fact_count, batch_size in batches:
            facts_by_run[run_date] += fact_count
            first_run[date_key] = min(
                first_run.get(date_key, date.max), run_date or date.min
            )
            if batches_per_date[date_key] == 1 and fact_count < (batch_size or 0):
                half_written[date_key] = run_date
        return cls(facts_by_run, first_run, half_written)


def _load_accepted_runs(
    runs: Star,
    daily_metrics: dict[date, dict[str, Any]],
    warehouse: Warehouse,
    mode: LoadMode,
) -> dict[date, Outcome]:
    date_keys = {
        key
        for metrics in daily_metrics.values()
        for key in metrics.pop("date_keys", [])
    }
    date_keys.update(map(key_of_day, daily_metrics))
    before, _ = run_concurrently(
        warehouse.spark,
        partial(_Holdings.read, warehouse, date_keys),
        partial(
            insert_new_members,
            runs,
            warehouse,
            stable_keys=mode is not LoadMode.RUN_KEYS,
        ),
    )
    collision_counts, _ = run_concurrently(
        warehouse.spark,
        partial(_count_coins_with_shared_keys, runs.coins, warehouse, mode),
        partial(_store_facts, runs, warehouse, date_keys, before.half_written, mode),
    )
    after = _Holdings.read(warehouse, date_keys)
    return {
        day: _check_run(
            day,
            {**metrics, "coins_on_shared_keys": collision_counts.get(day, 0)},
            before,
            after,
        )
        for day, metrics in daily_metrics.items()
    }


def _store_facts(
    runs: Star,
    warehouse: Warehouse,
    date_keys: set[int],
    half_written: Mapping[int, date],
    mode: LoadMode,
) -> None:
    facts = loading.with_coin_ids(runs.facts, runs.coins).withColumns(
        imputed_measures()
    )
    if mode is not LoadMode.RUN_KEYS:
        facts = loading.map_to_warehouse_keys(facts, warehouse.table("dim_crypto"))
    if mode is LoadMode.LATE_ROWS:
        existing_facts = warehouse.facts_with_lineage(date_keys)
        warehouse.append(
            FACT_TABLE, loading.skip_loaded_coin_dates(facts, existing_facts)
        )
        return
    # A partially written date can be reloaded, but only by the run that started writing it.
    for date_key, run_date in half_written.items():
        facts = facts.filter(
            (F.col("date_key") != date_key) | (F.col("run_date") == str(run_date))
        )
    existing_facts = warehouse.facts_with_lineage(date_keys - set(half_written))
    new_facts = loading.skip_loaded_dates(facts, existing_facts)
    if half_written:
        warehouse.replace_fact_dates(new_facts)
    else:
        warehouse.append(FACT_TABLE, new_facts)


def _count_coins_with_shared_keys(
    run_coins: DataFrame, warehouse: Warehouse, mode: LoadMode
) -> dict[date, int]:
    """Count, per run, the coins whose facts are stored under a key that also joins to another coin."""
    dim_crypto = warehouse.table("dim_crypto")
    coins = run_coins.select("run_date", "coin_id", "crypto_key")
    if mode is not LoadMode.RUN_KEYS:
        coins = coins.drop("crypto_key").join(
            dim_crypto.select("coin_id", "crypto_key"), "coin_id"
        )
    existing_keys = dim_crypto.select(
        F.col("crypto_key").alias("held_key"), F.col("coin_id").alias("holder")
    )
    is_collision = (F.col("held_key") == F.col("crypto_key")) & (
        F.col("holder") != F.col("coin_id")
    )
    return dict(
        coins.join(existing_keys, is_collision, "left_semi")
        .groupBy("run_date")
        .count()
        .collect()
    )


def _check_run(
    day: date, counts: Mapping[str, int], before: _Holdings, after: _Holdings
) -> Outcome:
    insert_count = after.facts_by_run[day] - before.facts_by_run[day]
    counts = {**counts, "skipped_facts": counts.get("offered_facts", 0) - insert_count}
    # Ignore facts added by later runs in this load: in a sequential load they would not exist yet.
    run_date_key = key_of_day(day)
    if (
        run_date_key not in before.first_run
        and after.first_run.get(run_date_key, date.max) > day
    ):
        return Outcome(
            day, "load", FAILED, insert_count, "the run's own date has no facts", counts
        )
    return Outcome(day, "load", DONE, insert_count, counts=counts)
