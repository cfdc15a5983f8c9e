"""Apply corrections to loaded facts, which the regular load never updates."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from market_lake import schemas
from market_lake.functions.facts import imputed_measures
from market_lake.functions.times import key_of_day
from market_lake.operators import loading
from market_lake.operators.gold import filter_runs
from market_lake.operators.ordering import first_per_group
from market_lake.plans.dimensions import Gate, insert_new_members
from market_lake.plans.report import (
    DONE,
    FAILED,
    Outcome,
    Report,
    by_day,
    build_and_log_report,
)
from market_lake.session import run_concurrently
from market_lake.sources.scratch import materialize
from market_lake.sources.tables import create_small_dataframe
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star

_CORRECTIONS_SCHEMA = schemas.columns(date_key=schemas.LONG, run_date=schemas.DATE)


def reload_dates(
    gold: Star, warehouse: Warehouse, corrections: Mapping[date, date]
) -> Report:
    """Overwrite each date in ``corrections`` with that date's facts from the Gold run it maps to.

    A date fails and keeps its facts if the run is missing, is rejected, or has no facts for it. New
    dimension rows are inserted first, and each coin keeps its surrogate key. Only dates whose facts
    differ are rewritten, so a repeated reload modifies no files. Outcomes are reported per fact date.
    """
    runs = filter_runs(gold, list(corrections.values()))
    gate, runs_with_facts, _ = run_concurrently(
        warehouse.spark,
        partial(Gate.inspect, runs),
        partial(by_day, runs.facts.select("run_date").distinct()),
        warehouse.create,
    )
    gate = gate.without_stored(runs, warehouse.star())
    outcomes = {}
    run_dates = gate.runs | set(runs_with_facts)
    for day, run_date in corrections.items():
        if rejection := gate.refusal(run_date, "reload", run_date in run_dates):
            outcomes[day] = replace(rejection, run_date=day)
    if accepted := {
        day: run_date for day, run_date in corrections.items() if day not in outcomes
    }:
        outcomes.update(
            _replace_facts(
                filter_runs(gold, list(accepted.values())), warehouse, accepted
            )
        )
    return build_and_log_report(
        map(outcomes.get, sorted(outcomes)), {"warehouse": warehouse.location}
    )


def _replace_facts(
    runs: Star, warehouse: Warehouse, corrections: Mapping[date, date]
) -> dict[date, Outcome]:
    insert_new_members(runs, warehouse)
    correction_rows = [
        (key_of_day(day), run_date) for day, run_date in corrections.items()
    ]
    replacement_facts = runs.facts.join(
        F.broadcast(
            create_small_dataframe(
                warehouse.spark, correction_rows, _CORRECTIONS_SCHEMA
            )
        ),
        _CORRECTIONS_SCHEMA.names,
    )
    facts = loading.with_coin_ids(replacement_facts, runs.coins).withColumns(
        imputed_measures()
    )
    facts = loading.map_to_warehouse_keys(facts, warehouse.table("dim_crypto"))
    facts = materialize(first_per_group(facts, ["crypto_key", "date_key"], ["run_key"]))

    read_stored_facts = partial(
        warehouse.facts_with_lineage, [date_key for date_key, _ in correction_rows]
    )
    before = _get_counts_and_checksums(read_stored_facts())
    expected = _get_counts_and_checksums(facts)
    if changed_keys := [
        date_key for date_key in expected if expected[date_key] != before.get(date_key)
    ]:
        warehouse.replace_fact_dates(facts.filter(F.col("date_key").isin(changed_keys)))
    after = _get_counts_and_checksums(read_stored_facts())

    def build_outcome(day: date) -> Outcome:
        date_key = key_of_day(day)
        if date_key not in expected:
            detail = "its old facts stay" if date_key in after else "it has no facts"
            return Outcome(
                day,
                "reload",
                FAILED,
                reason=f"empty: the run has nothing for the date; {detail}",
            )
        if after.get(date_key) != expected[date_key]:
            return Outcome(
                day, "reload", FAILED, reason="the date does not hold its replacement"
            )
        if date_key not in changed_keys:
            return Outcome(day, "reload", DONE, counts={"removed_facts": 0})
        removed_count = before[date_key].facts if date_key in before else 0
        return Outcome(
            day,
            "reload",
            DONE,
            after[date_key].facts,
            counts={"removed_facts": removed_count},
        )

    return {day: build_outcome(day) for day in corrections}


def _get_counts_and_checksums(facts: DataFrame) -> dict[int, Row]:
    """Return the row count (``facts``) and an order-independent checksum for each date."""
    checksum = F.sum(F.xxhash64(*schemas.FACT.names).cast("decimal(38, 0)"))
    date_stats = facts.groupBy("date_key").agg(F.count("*").alias("facts"), checksum)
    return {row.date_key: row for row in date_stats.collect()}
