"""Record-level lineage: trace each raw record to its warehouse fact or the reason it was dropped."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.functions.times import day_literals, day_of_object_key
from market_lake.operators.bronze import latest_documents, explode_records
from market_lake.operators.days import filter_by_run_dates
from market_lake.operators.joins import broadcast_if_small
from market_lake.operators.silver import drop_reason, typed_columns
from market_lake.plans.dimensions import REJECTED
from market_lake.plans.pipeline import AFTER_BRONZE, Pipeline
from market_lake.plans.report import (
    DONE,
    FAILED,
    Outcome,
    Report,
    by_day,
    log,
    build_and_log_report,
)
from market_lake.sources.scratch import store

_STAGE_FAILURE_OUTCOMES = {
    "silver": "silver_failed",
    "gold": "gold_failed",
    "load": "load_refused",
}


def trace_records(
    pipeline: Pipeline, envelopes: DataFrame, days: Sequence[date]
) -> Report:
    """Process ``days`` from raw documents and write each record's outcome to ``lake.record_lineage``.

    The first matching outcome applies: ``stray`` (no date in its object key; always traced),
    ``replaced`` by a later write, ``incomplete``, a day-level ``silver_failed``, ``gold_failed`` or
    ``load_refused``, ``date_taken``, otherwise ``loaded``. The report gains a ``lineage`` stage, which
    counts unreadable documents and fails days whose loaded record and warehouse fact counts differ.
    """
    report = pipeline.run(
        days, AFTER_BRONZE, documents=latest_documents(envelopes, days), check=False
    )
    traced_df = store(_with_drop_reasons(envelopes, days, report), "traced")
    facts = filter_by_run_dates(pipeline.warehouse.loaded_facts(), days)

    records = traced_df.filter(F.col("record_index").isNotNull())
    dropped_df = records.filter(F.col("loss").isNotNull()).withColumn(
        "outcome", F.col("loss")
    )
    # Silver enforces unique coins per day, so (run_date, coin_id) matches at most one fact.
    fact_keys = facts.select("run_date", "coin_id", "crypto_key", "date_key")
    valid_df = records.filter(F.col("loss").isNull()).join(
        fact_keys, ["run_date", "coin_id"], "left"
    )
    valid_df = valid_df.withColumn(
        "outcome", F.nvl2("date_key", F.lit("loaded"), F.lit("date_taken"))
    )
    table = pipeline.lake.record_lineage
    table.replace_partitions(valid_df.unionByName(dropped_df, allowMissingColumns=True))

    daily_metrics = by_day(
        _daily_count(traced_df.filter(~F.col("readable")), "unreadable_documents"),
        _daily_count(records, "records"),
        _daily_count(
            table.read(days).filter(F.col("outcome") == "loaded"), "loaded_records"
        ),
        _daily_count(facts, "facts"),
    )
    if unreadable_count := daily_metrics.get(None, {}).get("unreadable_documents"):
        log.warning("%d documents without a day are unreadable", unreadable_count)
    outcomes = (
        _check_lineage_counts(day, daily_metrics.get(day, {}))
        for day in sorted(set(days))
    )
    lineage_report = build_and_log_report(
        outcomes, {**report.locations, "record_lineage": table.path}
    )
    return Report(
        [*report.outcomes, *lineage_report.outcomes], lineage_report.locations
    )


def _with_drop_reasons(
    envelopes: DataFrame, days: Sequence[date], report: Report
) -> DataFrame:
    """Explode every document version into records, with any pre-load drop reason in ``loss``."""
    run_date = F.col("run_date")
    versions = envelopes.withColumn("run_date", day_of_object_key("object_key"))
    versions = versions.filter(run_date.isNull() | run_date.isin(day_literals(days)))
    key_stats = versions.groupBy("object_key").agg(
        F.max("envelope_id").alias("latest"), F.count("*").alias("n")
    )
    records = explode_records(versions).join(
        broadcast_if_small(key_stats.filter("n > 1")), "object_key", "left"
    )

    reason = (
        F.when(run_date.isNull(), "stray")
        .when(F.col("envelope_id") < F.col("latest"), "replaced")
        .when(drop_reason().isNotNull(), "incomplete")
    )
    for stage, label in _STAGE_FAILURE_OUTCOMES.items():
        reason = reason.when(
            run_date.isin(_days_stopped_in_stage(stage, report)), label
        )
    return records.withColumns(typed_columns(F.col("record"))).select(
        "envelope_id",
        F.col("record_index").cast("long"),
        "run_date",
        "coin_id",
        "readable",
        reason.alias("loss"),
    )


def _days_stopped_in_stage(stage: str, report: Report) -> list[Column]:
    """Return date literals for the days whose records were blocked by a failure in ``stage``.

    A load that fails only its post-load check has already written its facts, so it is excluded.
    """
    failures = (outcome for outcome in report.failures if outcome.stage == stage)
    return day_literals(
        o.run_date for o in failures if stage != "load" or o.reason.startswith(REJECTED)
    )


def _daily_count(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("run_date").agg(F.count("*").alias(alias))


def _check_lineage_counts(day: date, counts: dict[str, int]) -> Outcome:
    record_count = counts.pop("records", 0)
    if counts.get("loaded_records") != counts.get("facts"):
        return Outcome(
            day,
            "lineage",
            FAILED,
            record_count,
            "loaded records and facts do not match",
            counts,
        )
    return Outcome(day, "lineage", DONE, record_count, counts=counts)
