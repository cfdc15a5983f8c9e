import pytest
from pyspark.errors import AnalysisException

from market_lake import __main__ as command
from market_lake.operators.bronze import original_documents
from market_lake.plans.pipeline import AFTER_BRONZE, Pipeline
from market_lake.plans.report import FailedDaysError
from market_lake.schemas import FACT_TABLE
from market_lake.seeds import create_default_seeds
from tests import odd_tables
from tests.builders import (
    data_files,
    day,
    make_envelope,
    make_quote,
    make_record,
    table,
)
from tests.support import assert_same_rows, collect_rows

QUOTES = [
    make_quote(1, "a", 1),
    make_quote(2, "a", 3, current_price=0.0),
    make_quote(3, "a", 4, last_updated=None),
    make_quote(4, "a", 5, name=None),
    make_quote(5, "b", 6),
]


@pytest.fixture
def pipeline(spark, lake, warehouse):
    return Pipeline(lake, warehouse, create_default_seeds(spark))


def test_failed_stage_skips_downstream_stages_for_that_day_and_raises(spark, pipeline):
    with pytest.raises(FailedDaysError, match="1 prices are not positive") as exc_info:
        pipeline.run(
            [day(n) for n in range(1, 7)], quotes=table(spark, "market_quotes", QUOTES)
        )

    outcomes = exc_info.value.report.outcomes
    statuses = [
        " ".join(o.status for o in outcomes if o.run_date == day(n))
        for n in range(1, 7)
    ]
    assert statuses == [
        "done done done done",
        "failed skipped skipped skipped",
        "done failed skipped skipped",
        "done done failed skipped",
        "done done done failed",
        "done done done done",
    ]
    assert_same_rows(
        pipeline.lake.run_log.read().select("run_date", "stage", "status", "reason"),
        [(o.run_date, o.stage, o.status, o.reason) for o in outcomes],
    )
    facts = pipeline.warehouse.table(FACT_TABLE).select("fact_id")
    assert_same_rows(facts, [(120250101,), (220250106,)])


def test_stages_run_separately_and_rerun_is_idempotent(spark, pipeline):
    quotes = table(spark, "market_quotes", QUOTES)
    pipeline.run([day(1)], ["bronze", "silver"], quotes)
    assert pipeline.warehouse.table(FACT_TABLE).isEmpty()

    first_run = pipeline.run([day(1)], ["gold", "load"])
    second_run = pipeline.run([day(1)], quotes=quotes)

    assert (
        first_run.outcomes[-1].rows_written,
        second_run.outcomes[-1].rows_written,
    ) == (1, 0)
    assert (
        pipeline.warehouse.table(FACT_TABLE).count()
        == pipeline.lake.silver.read().count()
        == 1
    )
    assert pipeline.lake.run_log.read().select("run_id").distinct().count() == 3


def test_corrections_update_silver_and_gold_but_not_loaded_facts(spark, pipeline):
    def make_cap_envelope(envelope_id, day_number, market_cap):
        return make_envelope(
            envelope_id,
            day_number,
            [make_record("a", day_number, market_cap=market_cap)],
        )

    originals = [
        make_cap_envelope(1, 1, 10),
        make_cap_envelope(2, 2, 20),
        make_cap_envelope(3, 3, 30),
        make_cap_envelope(4, 4, -40),
    ]
    corrections = [
        make_cap_envelope(5, 1, 11),
        make_cap_envelope(6, 2, 20),
        make_cap_envelope(7, 3, -30),
        make_cap_envelope(8, 4, 44),
    ]
    envelopes = table(spark, "bronze_envelopes", originals + corrections)
    lake = pipeline.lake
    days = [day(n) for n in range(1, 5)]
    pipeline.run(
        days, AFTER_BRONZE, documents=original_documents(envelopes), check=False
    )
    unchanged_day_files = data_files(lake.silver.location(day(2)))

    report = pipeline.rerun_corrected_days(envelopes, check=False)

    def collect_market_caps(df):
        return sorted(cap for (cap,) in collect_rows(df.select("market_cap")))

    assert (
        collect_market_caps(lake.silver.read())
        == collect_market_caps(lake.gold_runs().facts)
        == [11, 20, 30, 44]
    )
    assert collect_market_caps(pipeline.warehouse.table(FACT_TABLE)) == [10, 20, 30, 44]
    assert [outcome.run_date for outcome in report.failures] == [day(3)]
    assert data_files(lake.silver.location(day(2))) == unchanged_day_files


def test_stage_exception_is_logged_before_propagating(spark, pipeline):
    quotes = table(spark, "market_quotes", QUOTES)
    with pytest.raises(AnalysisException):
        pipeline.run([day(1)], quotes=quotes, documents=quotes, check=False)
    log = pipeline.lake.run_log.read().select("stage", "status")
    assert_same_rows(log, [("bronze", "done"), ("silver", "failed")])


def test_invalid_arguments_fail_fast(pipeline):
    with pytest.raises(ValueError, match="Unknown stages"):
        pipeline.run([day(1)], ["platinum"])
    with pytest.raises(ValueError, match="needs quotes"):
        pipeline.run([day(1)])


def test_command_line_exits_with_1_only_if_a_day_failed(
    spark, lake, new_warehouse, tmp_path
):
    warehouse = new_warehouse()
    odd_tables.write_rows(tmp_path / "quotes.parquet", "market_quotes", QUOTES)
    arguments = [
        "--lake",
        lake.root,
        "--warehouse",
        warehouse.location,
        "--date",
        "2025-01-01",
    ]
    arguments += [
        "--namespace",
        warehouse.namespace,
        "--quotes",
        str(tmp_path / "quotes.parquet"),
    ]

    assert command.run(spark, command.parse_arguments([*arguments, "--all-pages"])) == 0
    assert (
        command.run(
            spark, command.parse_arguments([*arguments, "--until", "2025-01-06"])
        )
        == 1
    )
    assert warehouse.table(FACT_TABLE).count() == 2
