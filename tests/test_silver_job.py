import json
import math
from pathlib import Path

import pytest

from market_lake.operators import silver
from market_lake.plans.transform import transform_silver
from market_lake.queries.inputs import read_raw_documents
from market_lake.queries.silver import silver_batch_checks
from tests.builders import data_files, day, make_documents, make_envelope, make_record
from tests.support import assert_same_rows, data_folder, collect_rows


def test_each_validation_rule_fails_only_the_affected_day(spark, lake):
    record_without_high = {
        key: value for key, value in make_record("a", 1).items() if key != "high_24h"
    }
    # The first JSON body is intentionally truncated.
    cases = {
        "1 documents are not JSON with a data array": '{"data": [{"id": "a"',
        "the documents hold no records": [],
        "required fields appear in no record: ['high_24h']": [record_without_high],
        "1 records have an unreadable time": [
            make_record("a", 1, last_updated="pending")
        ],
        "every record is incomplete": [make_record("a", 1, current_price="n/a")],
        "1 records repeat a coin": [make_record("a", 1), make_record("a", 1)],
        "1 prices are not positive": [make_record("a", 1, current_price=0)],
        "1 market caps are negative": [make_record("a", 1, market_cap=-1)],
        "1 records have no rank": [make_record("a", 1, market_cap_rank="inf")],
        None: [
            make_record("a", 1, market_cap=0, high_24h=None, last_updated="", name=None)
        ],
    }
    envelopes = [
        make_envelope(n, n, records)
        for n, records in enumerate(cases.values(), start=1)
    ]

    report = transform_silver(
        make_documents(spark, *envelopes), lake, [day(n) for n in range(1, 12)]
    )

    assert [outcome.reason for outcome in report.outcomes] == [
        *cases,
        "missing: no documents",
    ]
    assert [path.name for path in Path(lake.silver.path).glob("run_date=*")] == [
        f"run_date={day(10)}"
    ]


def test_dry_run_checks_match_job_failures(spark, lake):
    folder = data_folder("sf0.01")
    report = transform_silver(read_raw_documents(spark, folder), lake)
    checks = (
        silver_batch_checks(spark, folder)
        .drop("documents", "dropped_records")
        .toArrow()
        .to_pylist()
    )
    flagged = {
        row.pop("run_date"): not row.pop("row_count") or any(row.values())
        for row in checks
    }
    assert flagged == {
        outcome.run_date: outcome.status == "failed" for outcome in report.outcomes
    }


@pytest.mark.parametrize("few_documents", [1000, 0])
def test_positions_continue_across_pages_and_count_dropped_records(
    spark, lake, monkeypatch, few_documents
):
    monkeypatch.setattr(silver, "_FEW_DOCUMENTS", few_documents)
    pages = [
        make_envelope(1, 1, [make_record("c", 1)], page=3),
        make_envelope(2, 1, [], page=2),
        make_envelope(
            3,
            1,
            [
                make_record("a", 1, current_price=None),
                make_record("a", 1),
                7,
                make_record("b", 1),
            ],
        ),
    ]
    (outcome,) = transform_silver(make_documents(spark, *pages), lake).outcomes
    assert_same_rows(
        lake.silver.read().select("pos", "coin_id"), [(1, "a"), (3, "b"), (4, "c")]
    )
    assert (outcome.rows_written, outcome.counts) == (3, {"dropped_records": 2})


def test_reads_multiline_json_with_unquoted_nan_and_infinity(spark, lake):
    folder = Path(lake.bronze.location(day(1)))
    folder.mkdir(parents=True)
    records = [
        make_record("a", 1, high_24h=math.inf, low_24h=math.nan),
        make_record("b", 1, market_cap=math.nan),
    ]
    (folder / "raw.json").write_text(
        json.dumps({"count": 99, "data": records}, indent=2)
    )
    transform_silver(lake.bronze.read(), lake)
    result = lake.silver.read_existing(day(1)).select(
        "coin_id", "symbol", "high_24h", "low_24h"
    )
    assert collect_rows(result) == [("a", "SYM", math.inf, None)]


def test_rerun_overwrites_only_requested_partitions_that_pass_validation(spark, lake):
    transform_silver(
        make_documents(
            spark, *(make_envelope(n, n, [make_record("old", n)]) for n in (1, 2, 3))
        ),
        lake,
    )
    files_before = [data_files(lake.silver.location(day(n))) for n in (2, 3)]
    corrections = make_documents(
        spark,
        make_envelope(4, 1, [make_record("new", 1)]),
        make_envelope(5, 2, [make_record("new", 2, current_price=0)]),
        make_envelope(6, 3, [make_record("new", 3)]),
    )

    transform_silver(corrections, lake, [day(1), day(2)])

    result = lake.silver.read().select("run_date", "coin_id")
    assert_same_rows(result, [(day(1), "new"), (day(2), "old"), (day(3), "old")])
    assert [data_files(lake.silver.location(day(n))) for n in (2, 3)] == files_before
