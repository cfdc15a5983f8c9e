import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from market_lake.analytics.dashboards import kpi_totals, top_market_cap
from market_lake.plans import dimensions
from market_lake.plans.dimensions import merge_coins
from market_lake.plans.load import LoadMode, load_warehouse, preview_load
from market_lake.plans.reload import reload_dates
from market_lake.queries import inputs
from market_lake.schemas import FACT, FACT_TABLE, MODEL
from market_lake.seeds import create_default_seeds
from market_lake.sources.warehouse import Warehouse
from market_lake.star import Star
from tests.builders import data_files, day, make_fact, gold_runs, table
from tests.support import assert_same_rows, collect_rows

RANK_SWAP = {
    15: [
        {"coin": "first", "market_cap": 1000.0},
        {"coin": "second", "market_cap": 900.0},
    ],
    16: [
        {"coin": "second", "market_cap": 1100.0},
        {"coin": "new", "market_cap": 950.0},
    ],
}


class SimulatedFailure(Exception):
    pass


def assert_same_warehouse(actual: Warehouse, expected: Warehouse):
    for name in MODEL:
        assert_same_rows(actual.table(name), expected.table(name))


def get_loaded_fact_keys(warehouse: Warehouse):
    return warehouse.loaded_facts().select("coin_id", "date_key")


@pytest.mark.parametrize(
    ("mode", "caps", "shared"),
    [
        (
            LoadMode.STABLE_KEYS,
            {"Coin first": 1000, "Coin second": 2000, "Coin new": 950},
            0,
        ),
        (
            LoadMode.RUN_KEYS,
            {"Coin first": 2100, "Coin second": 1850, "Coin new": 1850},
            2,
        ),
    ],
)
def test_only_stable_keys_attribute_facts_correctly_after_rank_change(
    spark, warehouse, mode, caps, shared
):
    report = load_warehouse(gold_runs(spark, RANK_SWAP), warehouse, mode=mode)
    assert dict(collect_rows(top_market_cap(warehouse.star()).drop("position"))) == caps
    assert kpi_totals(warehouse.star()).first().total_market_cap == 3950
    assert report.outcomes[1].counts["coins_on_shared_keys"] == shared


@pytest.mark.parametrize("mode", LoadMode)
def test_range_load_matches_daily_loads_and_is_idempotent(
    spark, new_warehouse, odd_folder, mode
):
    gold, run_dates = inputs.gold_runs(spark, odd_folder), [day(n) for n in range(2, 7)]
    # The edge-case lookup tables contain an overlong value, so an empty warehouse would reject every run.
    seeds = create_default_seeds(spark)
    gold = gold.with_tables(categories=seeds.categories, platforms=seeds.platforms)
    range_warehouse = new_warehouse().create()
    daily_warehouse = new_warehouse().create()

    report = load_warehouse(gold, range_warehouse, run_dates, mode)
    daily_outcomes = [
        load_warehouse(gold, daily_warehouse, [d], mode).outcomes[0] for d in run_dates
    ]
    rerun_report = load_warehouse(gold, range_warehouse, run_dates, mode)

    assert_same_warehouse(range_warehouse, daily_warehouse)
    assert [(o.reason, o.rows_written) for o in report.outcomes] == [
        (o.reason, o.rows_written) for o in daily_outcomes
    ]
    assert (
        sum(o.rows_written for o in report.outcomes)
        == range_warehouse.table(FACT_TABLE).count()
        > 0
    )
    assert {outcome.rows_written for outcome in rerun_report.outcomes} == {0}


def test_loaded_dates_are_skipped_and_dimensions_are_insert_only(spark, warehouse):
    load_warehouse(gold_runs(spark, {1: [{"coin": "a"}]}), warehouse)
    corrected_gold = gold_runs(
        spark, {1: [{"coin": "b"}, {"coin": "a", "name": "Renamed"}]}
    )

    (outcome,) = load_warehouse(corrected_gold, warehouse).outcomes

    coins_df = warehouse.table("dim_crypto").select("crypto_key", "name")
    assert_same_rows(coins_df, [(1, "Coin a"), (2, "Coin b")])
    assert_same_rows(get_loaded_fact_keys(warehouse), [("a", 20250101)])
    assert (outcome.status, outcome.counts["skipped_facts"]) == ("done", 2)
    assert [
        warehouse.table(name).count() for name in ("dim_category", "dim_platform")
    ] == [8, 9]


@pytest.mark.parametrize(
    ("mode", "second_day"),
    [(LoadMode.STABLE_KEYS, ["early"]), (LoadMode.LATE_ROWS, ["early", "a"])],
)
def test_early_arriving_fact_blocks_its_date_unless_late_rows_are_allowed(
    spark, warehouse, mode, second_day
):
    runs = {
        1: [{"coin": "a"}, {"coin": "early", "on": 2}],
        2: [{"coin": "a"}, {"coin": "early"}],
    }
    load_warehouse(gold_runs(spark, runs), warehouse, mode=mode)
    assert_same_rows(
        get_loaded_fact_keys(warehouse),
        [("a", 20250101), *((c, 20250102) for c in second_day)],
    )


def test_rejected_missing_and_stale_runs_are_reported(spark, warehouse):
    runs = {
        1: [{"coin": "a"}, {"coin": "b", "name": None}],
        2: [{"coin": "c", "symbol": "x" * 21}],
        4: [{"coin": "d", "on": 3}],
        5: [{"coin": "d", "on": 4}, {"coin": "e", "category_key": 99}],
    }

    outcomes = load_warehouse(gold_runs(spark, runs), warehouse).outcomes

    assert [(outcome.reason, outcome.rows_written) for outcome in outcomes] == [
        ("refused: 1 coins lack a required value", 0),
        ("refused: 1 coins have an overlong id, name or symbol", 0),
        ("missing: no Gold run", 0),
        ("the run's own date has no facts", 1),
        (None, 2),
    ]
    assert outcomes[-1].counts["orphan_category_key"] == 1
    assert_same_rows(warehouse.table("dim_crypto").select("coin_id"), [("d",), ("e",)])


@pytest.mark.parametrize("mode", LoadMode)
def test_load_resumes_after_partial_fact_write(spark, new_warehouse, monkeypatch, mode):
    runs = {
        n: [{"coin": "a"}, {"coin": "b"}, {"coin": "late", "on": n - 1}]
        for n in (2, 3, 4)
    }
    initial_tables = {FACT_TABLE: table(spark, FACT_TABLE, [make_fact(9, 1)])}
    interrupted = new_warehouse(initial_tables).create()
    baseline = new_warehouse(initial_tables)
    initial_files = data_files(f"{interrupted.location}/{FACT_TABLE}")
    original_append = Warehouse.append

    def append_partial_then_fail(self, name, df):
        if name == FACT_TABLE:
            original_append(
                self, name, df.filter("coin_id = 'a' AND date_key < 20250104")
            )
            raise SimulatedFailure
        original_append(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Warehouse, "append", append_partial_then_fail)
        load_warehouse(gold_runs(spark, runs), interrupted, mode=mode)
    restarted = replace(interrupted, namespace=interrupted.namespace + "_restarted")
    load_warehouse(gold_runs(spark, runs), restarted, mode=mode)
    load_warehouse(gold_runs(spark, runs), baseline, mode=mode)

    assert_same_warehouse(restarted, baseline)
    assert (
        initial_files.items()
        <= data_files(f"{interrupted.location}/{FACT_TABLE}").items()
    )


def test_partially_written_date_is_not_reassigned_to_another_run(spark, warehouse):
    partial_batch_df = table(spark, "gold_facts", [make_fact(1, 1)]).selectExpr(
        "*", "2L AS batch_size"
    )
    warehouse.append(FACT_TABLE, partial_batch_df)

    load_warehouse(
        gold_runs(spark, {2: [{"coin": "a"}, {"coin": "late", "on": 1}]}), warehouse
    )
    load_warehouse(gold_runs(spark, {1: [{"coin": "a"}, {"coin": "b"}]}), warehouse)

    assert_same_rows(
        get_loaded_fact_keys(warehouse),
        [("a", 20250101), ("b", 20250101), ("a", 20250102)],
    )


def test_committed_facts_missing_from_catalog_are_not_duplicated(spark, new_warehouse):
    gold = gold_runs(spark, {1: [{"coin": "a"}]})
    completed = new_warehouse().create()
    interrupted = new_warehouse().create()
    load_warehouse(gold, completed)
    shutil.copytree(completed.location, interrupted.location, dirs_exist_ok=True)

    load_warehouse(gold, interrupted)

    assert_same_warehouse(interrupted.create(), completed)


def test_merge_coins_reports_rejected_runs_and_is_idempotent(spark, warehouse):
    coins_df = gold_runs(
        spark, {1: [{"coin": "a", "symbol": None}], 2: [{"coin": "b"}]}
    ).coins
    merge_coins(coins_df, warehouse)
    files_before_rerun = data_files(warehouse.location)

    report = merge_coins(coins_df, warehouse)

    assert [outcome.run_date for outcome in report.failures] == [day(1)]
    assert collect_rows(
        warehouse.table("dim_crypto").select("crypto_key", "coin_id")
    ) == [(1, "b")]
    assert data_files(warehouse.location) == files_before_rerun


def test_invalid_namespace_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "market`.x", str(tmp_path))


def test_namespace_location_cannot_change(new_warehouse, tmp_path):
    warehouse = replace(
        new_warehouse(), location=str(tmp_path / "it's 100% odd")
    ).create()
    load_warehouse(gold_runs(warehouse.spark, {1: [{"coin": "a"}]}), warehouse)
    assert warehouse.table(FACT_TABLE).count() == 1
    with pytest.raises(ValueError, match="is stored at"):
        replace(warehouse, location=str(tmp_path / "elsewhere")).create()


def test_load_validation_counts_existing_facts_from_other_runs(spark, warehouse):
    gold = gold_runs(
        spark, {4: [{"coin": "a"}], 5: [{"coin": "a"}, {"coin": "late", "on": 4}]}
    )
    load_warehouse(gold, warehouse, [day(5)])
    assert load_warehouse(gold, warehouse, [day(4)]).failures == []


def test_preview_matches_facts_inserted_by_load(spark, odd_folder):
    gold = inputs.gold_runs(spark, odd_folder)
    warehouse = inputs.create_warehouse_copy(spark, odd_folder)
    preview_rows = collect_rows(
        preview_load(gold, warehouse.create().star()).select(FACT.names)
    )
    report = load_warehouse(gold, warehouse, mode=LoadMode.RUN_KEYS)
    assert preview_rows and any(
        outcome.reason.startswith("refused") for outcome in report.failures
    )
    assert_same_rows(warehouse.loaded_facts().select(FACT.names), preview_rows)


@pytest.mark.parametrize(
    ("name", "column", "value", "rule"),
    [
        ("dim_category", "category_name", None, "not_null"),
        ("dim_category", "category_name", "x" * 300, "length"),
        ("dim_platform", "blockchain", None, "not_null"),
        ("dim_date", "month_name", "x" * 21, "length"),
    ],
)
def test_invalid_dimension_row_is_rejected_before_any_write(
    spark, warehouse, name, column, value, rule
):
    gold = gold_runs(spark, {1: [{"coin": "a"}]})
    invalid_df = (
        gold.table(name).limit(1).withColumn(column, F.lit(value).cast("string"))
    )

    report = load_warehouse(
        Star.read(lambda n: invalid_df if n == name else gold.table(n)), warehouse
    )

    assert [outcome.counts for outcome in report.failures] == [
        {f"{name}.{column}.{rule}": 1}
    ]
    assert data_files(warehouse.location) == {}


@pytest.mark.parametrize("few_rows", [10_000, 0])
def test_merge_dimensions_counts_each_inserted_row_once(
    spark, warehouse, monkeypatch, few_rows
):
    monkeypatch.setattr(dimensions, "_FEW_ROWS", few_rows)
    runs = {
        1: [{"coin": "a", "name": None}],
        2: [{"coin": "a"}],
        3: [{"coin": "a"}, {"coin": "b"}],
    }

    report, rerun_report = (
        dimensions.merge_dimensions(gold_runs(spark, runs), warehouse) for _ in range(2)
    )

    summary_df = (
        dimensions.build_merge_summary(spark, report)
        .filter("null_values + inserted > 0")
        .drop("long_values")
    )
    assert collect_rows(summary_df) == [
        (day(1), "dim_crypto", 1, False, 0),
        (day(2), "dim_category", 0, True, 8),
        (day(2), "dim_platform", 0, True, 9),
        (day(2), "dim_crypto", 0, True, 1),
        (day(2), "dim_date", 0, True, 1),
        (day(3), "dim_crypto", 0, True, 1),
        (day(3), "dim_date", 0, True, 1),
    ]
    assert [outcome.rows_written for outcome in rerun_report.outcomes] == [0, 0, 0]
    assert [warehouse.table(name).count() for name in MODEL] == [8, 9, 2, 2, 0]


def test_reload_overwrites_only_target_partitions_and_is_idempotent(spark, warehouse):
    load_warehouse(
        gold_runs(spark, {n: [{"coin": "a"}, {"coin": "b"}] for n in range(1, 6)}),
        warehouse,
    )
    other_partitions = [
        f"{warehouse.location}/{FACT_TABLE}/date_key=2025010{n}" for n in range(2, 6)
    ]
    other_partition_files = list(map(data_files, other_partitions))
    corrected_runs = {
        7: [
            {"coin": "new", "on": 1},
            {"coin": "a", "on": 1, "market_cap": 7.0},
            {"coin": "b", "on": 5},
        ],
        8: [{"coin": "a", "on": 2, "name": None}],
    }
    gold = gold_runs(spark, corrected_runs)
    source_run_by_date = {
        day(1): day(7),
        day(2): day(8),
        day(3): day(7),
        day(4): day(9),
    }

    report = reload_dates(gold, warehouse, source_run_by_date)

    reloaded_df = warehouse.facts_with_lineage([20250101]).select(
        "fact_id", "market_cap"
    )
    assert_same_rows(reloaded_df, [(120250101, 7.0), (320250101, 100.0)])
    assert (report.outcomes[0].rows_written, report.outcomes[0].counts) == (
        2,
        {"removed_facts": 2},
    )
    assert [outcome.reason.partition(":")[0] for outcome in report.failures] == [
        "refused",
        "empty",
        "missing",
    ]
    assert list(map(data_files, other_partitions)) == other_partition_files

    files_before_rerun = data_files(warehouse.location)
    assert (
        reload_dates(gold, warehouse, source_run_by_date).outcomes[0].rows_written == 0
    )
    assert data_files(warehouse.location) == files_before_rerun
