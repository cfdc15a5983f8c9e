from dataclasses import replace

import pytest

from market_lake.plans.model import model_gold
from market_lake.schemas import MODEL
from market_lake.seeds import (
    CATEGORIES,
    CATEGORY_ORDER,
    COIN_MAPPING,
    PLATFORMS,
    create_default_seeds,
)
from market_lake.sources.partitioned import PartitionedTable
from tests.builders import make_timestamp, data_files, day, make_silver_row, table
from tests.support import assert_same_rows, collect_rows


def test_seed_data_is_consistent():
    assert len({coin for coin, _, _ in COIN_MAPPING}) == len(COIN_MAPPING)
    assert {category for _, category, _ in COIN_MAPPING} == {
        key for key, _, _ in CATEGORIES
    }
    assert {platform for _, _, platform in COIN_MAPPING} == {
        key for key, _, _ in PLATFORMS
    }
    assert sorted(CATEGORY_ORDER) == sorted(name for _, name, _ in CATEGORIES)


def test_run_writes_five_tables(spark, lake):
    rows = [
        make_silver_row("Bitcoin", 15, 7, collected_at=make_timestamp(14)),
        make_silver_row("bitcoin", 15, 2),
    ]

    report = model_gold(
        table(spark, "silver_quotes", rows), create_default_seeds(spark), lake
    )

    run = lake.gold_runs([day(15)])
    assert sorted(report.locations.values()) == sorted(
        lake.gold(name).path for name in MODEL
    )
    assert (run.categories.count(), run.platforms.count()) == (8, 9)
    assert_same_rows(
        run.coins.select("crypto_key", "coin_id", "category_key", "platform_key"),
        [(1, "bitcoin", 1, 1), (2, "Bitcoin", 8, 9)],
    )
    assert_same_rows(run.dates.select("date_key"), [(20250114,), (20250115,)])
    assert_same_rows(run.facts.select("fact_id"), [(120250115,), (220250114,)])


def test_failed_run_writes_no_tables(spark, lake):
    mapping = [
        {"coin_id": "no-category", "category_key": 99, "platform_key": 1},
        {"coin_id": "no-platform", "category_key": 1, "platform_key": 99},
    ]
    seeds = replace(
        create_default_seeds(spark), mapping=table(spark, "coin_mapping", mapping)
    )
    rows = [
        make_silver_row("a", 1, 0, collected_at=None),
        make_silver_row("a", 2, 0, market_cap_rank=None),
        make_silver_row("no-category", 3, 0),
        make_silver_row("no-platform", 4, 0),
        make_silver_row("a", 6, 0),
    ]

    report = model_gold(table(spark, "silver_quotes", rows), seeds, lake)

    assert [outcome.reason for outcome in report.outcomes] == [
        "1 quotes have no time",
        "1 quotes have no rank",
        "1 facts have an unknown category_key",
        "1 facts have an unknown platform_key",
        "missing: no Silver rows",
        None,
    ]
    for name in MODEL:
        assert collect_rows(lake.gold(name).read().select("run_date").distinct()) == [
            (day(6),)
        ]


def test_rerun_overwrites_only_requested_partitions(spark, lake):
    def create_silver_df(*coin_ids):
        rows = [
            make_silver_row(coin_id, run_day, pos)
            for run_day in (1, 2)
            for pos, coin_id in enumerate(coin_ids)
        ]
        return table(spark, "silver_quotes", rows)

    model_gold(create_silver_df("a", "b"), create_default_seeds(spark), lake)
    second_day_files = [data_files(lake.gold(name).location(day(2))) for name in MODEL]

    model_gold(create_silver_df("c"), create_default_seeds(spark), lake, [day(1)])

    coins_df = lake.gold_runs().coins.select("run_date", "coin_id")
    assert_same_rows(coins_df, [(day(1), "c"), (day(2), "a"), (day(2), "b")])
    assert [
        data_files(lake.gold(name).location(day(2))) for name in MODEL
    ] == second_day_files


def test_partially_written_run_is_hidden_until_rerun(spark, lake, monkeypatch):
    silver_df = table(
        spark, "silver_quotes", [make_silver_row("a", 1, 0), make_silver_row("a", 2, 0)]
    )
    replace_partitions = PartitionedTable.replace_partitions

    def fail_on_dim_crypto(self, df, clustered):
        if self.path.endswith("dim_crypto"):
            raise OSError
        replace_partitions(self, df, clustered)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_on_dim_crypto)
        model_gold(silver_df, create_default_seeds(spark), lake, [day(1)])

    model_gold(silver_df, create_default_seeds(spark), lake, [day(2)])
    assert collect_rows(lake.gold_runs().facts.select("run_date")) == [(day(2),)]
    model_gold(silver_df, create_default_seeds(spark), lake, [day(1)])
    assert lake.gold_runs().facts.count() == 2
