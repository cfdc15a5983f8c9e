"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from market_lake.operators.bronze import with_run_date, quotes_fetched_on
from market_lake.operators.quotes import filter_valid_quotes
from market_lake.queries import bronze, coins, dashboards, market, silver
from market_lake.queries.warehouse import skip_loaded_dates
from market_lake.schemas import FACT_TABLE
from market_lake.sources.scratch import materialize, new_scratch_path, get_shared_folder
from market_lake.sources.tables import read_table
from tests.builders import day, make_fact, table
from tests.support import get_query_plan


@pytest.fixture
def plan(spark, odd_folder):
    """Return a function that gets a query's plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda query: get_query_plan(query(session, odd_folder))


@pytest.mark.parametrize(
    "query", [bronze.snapshot_top_n, silver.silver_head, market.daily_top_movers]
)
def test_daily_top_n_applies_limit_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query))


@pytest.mark.parametrize(
    "query",
    [
        coins.weekly_price_bars,
        coins.rolling_price_stats,
        coins.coin_max_drawdown,
        coins.price_ema_trend,
    ],
)
def test_coin_history_queries_use_one_shuffle_and_no_python_udfs(plan, query):
    assert len(re.findall(r"\bExchange ", plan(query))) == 1
    assert not re.search("Python|Arrow|Pandas", plan(query))


@pytest.mark.parametrize("query", [market.capped_index_weights, skip_loaded_dates])
def test_daily_aggregates_join_facts_without_shuffle_join(plan, query):
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian", plan(query)
    )


def test_raw_documents_are_parsed_once_and_not_shuffled(plan):
    plan_text = plan(silver.silver_dropped_records)
    assert (
        len(
            re.findall(
                r"from_json\(StructField\(envelope.{0,150}ArrayType\(MapType", plan_text
            )
        )
        == 1
    )
    assert not re.search(r"\bExchange ", plan_text)


def test_cleaning_does_not_shuffle_documents_or_sort_records(plan):
    assert not re.search(r"\bExchange |\bSort ", plan(silver.silver_clean))
    assert "bronze_envelopes" in plan(silver.silver_clean)
    assert "rangepartitioning" not in plan(silver.silver_batch_checks)


def test_dashboard_query_opens_only_required_tables(spark, odd_folder, tmp_path):
    for name in (FACT_TABLE, "dim_crypto"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_folder}/{name}.parquet")
    assert dashboards.top_market_cap(spark, str(tmp_path)).count() > 0


def test_quote_timestamps_are_parsed_once(spark, odd_folder):
    plan_text = get_query_plan(
        filter_valid_quotes(read_table(spark, odd_folder, "market_quotes"))
    )
    assert plan_text.count("as timestamp)") == 1


def test_dashboard_query_prunes_unused_columns(plan):
    assert "ReadSchema: struct<current_price:double,market_cap:double>" in plan(
        dashboards.kpi_totals
    )


def test_date_filters_are_pushed_down_to_scans(spark, odd_folder, new_warehouse):
    quotes = quotes_fetched_on(read_table(spark, odd_folder, "market_quotes"), [day(3)])
    envelopes = with_run_date(
        read_table(spark, odd_folder, "bronze_envelopes"), [day(3)]
    )
    warehouse = new_warehouse(
        {FACT_TABLE: table(spark, FACT_TABLE, [make_fact(1, 3)])}
    ).create()
    facts = warehouse.facts_with_lineage([20250103])
    assert re.search(
        r"PushedFilters: .*LessThan\(fetched_at", get_query_plan(quotes, "formatted")
    )
    assert re.search(
        r"PushedFilters: .*OrEqual\(object_key", get_query_plan(envelopes, "formatted")
    )
    assert re.search(
        r"PartitionFilters: .*20250103", get_query_plan(facts, "formatted")
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "lake").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_materialize_checkpoints_to_shared_folder_and_leaves_nothing_cached(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    checkpoint_dir = Path(
        shared_folder, Path(spark.sparkContext.getCheckpointDir()).name
    )
    checkpoints_before = set(checkpoint_dir.iterdir())
    cached_before = set(get_cached_rdds())
    df = materialize(spark.range(10))
    assert (
        set(checkpoint_dir.iterdir()) - checkpoints_before
        and set(get_cached_rdds()) <= cached_before
    )
    assert df.count() == 10


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
