"""Compare approximate query results with exact, brute-force results."""

from collections import Counter

import numpy as np
import pytest

from market_lake.analytics import dashboards, lookalikes, sketches
from market_lake.plans.summaries import NameSketches
from market_lake.queries import estimates, inputs
from market_lake.schemas import FACT_TABLE
from tests import odd_tables
from tests.builders import day, make_fact
from tests.support import data_folder, run_duckdb_query, collect_rows


@pytest.fixture(params=["regular", "odd"])
def folder(request, odd_folder):
    return data_folder("sf0.1") if request.param == "regular" else odd_folder


def index_by_first_two_columns(rows) -> dict:
    rows = collect_rows(rows)
    rows_by_key = {row[:2]: row[2:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_finds_similar_pairs(spark, folder: str, at_least: int):
    actual_pairs = index_by_first_two_columns(
        estimates.approx_lookalike_coins(spark, folder)
    )
    expected_pairs = index_by_first_two_columns(
        run_duckdb_query(folder, estimates.ALL_LOOKALIKE_PAIRS_SQL)
    )
    assert len(expected_pairs) >= at_least
    assert all(
        expected_pairs.get(pair) == pytest.approx(metrics)
        for pair, metrics in actual_pairs.items()
    )
    assert len(actual_pairs) >= 0.9 * len(expected_pairs)


def assert_name_counts_close(estimated, exact):
    estimated = index_by_first_two_columns(estimated)
    exact = index_by_first_two_columns(exact)
    assert estimated.keys() == exact.keys()
    for group, (day_count, name_count) in exact.items():
        assert estimated[group] == (
            day_count,
            pytest.approx(name_count, rel=0.05, abs=2),
        )


def test_quartiles_are_within_rank_error_bound(spark, folder):
    prices = collect_rows(run_duckdb_query(folder, estimates.FINITE_PRICES_SQL))
    result = estimates.approx_price_quantiles(spark, folder).collect()
    assert Counter(row.run_date for row in result) == Counter({None, *dict(prices)})
    for row in result:
        values = np.array(
            [price for run_date, price in prices if row.run_date in (None, run_date)]
        )
        assert (row.price_count, row.min_price, row.max_price) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (values < value).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= value).sum() >= (quantile - 0.005) * len(values) - 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN NULL
        WHEN id % 2 = 0 THEN CAST(floor(sqrt(id) / 2) AS STRING) ELSE 'rare-' || id END AS id"""
    quotes_df = spark.range(0, 400_000, numPartitions=5).selectExpr(id_expr)
    exact_counts = Counter(
        coin for (coin,) in collect_rows(quotes_df) if coin is not None
    )
    total = exact_counts.total()

    estimated_counts = {
        coin: rest
        for coin, *rest in collect_rows(sketches.find_frequent_coins(quotes_df))
    }

    frequent_coins = {
        coin for coin, count in exact_counts.items() if count >= 0.001 * total
    }
    assert len(frequent_coins) > 100 and frequent_coins <= estimated_counts.keys()
    for coin, counts in estimated_counts.items():
        assert exact_counts[coin] >= 0.0005 * total
        assert counts == [pytest.approx(exact_counts[coin], abs=0.0005 * total), total]


def test_distinct_name_counts_are_within_five_percent(spark, folder):
    exact = run_duckdb_query(folder, estimates.EXACT_DISTINCT_NAMES_SQL)
    assert_name_counts_close(estimates.approx_distinct_coin_names(spark, folder), exact)


def test_sketches_stored_in_overlapping_batches_support_range_queries(
    spark, odd_folder, tmp_path
):
    model = inputs.read_warehouse_tables(spark, odd_folder)
    name_sketches = NameSketches(spark, f"{tmp_path}/s")
    name_sketches.store(dashboards.filter_by_date_range(model, day(-40), day(-15)))
    name_sketches.store(dashboards.filter_by_date_range(model, day(-20), day(5)))
    tables = odd_tables.generate_tables(seed=1)
    tables[FACT_TABLE] = [
        row for row in tables[FACT_TABLE] if 20241129 <= row["date_key"] <= 20241221
    ]
    exact = run_duckdb_query(
        odd_tables.write(tmp_path, tables), estimates.EXACT_DISTINCT_NAMES_SQL
    )
    assert_name_counts_close(name_sketches.distinct_names(day(-32), day(-10)), exact)


def test_finds_similar_pairs_in_regular_dataset(spark):
    assert_finds_similar_pairs(spark, data_folder("sf0.1"), at_least=1)


def write_series_tables(tmp_path, series: list[tuple[int, np.ndarray]]) -> str:
    """Write tables with one crypto key per (start day, daily changes) series. NaN marks a missing day."""
    facts = [
        make_fact(key, start + offset, price_change_pct_24h=float(change))
        for key, (start, changes) in enumerate(series)
        for offset, change in enumerate(changes)
        if not np.isnan(change)
    ]
    return odd_tables.write(tmp_path, {FACT_TABLE: facts})


def test_finds_similar_pairs_near_threshold_with_short_overlap(spark, tmp_path):
    rng, series = np.random.default_rng(1), []
    for _ in range(80):
        start = int(rng.integers(100))
        overlap_days = int(rng.integers(60, 70))
        original, relisted = rng.normal(size=(2, 150))
        relisted[:overlap_days] = original[-overlap_days:] + 0.42 * rng.normal(
            size=overlap_days
        )
        series += [(start, original), (start + 150 - overlap_days, relisted)]
    assert_finds_similar_pairs(
        spark, write_series_tables(tmp_path, series), at_least=60
    )


@pytest.mark.parametrize("shared_jump", [0, 25])
def test_finds_similar_pairs_despite_outlier_on_non_overlapping_day(
    spark, tmp_path, shared_jump
):
    rng, series = np.random.default_rng(3), []
    for _ in range(100):
        original = 3 * rng.normal(size=88)
        original[rng.integers(28)] += shared_jump
        correlated = original + rng.normal(size=88)
        outlier_index = rng.integers(28, 60)
        original[outlier_index], correlated[outlier_index] = 40, np.nan
        series += [(1, original), (1, correlated)]
    assert_finds_similar_pairs(
        spark, write_series_tables(tmp_path, series), at_least=95
    )


def test_pairs_are_unique_with_duplicate_series_and_oversized_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookalikes, "_BUCKET_CHUNK", 4)
    rng = np.random.default_rng(2)
    original = rng.normal(size=60)
    series = [original] * 12 + [original + 0.1 * rng.normal(size=60) for _ in range(15)]
    series += [np.full(60, 0.1)] * 3 + [
        -original,
        original[:59],
        *rng.normal(size=(20, 60)),
    ]
    folder = write_series_tables(tmp_path, [(1, changes) for changes in series])
    assert_finds_similar_pairs(spark, folder, at_least=27 * 26 // 2)
