"""Tests for report parameters and edge cases not covered by the predefined queries."""

import numpy as np
import pandas as pd
import pytest

from market_lake import schemas
from market_lake.analytics import dashboards, history, market
from market_lake.schemas import FACT_TABLE
from market_lake.seeds import create_default_seeds
from market_lake.sources.tables import create_small_dataframe
from market_lake.star import Star
from tests.builders import make_coin, day, make_fact, table
from tests.odd_tables import make_date_row
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def model(spark):
    seeds = create_default_seeds(spark)
    coins = [
        make_coin(1, "a", name="A"),
        make_coin(1, "b", name="B"),
        make_coin(2, "c", name="C"),
    ]
    facts = [
        make_fact(1, 1, current_price=0.3, category_key=1),
        make_fact(2, 1, current_price=0.1),
        make_fact(2, 2, current_price=0.2),
    ]
    return Star(
        seeds.categories,
        seeds.platforms,
        table(spark, "dim_crypto", coins),
        table(spark, "dim_date", [make_date_row(day(1)), make_date_row(day(2))]),
        table(spark, FACT_TABLE, facts),
    )


def get_sheet_values(dashboard, sheet_name: str) -> dict:
    return {
        label: value
        for name, label, _, value in collect_rows(dashboard)
        if name == sheet_name
    }


def test_totals_that_differ_only_by_rounding_rank_by_name(model):
    ranking = dashboards.top_current_price(model).select("position", "name")
    assert_same_rows(ranking, [(1, "A"), (2, "B"), (3, "C")])
    assert_same_rows(
        dashboards.top_current_price(model, limit=2).select("name"), [("A",), ("B",)]
    )


def test_sheets_can_be_filtered_by_date_range(model):
    filtered_model = dashboards.filter_by_date_range(model, day(2), day(2))
    assert collect_rows(dashboards.top_market_cap(filtered_model)) == [("C", 100.0, 1)]


def test_categories_use_default_sort_order(model):
    assert_same_rows(
        dashboards.coins_by_category(model), [("Other", 1, 1), ("Layer 1", 2, 2)]
    )


@pytest.mark.parametrize(
    ("selection", "cap", "categories"),
    [
        (["A", "B", "B"], 100.0, {"Layer 1": 2.0}),
        ([], None, {}),
        (None, 300.0, {"Layer 1": 2.0, "Other": 1.0}),
    ],
)
def test_cross_filter_applies_to_all_sheets_except_its_source(
    spark, model, selection, cap, categories
):
    selected_names = selection
    if selection is not None:
        selected_names = create_small_dataframe(
            spark, [(n,) for n in selection], schemas.columns(name=schemas.STRING)
        )
    sheets = dashboards.market_dashboard(model, selected_names).toArrow()
    assert get_sheet_values(sheets, "top_market_cap") == {
        "A": 100.0,
        "B": 100.0,
        "C": 200.0,
    }
    assert get_sheet_values(sheets, "kpi_market_cap") == {None: cap}
    assert get_sheet_values(sheets, "category") == categories


def test_top_ranked_facts_excludes_orphans_before_limit(spark):
    orphans = [make_fact(key, 1, market_cap_rank=key) for key in range(1, 60)]
    facts = table(
        spark,
        FACT_TABLE,
        [*orphans, *(make_fact(99, n, market_cap_rank=99) for n in (1, 2, 3))],
    )
    top_ranked = market.top_ranked_facts(
        facts,
        table(spark, "dim_crypto", [make_coin(5, "a"), make_coin(99, "b")]),
        count=2,
    )
    result = top_ranked.select("position", "coin_id", "date_key")
    assert_same_rows(result, [(1, "a", 20250101), (2, "b", 20250103)])


def test_ema_stays_accurate_over_long_history_with_price_collapse(spark):
    prices = np.exp(np.random.default_rng(1).normal(0, 0.1, 6000).cumsum())
    prices[3000:] *= 1e-30
    rows = [
        make_fact(1, 2 * step, current_price=float(price))
        for step, price in enumerate(prices)
    ]
    result = history.exponential_moving_averages(
        table(spark, FACT_TABLE, rows), spans=(2, 26, 500)
    )
    result = result.toArrow().sort_by("date_key")
    for span in (2, 26, 500):
        expected = pd.Series(prices).ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(result[f"ema_{span}"], expected, rtol=1e-11)


@pytest.mark.parametrize("limit", [0.04, 0.1, 0.3, 1.0])
def test_capped_weights_match_iterative_capping(spark, limit):
    market_caps = 5.0 ** np.arange(40)
    weights = market_caps / market_caps.sum()
    while weights.max() > limit:
        is_capped = weights >= limit
        weights = np.where(
            is_capped,
            limit,
            weights * (1 - limit * is_capped.sum()) / weights[~is_capped].sum(),
        )
    facts = table(
        spark,
        FACT_TABLE,
        [make_fact(key, 1, market_cap=cap) for key, cap in enumerate(market_caps)],
    )
    result = market.capped_weights(facts, limit).toArrow().sort_by("crypto_key")
    np.testing.assert_allclose(result["weight"], weights, rtol=1e-9)
