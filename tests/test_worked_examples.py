"""Test report queries against hand-calculated results on small tables."""

import math

import pytest

from market_lake.queries import audits, coins, feed, market
from market_lake.schemas import FACT_TABLE
from tests import odd_tables
from tests.builders import make_coin, day, make_fact, make_quote
from tests.support import assert_same_rows


def make_price_fact(
    key: int, day_num: int, price: float, cap: float, rank: int, change: float = 0.0
) -> dict:
    measures = {
        "current_price": price,
        "high_24h": price + 1,
        "low_24h": price - 1,
        "market_cap": cap,
    }
    return make_fact(
        key, day_num, **measures, market_cap_rank=rank, price_change_pct_24h=change
    )


def with_run_date(day_num: int, *rows: dict) -> list[dict]:
    return [{**row, "run_date": day(day_num)} for row in rows]


# Day 1 is a Wednesday. The warehouse has days 1, 2, 3 and 9; coin 2 has no fact for day 2.
TABLES = {
    "dim_date": [odd_tables.make_date_row(day(day_num)) for day_num in (1, 2, 3, 9)],
    "dim_crypto": [make_coin(1, "a"), make_coin(2, "b")],
    FACT_TABLE: [
        make_price_fact(1, 1, 10.0, 100.0, 1, change=1.0),
        make_price_fact(1, 2, 20.0, 200.0, 1, change=3.0),
        make_price_fact(1, 3, 5.0, 50.0, 51, change=5.0),
        make_price_fact(1, 9, 30.0, 300.0, 50, change=3.0),
        make_price_fact(2, 1, 4.0, 40.0, 2),
        make_price_fact(2, 3, 4.0, 150.0, 60),
        make_price_fact(2, 9, 0.0, 0.0, 70),
    ],
    "gold_coins": [
        *with_run_date(2, make_coin(1, "a"), make_coin(2, "new"), make_coin(3, "b")),
        *with_run_date(3, make_coin(1, "a"), make_coin(4, "new")),
        *with_run_date(5, make_coin(1, "b")),
    ],
    "gold_facts": [
        *with_run_date(
            2,
            make_price_fact(1, 2, 20.0, 200.0, 1, change=3.0),
            make_fact(2, 2),
            make_fact(3, 2),
        ),
        *with_run_date(
            3,
            make_price_fact(1, 3, 5.0, 55.0, 51, change=5.0),
            make_fact(4, 4, total_volume=math.inf),
        ),
        *with_run_date(5, make_fact(1, 4, high_24h=None, low_24h=math.nan)),
    ],
    "market_quotes": [
        make_quote(1, "a", 1, hours=9, current_price=1.0),
        make_quote(2, "a", 1, hours=11, current_price=2.0),
        make_quote(3, "a", 2, hours=10.5, current_price=4.0, price_change_24h=2.5),
        make_quote(4, "a", 2, hours=11, current_price=7.0, price_change_24h=math.nan),
        make_quote(5, "b", 2, hours=12),
    ],
}

EXPECTED = {
    coins.coin_max_drawdown: [
        (1, 0.75, 20250102, 20250103, 20250109),
        (2, 0.0, None, None, None),
    ],
    coins.latest_market_board: [
        ("a", "Coin a", day(9), True, 30.0, 300.0, 50, 30 / 20 - 1, None),
        ("b", "Coin b", day(3), False, 4.0, 150.0, 60, None, None),
    ],
    coins.coin_history_gaps: [
        (1, day(4), day(8), 5, 0),
        (2, day(2), day(2), 1, 1),
        (2, day(4), day(8), 5, 0),
    ],
    coins.weekly_price_bars: [
        (1, day(-1), 10.0, 21.0, 4.0, 5.0, 30.0, 3),
        (1, day(6), 30.0, 31.0, 29.0, 30.0, 10.0, 1),
        (2, day(-1), 4.0, 5.0, 3.0, 4.0, 20.0, 2),
    ],
    coins.rolling_price_stats: [
        (1, day(1), 10.0, 10.0, 1, None),
        (1, day(2), 15.0, 15.0, 2, math.sqrt(2)),
        (1, day(3), 35 / 3, 35 / 3, 3, 2.0),
        (1, day(9), 17.5, 16.25, 4, math.sqrt(8 / 3)),
        (2, day(1), 4.0, 4.0, 1, None),
        (2, day(3), 4.0, 4.0, 2, 0.0),
    ],
    market.market_cap_index: [
        (20250101, 0, 0.0, 1.0),
        (20250102, 1, 1.0, 2.0),
        (20250103, 1, -0.75, 0.5),
        (20250109, 1, 5.0, 3.0),
    ],
    market.top_fifty_entries_exits: [
        (20250102, 2, 20250101, "exit", 2, None),
        (20250103, 1, 20250102, "exit", 1, 51),
        (20250109, 1, 20250103, "entry", 51, 50),
    ],
    feed.quote_change_24h_check: [
        (3, "a", 1, 25.5, 3.0, 2.5),
        (4, "a", 2, 24.0, 5.0, None),
    ],
    audits.key_drift_audit: [
        (day(2), 1, "a", 1, 0, None, "same"),
        (day(2), 2, "new", None, 1, "b", "new_taken"),
        (day(2), 3, "b", 2, 0, None, "moved"),
        (day(3), 1, "a", 1, 0, None, "same"),
        (day(3), 4, "new", None, 0, None, "new_free"),
        (day(5), 1, "b", 2, 1, "a", "moved"),
    ],
    audits.late_fact_loss_audit: [
        (day(2), 20250102, 3, 0, "in_warehouse", None, 1),
        (day(3), 20250103, 1, 0, "in_warehouse", None, 2),
        (day(3), 20250104, 1, -1, "loads", day(3), 1),
        (day(5), 20250104, 1, 1, "earlier_run", day(3), 1),
    ],
    audits.load_reconciliation: [
        (day(2), 1, 20250102, "a", 1, "same", None),
        (day(2), 2, 20250102, "new", None, "unknown_coin", None),
        (day(2), 3, 20250102, "b", 2, "not_loaded", None),
        (day(3), 1, 20250103, "a", 1, "differs", "market_cap"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_index_weights_coins_by_previous_market_cap(spark, tmp_path):
    day1_facts = [
        make_price_fact(1, 1, 10.0, 300.0, 1),
        make_price_fact(2, 1, 10.0, 100.0, 2),
    ]
    day2_facts = [
        make_price_fact(1, 2, 12.0, 1.0, 2),
        make_price_fact(2, 2, 8.0, 999.0, 1),
    ]
    index_df = market.market_cap_index(
        spark, odd_tables.write(tmp_path, {FACT_TABLE: day1_facts + day2_facts})
    )
    assert_same_rows(
        index_df, [(20250101, 0, 0.0, 1.0), (20250102, 2, 0.75 * 0.2 - 0.25 * 0.2, 1.1)]
    )


def test_filled_value_audit_counts_nulls_nans_and_infinities(spark, folder):
    audit_df = audits.filled_value_audit(spark, folder)
    assert audit_df.count() == 3 * 7
    assert_same_rows(
        audit_df.filter("nulls + nans + infinities > 0"),
        [
            (day(3), "total_volume", 2, 0, 0, 1),
            (day(5), "high_24h", 1, 1, 0, 0),
            (day(5), "low_24h", 1, 0, 1, 0),
        ],
    )
