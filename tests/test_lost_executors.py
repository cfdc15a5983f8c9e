"""Verify that results are unchanged when Spark recomputes stages after losing shuffle output."""

import pytest

from market_lake.queries import dashboards, feed, gold, market, silver
from tests.support import assert_matches_sql, losing_shuffle_output


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            silver.job_silver_transform, silver.VALIDATED_SILVER_SQL, id="positions"
        ),
        pytest.param(gold.gold_dim_crypto, gold.COIN_DIMENSION_SQL, id="keys"),
        pytest.param(
            dashboards.top_current_price, dashboards.PRICE_RANKING_SQL, id="ranks"
        ),
        pytest.param(
            market.market_cap_rerank, market.CAP_RANKS_SQL, id="running totals"
        ),
        pytest.param(
            feed.quote_change_24h_check, feed.REPORTED_CHANGE_SQL, id="as-of lookup"
        ),
    ],
)
def test_order_dependent_results_are_stable_after_shuffle_loss(
    spark, odd_folder, query, sql
):
    with losing_shuffle_output(spark, every_seconds=0.3):
        assert_matches_sql(query(spark, odd_folder), odd_folder, sql)
