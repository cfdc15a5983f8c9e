"""Results must not change when Spark recomputes stages after losing their shuffle output."""

import pytest

from market_lake.llm import queries
from tests.support import (
    assert_same_rows,
    data_folder,
    losing_shuffle_output,
    collect_rows,
)

ORDER_DEPENDENT = [
    queries.exact_copies,
    queries.source_mix,
    queries.near_copies,
    queries.bpe_round_trip,
    queries.balanced_shards,
    queries.stored_tokens,
]


@pytest.mark.parametrize("query", ORDER_DEPENDENT, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    folder = data_folder("sf0.001")
    expected = collect_rows(query(spark, folder))
    with losing_shuffle_output(spark, every_seconds=0.6):
        assert_same_rows(query(spark, folder), expected)
