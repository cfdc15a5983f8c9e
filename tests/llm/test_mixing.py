import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from market_lake.llm import mixing, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
)
from tests.support import collect_rows


@pytest.fixture
def corpus(spark):
    """Build 9,000 web rows of 10 bytes, 900 book rows of 100 bytes and 100 null-source rows of 10 bytes."""
    source = F.when(F.col("id") < 9000, "web").when(F.col("id") < 9900, "books")
    text = F.when(source == "books", "b" * 99).otherwise("w" * 9)
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


def reference_quantile(probability: float, mean: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference_implementation(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 0.01, 1.0, 7.5, 2000.0)
    ]
    result_df = spark.createDataFrame(cases).select(
        "*", mixing.poisson_quantile(F.col("_1"), F.col("_2"))
    )
    assert collect_rows(result_df) == [
        (*case, reference_quantile(*case)) for case in cases
    ]


def test_bytes_per_source_match_mixture_weights(corpus):
    rates_df = mixing.repetition_rates(
        corpus, {"web": 1, "books": 2, None: 1, "absent": 5}, epochs=2
    )
    assert dict(collect_rows(rates_df.select("source", "rate"))) == pytest.approx(
        {"web": 90.5 / 90, "books": 181 / 90, None: 90.5}
    )
    source_bytes_df = (
        mixing.mix(corpus, rates_df).groupBy("source").agg(F.sum(F.length("text") + 1))
    )
    assert dict(collect_rows(source_bytes_df)) == pytest.approx(
        {"web": 90_500, "books": 181_000, None: 90_500}, rel=0.07
    )


def test_excludes_unweighted_sources_and_rejects_negative_weights(corpus):
    mixed_df = mixing.mix(corpus, mixing.repetition_rates(corpus, {"books": 1}))
    assert collect_rows(mixed_df.select("source").distinct()) == [("books",)]
    assert mixing.mix(corpus, mixing.repetition_rates(corpus, {})).isEmpty()
    with pytest.raises(ValueError):
        mixing.repetition_rates(corpus, {"web": -1})


def test_shuffle_order_is_global_and_depends_only_on_seed(corpus, monkeypatch):
    rates_df = mixing.repetition_rates(corpus, exponent=1)

    def collect_order(docs_df, seed):
        return collect_rows(
            mixing.mix(docs_df, rates_df, seed, annotate=True).select(
                "shuffle_key", "doc_id", "copy"
            )
        )

    baseline = collect_order(corpus, 1)
    assert baseline == sorted(baseline) and baseline != collect_order(corpus, 2)
    assert 4000 < sum(doc_id for _, doc_id, _ in baseline[:500]) / 500 < 6000
    assert len({doc_id for _, doc_id, _ in baseline}) == pytest.approx(
        10_000 * (1 - 1 / math.e), rel=0.03
    )
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    assert collect_order(corpus.repartition(7), 1) == baseline


def test_edge_case_rows_are_upsampled_unchanged(spark):
    docs_df = make_edge_case_documents(spark)
    mixed_df = mixing.mix(
        docs_df, mixing.repetition_rates(docs_df, exponent=1, epochs=12)
    )
    copy_counts = Counter(
        collect_rows(mixed_df.select("doc_id", "text", "lang", "source"))
    )
    assert (
        set(copy_counts) == set(EDGE_CASE_ROWS)
        and copy_counts[EDGE_CASE_ROWS[0]] % 2 == 0
    )
    assert mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mix(
            make_documents(spark, []),
            mixing.repetition_rates(make_documents(spark, [])),
        ).collect()
        == []
    )
