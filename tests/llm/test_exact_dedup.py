import pytest
from pyspark.sql import functions as F

from market_lake.llm import exact_dedup, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    get_query_plan,
    collect_rows,
)


def test_query_matches_its_sql(spark):
    folder = data_folder("sf0.01")
    result = queries.exact_copies(spark, folder)
    assert "Python" not in get_query_plan(result)
    assert_matches_sql(result, folder, queries.EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("bitmap_bits", [2, exact_dedup.BITMAP_BITS])
def test_edge_case_grouping_is_independent_of_bitmap_size(spark, bitmap_bits):
    result = exact_dedup.find_exact_duplicates(
        make_edge_case_documents(spark), bitmap_bits=bitmap_bits
    )
    unique_rows = [
        (doc_id, doc_id, 1, True)
        for doc_id in (7, None, 12, 13, -(2**63), 2**63 - 1, 14, 15)
    ]
    duplicate_rows = [
        (3, 3, 4, True),
        (7, 3, 4, False),
        (7, 3, 4, False),
        (None, 3, 4, False),
    ]
    empty_text_rows = [(10, 10, 3, True), (11, 10, 3, False), (None, 10, 3, False)]
    assert_same_rows(
        result.select("doc_id", "keep_id", "group_size", "kept"),
        unique_rows + duplicate_rows + empty_text_rows,
    )
    assert_extra_columns_preserved(result, "keep_id", "kept")


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark):
    deduplicated_df = exact_dedup.drop_exact_duplicates(make_edge_case_documents(spark))
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (0, 1, 4, 6, 7)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"), expected
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_keeps_exactly_one_row_when_doc_ids_tie(spark):
    docs = make_documents(
        spark, [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "b"), (None, "b")]
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("kind"), "lang"))
    assert_same_rows(
        exact_dedup.drop_exact_duplicates(docs).select("doc_id"), [(1,), (None,)]
    )
    assert_same_rows(
        exact_dedup.find_exact_duplicates(docs).filter("kept").select("doc_id"),
        [(1,), (None,)],
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    body = generate_text(1, 500)
    texts = [body + "a", body + "b", "c" + body, body + "longer", " " + body + "a"]
    docs = make_documents(spark, enumerate(texts))
    unique_df, candidates_df = exact_dedup._split_unique_and_candidates(
        docs, F.col("doc_id").alias("row"), 256, 2**26
    )
    assert (
        sorted(collect_rows(candidates_df.select("row"))) == [(0,), (1,)]
        and unique_df.count() == 3
    )
    assert exact_dedup.drop_exact_duplicates(docs).count() == 5


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(make_documents(spark, [])).collect() == []
    assert exact_dedup.drop_exact_duplicates(make_documents(spark, [])).collect() == []
