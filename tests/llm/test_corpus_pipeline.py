"""Tests for the corpus pipeline. The toxic texts are synthetic test data."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from market_lake.llm.vocabulary import read_tokenizer_json
from market_lake.sources.scratch import store
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def write_labels(spark, folder, labels) -> None:
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (100 + n, generate_text(100 + n, 60), "aa", "web" if n % 10 else "rare")
        for n in range(200)
    ]
    toxic = [
        (400 + n, generate_text(400 + n, 60) + " idiot scum loser", "aa", "web")
        for n in range(30)
    ]
    near_duplicate = (500, generate_text(4, 30_000) + " more", "aa", "books")
    write_labels(
        spark, tmp_path, [(row[0], int(row in toxic)) for row in (clean + toxic)[::2]]
    )
    input_docs = make_documents(
        spark, [*EDGE_CASE_ROWS, *clean, *toxic, near_duplicate]
    )
    docs = input_docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == input_docs.columns + CONFLICTING_COLUMNS
        assert_extra_columns_preserved(docs)
        stage_outputs.append(collect_rows(docs.select(input_docs.columns)))
    non_toxic, exact_deduped, near_deduped, resampled = stage_outputs

    assert_same_rows(non_toxic, [*EDGE_CASE_ROWS, *clean, near_duplicate])
    deduped_edge_cases = [
        row for n, row in enumerate(EDGE_CASE_ROWS) if n not in (0, 1, 4, 6, 7)
    ]
    assert_same_rows(exact_deduped, [*deduped_edge_cases, *clean, near_duplicate])
    assert_same_rows(
        near_deduped, [row for row in exact_deduped if row[0] not in (12, 500)]
    )
    assert (
        set(resampled) < set(near_deduped)
        and sum(row[3] == "rare" for row in resampled) > 2 * 20
    )

    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    assert collect_rows(tokens.select("doc_id", "ids")) == [
        (row[0], tokenizer.encode(row[1] or "").ids) for row in resampled
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)] * 2], ids=["empty", "all null"])
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, rows)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"} <= set(
        result.columns
    )
    assert set(collect_rows(result.select("doc_id", "n_tokens"))) <= {
        (None, 0) for _ in rows
    }
