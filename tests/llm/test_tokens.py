"""Test BPE encoding and token files against full-text tokenization by the tokenizers library."""

import hashlib
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from market_lake.llm import bpe, queries, token_files
from market_lake.llm.vocabulary import Vocabulary, read_tokenizer_json
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, data_folder, get_query_plan, collect_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json())


@pytest.fixture
def byte_level_file():
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tokens")


def round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def expected_token_layout(tokenizer: Tokenizer, rows) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    id_lists = [round_trip(tokenizer, row[1])[0] + [2] for row in sorted_rows]
    offsets = accumulate(map(len, id_lists), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, id_lists)
    ]


@pytest.mark.parametrize(
    "frequent_words, at_once", [(10**6, False), (300, True), (0, True)]
)
def test_edge_case_rows_round_trip_regardless_of_broadcast_word_count(
    spark, tokenizer, monkeypatch, frequent_words, at_once
):
    monkeypatch.setattr(bpe, "_WORDS_AT_ONCE", 50)
    result_df = bpe.encode(
        make_edge_case_documents(spark),
        frequent_words=frequent_words,
        decode_again=at_once,
    )
    result_df = result_df if at_once else bpe.decode(result_df)
    expected = [
        (doc_id, *round_trip(tokenizer, text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.select("doc_id", "ids", "decoded"), expected)
    assert_extra_columns_preserved(result_df, "ids", "decoded")


def test_encode_word_fast_path_matches_full_encoding(byte_level_file):
    rng = random.Random(1)
    alphabet = [chr(n) for n in range(33, 400)] + list("etaoinS" * 40)
    words = [
        "".join(
            rng.choices(alphabet, k=rng.randint(1, 9)) + rng.choices(".,'#<|s", k=n % 4)
        )
        for n in range(5000)
    ]
    for vocabulary in (
        Vocabulary(read_tokenizer_json(path)) for path in (None, byte_level_file)
    ):
        assert list(map(vocabulary.encode_word, words)) == list(
            map(vocabulary.encode, words)
        )


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    words_df = bpe.build_word_table(
        make_documents(spark, [(1, "to be,\tor to"), (2, " to")])
    )
    counts = {"to": 3, "be,": 1, "or": 1}
    assert_same_rows(
        words_df,
        [
            (word, count, round_trip(tokenizer, word)[0])
            for word, count in counts.items()
        ],
    )


def test_decode_skips_unknown_ids_and_treats_null_as_empty(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(1, [320, 99_999, None, 2]), (2, None), (3, [-1])], "n int, ids array<int>"
    )
    assert_same_rows(
        bpe.decode(encoded_df).select("n", "decoded"),
        [(1, tokenizer.decode([320, 2])), (2, ""), (3, "")],
    )


def test_whitespace_preserving_tokenizer_supports_token_files_but_not_word_table_encoding(
    spark, folder, byte_level_file
):
    docs_df = make_documents(spark, [(1, " Two  spaces,\n币")])
    token_files.write(docs_df, folder, 50256, byte_level_file)
    decoded_df = bpe.decode(token_files.read(spark, folder), byte_level_file)
    assert decoded_df.first().decoded == " Two  spaces,\n币<|endoftext|>"
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(docs_df, byte_level_file)


def test_query_checksums_match_tokenizers_library(spark, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    input_folder = data_folder("sf0.001")
    docs = collect_rows(
        queries.read_documents(spark, input_folder).select("doc_id", "text")
    )
    round_trips = [(doc_id, *round_trip(tokenizer, text)) for doc_id, text in docs]
    assert_same_rows(
        queries.bpe_round_trip(spark, input_folder),
        [
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
            for doc_id, ids, text in round_trips
        ],
    )
    assert_same_rows(
        queries.stored_tokens(spark, input_folder),
        [
            (*metadata, zlib.crc32(np.array(ids, "<u4")))
            for *metadata, ids in expected_token_layout(tokenizer, docs)
        ],
    )


def test_edge_case_rows_are_written_in_doc_id_order_with_small_word_cache(
    spark, tokenizer, folder, monkeypatch
):
    monkeypatch.setattr(token_files, "_CACHED_WORDS", 10)
    token_files.write(
        make_edge_case_documents(spark),
        folder,
        2,
        layout=token_files.ParquetLayout(parts=7),
    )
    assert_same_rows(
        token_files.read(spark, folder),
        expected_token_layout(tokenizer, EDGE_CASE_ROWS),
    )
    with pytest.raises(AnalysisException):
        token_files.write(make_edge_case_documents(spark), folder, 2)


def test_files_use_configured_layout_and_support_range_reads_and_pushdown(
    spark, tokenizer, folder
):
    rows = [(n, generate_text(n, 100)) for n in range(400)]
    layout = token_files.ParquetLayout(
        parts=3, row_group_bytes=8000, page_bytes=8000, page_rows=16
    )
    token_files.write(make_documents(spark, rows), folder, 2, layout=layout)

    footers = [
        pq.read_metadata(path) for path in Path(folder, "documents").glob("*.parquet")
    ]
    assert len(footers) == 3 and all(footer.num_row_groups > 1 for footer in footers)
    doc_id_chunk, *_, ids_chunk = (footers[0].row_group(0).column(n) for n in range(5))
    assert (
        "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
        and "RLE_DICTIONARY" in ids_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    expected_tokens = [
        token for *_, ids in expected_token_layout(tokenizer, rows) for token in ids
    ]
    for start, stop in [
        (0, 1),
        (250, 260),
        (1000, 60_000),
        (len(expected_tokens) - 3, 10**12),
        (5, 5),
        (10**9, 10**10),
    ]:
        span = sorted(
            collect_rows(
                token_files.read_span(spark, folder, start, stop).select("start", "ids")
            )
        )
        assert [token for _, ids in span for token in ids] == expected_tokens[
            start:stop
        ]
    metadata_plan = get_query_plan(
        token_files.read(spark, folder).filter("doc_id = 7").drop("ids"), "formatted"
    )
    assert "EqualTo(doc_id,7)" in metadata_plan and "ids:array" not in metadata_plan
    assert "LessThan(first,260)" in get_query_plan(
        token_files.read_span(spark, folder, 250, 260), "formatted"
    )


def test_empty_input_returns_no_rows(spark, folder):
    assert bpe.decode(bpe.encode(make_documents(spark, []))).collect() == []
    token_files.write(make_documents(spark, []), folder, 2)
    assert token_files.read(spark, folder).collect() == []
    assert token_files.read_span(spark, folder, 0, 10).collect() == []
