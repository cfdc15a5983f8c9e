import itertools
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from market_lake.llm.minhash import MinHasher, as_hex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, get_query_plan, collect_rows


def spark_hash(*fields: bytes) -> int:
    """Compute Spark's multi-column xxhash64, where each field's hash seeds the next."""
    seed = 42
    for field in fields:
        seed = xxhash.xxh64_intdigest(field, seed)
    return seed - 2**64 * (seed >> 63)


def shingles(text: str | None) -> set[bytes]:
    words = (text or "").lower().encode().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {b""}


def reference_minhash(text: str | None, bins: int = 256) -> str:
    bin_minima = {}
    for shingle_hash in sorted(map(spark_hash, shingles(text))):
        bin_minima.setdefault((shingle_hash + 2**63) * bins >> 64, shingle_hash)

    def get_densified_value(bin_index: int) -> int:
        if bin_index in bin_minima or not bin_minima:
            return bin_minima.get(bin_index, 0)
        probes = (
            spark_hash(struct.pack("<i", bin_index), struct.pack("<i", n))
            for n in itertools.count(1)
        )
        source_bin = next(
            probe % bins for probe in probes if probe % bins in bin_minima
        )
        return spark_hash(
            struct.pack("<q", bin_minima[source_bin]), struct.pack("<i", bin_index)
        )

    return "".join(
        f"{get_densified_value(bin_index) & 15:x}" for bin_index in range(bins)
    )


def estimate_similarities(
    spark, hasher: MinHasher, pairs: list[tuple[str, str]]
) -> list[float]:
    pairs_df = make_documents(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    fingerprints_df = pairs_df.select(
        "doc_id", *(hasher.fingerprint(F.col(c)).alias(c) for c in ("text", "lang"))
    )
    similarities_df = fingerprints_df.select(
        "doc_id", hasher.similarity(F.col("text"), F.col("lang"))
    )
    return [similarity for _, similarity in sorted(collect_rows(similarities_df))]


def test_edge_case_fingerprints_match_reference_implementation(spark):
    result_df = MinHasher().with_fingerprints(make_edge_case_documents(spark))
    expected = [
        (doc_id, reference_minhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.select("doc_id", as_hex(F.col("fingerprint"))), expected)
    assert_extra_columns_preserved(result_df, "fingerprint")


@pytest.mark.parametrize("bits", [1, 4, 32])
def test_similarity_estimate_is_unbiased_for_sparse_and_dense_bins(spark, bits):
    pairs = []
    for seed, length in enumerate([12, 40, 200, 2000] * 10, start=1):
        prefix = generate_text(seed, length)
        pairs.append(
            (
                f"{prefix} {generate_text(-seed, length // 2)}",
                f"{prefix} {generate_text(seed + 99, 9)}",
            )
        )
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, MinHasher(bits=bits), pairs), exact_jaccard
        )
    ]
    assert abs(sum(errors) / len(errors)) < 0.025
    assert max(map(abs, errors)) < 0.2


def test_single_word_texts_are_similar_only_if_equal_after_normalization(spark):
    pairs = [("word", f"word{n}") for n in range(50)] + [
        ("", "word"),
        ("Word", " word\n"),
        ("", " "),
    ]
    *different, same, both_blank = estimate_similarities(spark, MinHasher(), pairs)
    assert 0 <= min(different) and max(different) < 0.1
    assert same == both_blank == 1.0


def test_empty_input_returns_no_rows(spark):
    assert MinHasher().with_fingerprints(make_documents(spark, [])).collect() == []


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_query_plan(
        MinHasher().with_fingerprints(make_edge_case_documents(spark))
    )
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 4}]
)
def test_rejects_layouts_that_do_not_pack_evenly_into_longs(settings):
    with pytest.raises(ValueError):
        MinHasher(**settings)
