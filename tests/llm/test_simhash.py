import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from market_lake import schemas
from market_lake.llm import queries, rows, simhash
from market_lake.llm.bit_slices import find_pairs_within_radius
from market_lake.llm.components import find_component_roots
from market_lake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows, data_folder, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters and chains of fingerprints, most within a few bits of an earlier one."""
    rng, fingerprints = random.Random(5), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-20:]) ^ flip_mask)
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_search_matches_brute_force_within_each_bucket(radius):
    fingerprints = make_clustered_fingerprints(400) + [7, 7]
    bucket_ids = np.searchsorted(
        [1, 3, 64, 130, 131], np.arange(len(fingerprints)), side="right"
    )
    batches = find_pairs_within_radius(
        np.array(fingerprints),
        np.searchsorted(bucket_ids, bucket_ids, side="right"),
        radius,
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if bucket_ids[i] == bucket_ids[j]
        and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@pytest.mark.parametrize("size, masks", [(10**3, 4), (10**9, 10), (10**11, 20)])
def test_any_three_bits_are_excluded_by_at_least_one_mask(size, masks):
    bucket_masks = simhash.bucket_masks(size, 3)
    assert len(bucket_masks) == masks
    assert all(
        any(not m & (1 << a | 1 << b | 1 << c) for m in bucket_masks)
        for a, b, c in combinations(range(64), 3)
    )


def test_chunking_large_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(600)
    fingerprints_df = create_small_dataframe(
        spark,
        [(fingerprint,) for fingerprint in fingerprints],
        schemas.columns(fingerprint=schemas.LONG),
    )
    roots_df = find_component_roots(
        simhash.find_spanning_edges(fingerprints_df, 3, chunk_rows=3)
    )
    edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 3
    ]
    assert dict(collect_rows(roots_df)) == {
        k: v
        for k, v in reference_connected_components(fingerprints, edges).items()
        if k != v
    }


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(1000), 1000)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges_df = create_small_dataframe(
        spark, edges, schemas.columns(node=schemas.LONG, parent=schemas.LONG)
    )
    assert_same_rows(
        find_component_roots(edges_df), [(node, 0) for node in range(1, 1000)]
    )


def test_query_matches_brute_force_pairwise_comparison(spark):
    docs = collect_rows(
        queries.read_documents(spark, data_folder("sf0.1")).select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    doc_ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (a, b)
        for a in fingerprints
        for b in doc_ids[np.bitwise_count(values ^ fingerprints[a]) <= 3].tolist()
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(fingerprints, edges).items()
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    assert_same_rows(queries.near_copies(spark, data_folder("sf0.1")), expected)


def test_edge_case_rows_are_clustered_by_text(spark):
    result_df = simhash.find_near_duplicates(make_edge_case_documents(spark))
    expected_components = [
        3,
        3,
        7,
        3,
        3,
        None,
        10,
        10,
        10,
        10,
        13,
        -(2**63),
        2**63 - 1,
        14,
        15,
    ]
    actual = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in collect_rows(
            result_df.select("doc_id", "fingerprint", "component_id")
        )
    ]
    assert_same_rows(
        actual,
        [
            (row[0], reference_fingerprint(row[1]), component_id)
            for row, component_id in zip(EDGE_CASE_ROWS, expected_components)
        ],
    )
    assert_extra_columns_preserved(result_df, "fingerprint", "component_id")


def test_deduplication_keeps_one_unchanged_row_per_component_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", 0)
    deduplicated_df = simhash.drop_near_duplicates(
        make_edge_case_documents(spark).union(make_edge_case_documents(spark))
    )
    expected = [
        row for n, row in enumerate(EDGE_CASE_ROWS) if n not in (0, 1, 4, 6, 7, 9)
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"), expected
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).collect() == []
