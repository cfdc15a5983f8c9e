"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced comparison.

A fingerprint bit is set if it is set in more than half of the text's shingle hashes, computed after
ASCII lowercasing. Fingerprints within Hamming distance ``radius`` share an edge, and each connected
component is one duplicate group. Identical fingerprints are merged first. The rest are compared within
buckets chosen so that no edge is missed (Manku, Jain and Das Sarma, 2007), and each task emits a
spanning forest instead of all matching pairs.

Texts are never truncated. Null, empty and blank texts have fingerprint 0, which is matched like any
other. Duplicate rows belong to one group; rows that only share an id do not. Null ids sort last, so a
group's id is null only if all of its ids are null. Empty input yields an empty result.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.llm.bit_slices import find_pairs_within_radius
from market_lake.llm.components import EDGE_SCHEMA, UnionFind, find_component_roots
from market_lake.llm.rows import (
    first_row_per_group,
    document_key,
    lookup_join,
    pack_row,
    shuffle_partitions,
)
from market_lake.llm.tasks import limit_arrow_batch_size, split_lists
from market_lake.llm.text import (
    long_array,
    lower_ascii,
    shingle_hashes,
    text_or_empty,
    split_words,
)
from market_lake.sources.scratch import store

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
CHUNK_ROWS = 16_384

_TARGET_BUCKET_ROWS = 256
_ROWS_PER_GROUP = 200_000
_HASHES_PER_BATCH = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return all rows without text, adding ``fingerprint`` and ``component_id`` (the group's smallest id)."""
    fingerprints_df = _compute_fingerprints(
        docs, pack_row(docs, "text", "fingerprint", "component_id"), shingle_words
    )
    joined_df = lookup_join(
        fingerprints_df, _find_duplicate_groups(fingerprints_df, radius), "fingerprint"
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return joined_df.select("row.*", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per duplicate group, choosing one with the smallest ``doc_id``."""
    doc_key = document_key().alias("document")
    fingerprints_df = _compute_fingerprints(docs, doc_key, shingle_words)
    members_df = lookup_join(
        fingerprints_df, _find_duplicate_groups(fingerprints_df, radius), "fingerprint"
    ).filter("root IS NOT NULL")
    members_df = store(members_df.select("document", "root").distinct(), "members")
    joined_df = lookup_join(
        docs.select(pack_row(docs), doc_key), members_df, "document"
    )
    singletons_df = joined_df.filter("root IS NULL").select("row.*")
    return singletons_df.union(
        first_row_per_group(joined_df.filter("root IS NOT NULL"), "root")
    )


def find_spanning_edges(
    distinct_df: DataFrame, radius: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all pairs within the radius.

    Buckets with more than twice ``chunk_rows`` rows are split into chunks, and each pair of chunks is
    compared in its own tile. A skewed bucket is thus searched exhaustively, but across many tasks.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be between 0 and 31")
    num_fingerprints = distinct_df.count()
    masks = bucket_masks(num_fingerprints, radius)
    bucketed_df = distinct_df.select(
        "fingerprint", F.explode(long_array(masks)).alias("mask")
    ).select(
        "fingerprint",
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
    )
    chunk_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / chunk_rows).alias("chunks")
    )
    skewed_buckets_df = store(chunk_counts_df.filter("chunks > 2"), "crowded_buckets")
    num_tiled_rows = (
        skewed_buckets_df.agg(
            F.sum(F.col("chunks") * F.col("chunks") * chunk_rows)
        ).first()[0]
        or 0
    )

    chunk_id = F.pmod(F.xxhash64("fingerprint"), "chunks")
    other_chunk_ids = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), chunk_id
    )
    tiles = F.transform(
        other_chunk_ids,
        lambda k: F.xxhash64("bucket", F.least(chunk_id, k), F.greatest(chunk_id, k)),
    )
    num_partitions = shuffle_partitions(distinct_df.sparkSession)
    num_groups = max(
        num_partitions,
        (num_fingerprints * len(masks) + num_tiled_rows) // _ROWS_PER_GROUP,
    )

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile_ids = table["tile"].to_numpy()
        fingerprints = table["fingerprint"].to_numpy()
        forest = UnionFind(fingerprints)
        for left, right in find_pairs_within_radius(
            fingerprints, np.searchsorted(tile_ids, tile_ids, side="right"), radius
        ):
            forest.link(left, right)
        return forest.edges()

    return (
        lookup_join(bucketed_df, skewed_buckets_df, "bucket")
        .select(
            "fingerprint", F.explode(F.coalesce(tiles, F.array("bucket"))).alias("tile")
        )
        .withColumn("tiles", F.pmod("tile", F.lit(num_groups)).cast("int"))
        .repartitionById(num_partitions, "tiles")
        .groupBy("tiles")
        .applyInArrow(build_spanning_forest, EDGE_SCHEMA)
    )


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    The 64 bits are split into blocks, of which at most ``radius`` can differ. Larger inputs use more
    blocks, producing more and wider masks that keep the buckets small.
    """
    num_blocks = radius + 1
    while num_fingerprints > _TARGET_BUCKET_ROWS * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    block_masks = [
        2 ** (64 * (k + 1) // num_blocks) - 2 ** (64 * k // num_blocks)
        for k in range(num_blocks)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    majority = np.zeros((len(hash_lists), 64), bool)
    for row, hashes in enumerate(split_lists(hash_lists)):
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority).view(np.int64))


def _compute_fingerprints(
    docs: DataFrame, passthrough_col: Column, shingle_words: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    hashes = shingle_hashes(split_words(lower_ascii(text_or_empty())), shingle_words)
    # Spark cannot plan a Python UDF over nested lambdas. The explode separates them in the query plan.
    hashed_df = docs.select(
        passthrough_col, "doc_id", F.explode(F.array(hashes)).alias("hashes")
    )
    majority_udf = F.arrow_udf(_majority_bits, "long")
    return store(
        hashed_df.withColumn("fingerprint", majority_udf("hashes")).drop("hashes"),
        "fingerprints",
    )


def _find_duplicate_groups(fingerprints_df: DataFrame, radius: int) -> DataFrame:
    """Return each ``fingerprint`` in a multi-row group, with its ``root`` and ``component_id``."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.count("*").alias("rows"), F.min("doc_id").alias("first")
    )
    distinct_df = store(distinct_df, "distinct_fingerprints")
    roots_df = find_component_roots(
        find_spanning_edges(distinct_df, radius)
    ).withColumnRenamed("node", "fingerprint")
    with_roots_df = lookup_join(distinct_df, roots_df, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups_df = with_roots_df.groupBy("root").agg(
        F.sum("rows").alias("size"), F.min("first").alias("component_id")
    )
    duplicates_df = lookup_join(
        with_roots_df, store(groups_df.filter("size > 1"), "groups"), "root"
    ).filter("size > 1")
    return store(
        duplicates_df.select("fingerprint", "root", "component_id"),
        "grouped_fingerprints",
    )
