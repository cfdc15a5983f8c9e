"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length, and those with the same length by a hash of their prefix. Only the
remaining candidates are hashed in full and grouped by SHA-256. The first two steps shuffle three
numbers per document.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space. Null
is treated as empty, and texts of any length are compared in full. The row with the smallest ``doc_id``
in each group is kept, with null ids ordered last. Exactly one of any repeated or tied rows is kept.
Empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.llm.rows import first_row_per_group, pack_row
from market_lake.llm.text import WHITESPACE_CHARS, text_or_empty
from market_lake.operators.joins import salted_join
from market_lake.sources.scratch import store

PREFIX_CHARS = 256
BITMAP_BITS = 2**26


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space. The regex skips single spaces, the common case."""
    return F.regexp_replace(text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, bitmap_bits: int = BITMAP_BITS
) -> DataFrame:
    """Return every row without its text, adding ``keep_id``, ``group_size`` and a ``kept`` flag."""
    row = pack_row(docs, "text", "keep_id", "group_size", "kept")
    unique, candidates = _split_unique_and_candidates(
        docs, row, prefix_chars, bitmap_bits
    )
    candidates = store(
        candidates.withColumn("place", F.monotonically_increasing_id()), "suspects"
    )
    sort_key = F.struct(
        F.isnull("row.doc_id"), F.col("row.doc_id").alias("doc_id"), "place"
    )
    groups = candidates.groupBy("digest").agg(
        F.count("*").alias("count"), F.min(sort_key).alias("first")
    )
    groups = store(groups.withColumn("group_size", F.col("count")), "copy_groups")
    annotated = salted_join(candidates, groups, "digest", "place").select(
        "row.*",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("first.place")).alias("kept"),
    )
    return annotated.union(
        unique.select("row.*", "row.doc_id", F.lit(1).cast("long"), F.lit(True))
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, bitmap_bits: int = BITMAP_BITS
) -> DataFrame:
    """Keep one unchanged row per distinct text. Rows that refinement proves unique are not shuffled."""
    unique, candidates = _split_unique_and_candidates(
        docs, pack_row(docs), prefix_chars, bitmap_bits
    )
    return unique.select("row.*").union(first_row_per_group(candidates, "digest"))


def _split_unique_and_candidates(
    docs: DataFrame, row: Column, prefix_chars: int, bitmap_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Split into provably unique rows and duplicate candidates, which get a full-text ``digest``.

    Joining the candidates back to their texts would shuffle the corpus, so they are flagged in a
    fixed-size bitmap of hashed ids instead. A hash collision only costs an unnecessary digest.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(bitmap_bits)).alias("bit")
    candidates = _find_duplicate_candidates(
        docs.select(bit, normalise_whitespace(text_or_empty()).alias("text")),
        prefix_chars,
    )
    word = F.shiftright("bit", 6)
    mask = F.expr("shiftleft(1L, int(bit % 64))")
    bitmap = store(
        candidates.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("marks")),
        "bitmap",
    )

    rows = docs.select(row, bit, "text").join(
        F.broadcast(bitmap), word == F.col("word"), "left"
    )
    is_candidate = F.coalesce("marks", F.lit(0)).bitwiseAND(mask) != 0
    digest = F.unhex(F.sha2(normalise_whitespace(text_or_empty()), 256)).alias("digest")
    return rows.filter(~is_candidate).select("row"), rows.filter(is_candidate).select(
        "row", digest
    )


def _find_duplicate_candidates(texts: DataFrame, prefix_chars: int) -> DataFrame:
    """Filter to rows that match another row on length, and then also on prefix hash."""
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, F.substring("text", 1, prefix_chars))
    candidates = store(
        texts.select("bit", length.alias("length"), prefix_hash.alias("opening")),
        "outlines",
    )
    for key in ("length", "opening"):
        duplicate_keys = store(
            candidates.groupBy(key).count().filter(F.col("count") > 1), f"shared_{key}s"
        )
        candidates = salted_join(candidates, duplicate_keys, key, "bit")
    return candidates
