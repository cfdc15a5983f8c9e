"""Language-model scoring with prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

The model is pretrained: an unpruned table with the count of every byte after every context in the
training texts. It grows with the corpus, so it is never loaded into a single process. Contexts that end
in the same two bytes form a subtree of the trie, and a task needs only its subtrees and the two levels
above them, which have at most 65,536 counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.llm.context_trie import (
    END,
    START,
    NgramCounts,
    build_trie,
    counts_at_order,
    log_probabilities,
)
from market_lake.llm.frequent import MAX_FREQUENT_KEYS, add_rare_values, most_frequent
from market_lake.llm.rows import pack_row, shuffle_partitions
from market_lake.llm.tasks import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    valid_utf8_text,
)
from market_lake.sources.scratch import store

ORDER = 4
_WINDOW_BYTES = 2**21
_GRAMS_PER_GROUP = 500_000


@dataclass(frozen=True)
class PpmModel:
    """A fitted model: ``table`` holds ``size`` n-grams (``key``, ``count``), ``top`` the order-1 counts."""

    order: int
    table: DataFrame
    size: int
    top: NgramCounts


def fit(docs: DataFrame, order: int = ORDER) -> PpmModel:
    """Count every byte and the end marker of each full text, given ``order`` bytes of context.

    Null is treated as empty, and duplicate rows are counted each time. Empty input gives a uniform
    model over all symbols. A subtree has at most 256 ** (order - 1) n-grams.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be between 1 and 6")
    limit_arrow_batch_size(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngrams in _iter_ngram_batches(batch[0], order):
                yield pa.record_batch(
                    list(np.unique(ngrams, return_counts=True)), ["key", "count"]
                )

    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_ngrams, "key long, count long"
    )
    table = store(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "contexts"
    )
    bigram_stats = (
        table.groupBy(F.col("key").bitwiseAND(0xFFFF))
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )
    bigrams, counts, sizes = (column.to_numpy() for column in bigram_stats.columns)
    return PpmModel(order, table, int(sizes.sum()), (bigrams, counts))


def score(
    docs: DataFrame, model: PpmModel, max_frequent_keys: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Return every row without its text, adding ``score`` and ``bits_per_byte``.

    ``score`` is the log10 probability of the full text and its end marker. ``bits_per_byte`` is the
    equivalent code length, counting the end marker as one byte. A null or empty text is scored as just
    the end marker. Rows are scored independently, so null or duplicate ids have no effect. Empty input
    gives an empty result.
    """
    frequent_scores = _score_ngrams(
        most_frequent(model.table, max_frequent_keys), model
    ).drop("count")
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(
        frequent_scores.toArrow()
    )
    order = model.order

    @F.arrow_udf("symbols long, score double, rare array<long>")
    def sum_frequent(texts: pa.Array) -> pa.Array:
        log_probs = np.append(broadcast_scores.value["score"].to_numpy(), 0.0)
        num_symbols = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
        offsets = lengths_to_offsets(num_symbols)
        sums = np.zeros(len(texts))
        rare_ngrams = []
        rare_offsets = np.zeros_like(offsets)
        for ngrams in _iter_ngram_batches(texts, order):
            lookup_idx = (
                pc.index_in(ngrams, broadcast_scores.value["key"])
                .fill_null(-1)
                .to_numpy()
            )
            batch_offsets = np.clip(offsets, 0, len(ngrams))
            text_idx = np.flatnonzero(np.diff(batch_offsets))
            sums[text_idx] += np.add.reduceat(
                log_probs[lookup_idx], batch_offsets[text_idx]
            )
            miss_idx = np.flatnonzero(lookup_idx < 0)
            rare_ngrams.append(ngrams[miss_idx])
            rare_offsets += np.searchsorted(miss_idx, batch_offsets)
            offsets = offsets - len(ngrams)
        rare_lists = to_list_array(np.concatenate(rare_ngrams), rare_offsets)
        return pc.make_struct(
            num_symbols, sums, rare_lists, field_names=["symbols", "score", "rare"]
        )

    row = pack_row(docs, "text", "score", "bits_per_byte")
    partial_sums = docs.select(
        row, sum_frequent(valid_utf8_text()).alias("sums")
    ).select("row", "sums.*")
    scored = add_rare_values(
        partial_sums, lambda rare_ngrams: _score_ngrams(rare_ngrams, model)
    )
    bits_per_byte = -F.col("score") * math.log2(10) / F.col("symbols")
    return scored.select("row.*", "score", bits_per_byte.alias("bits_per_byte"))


def _score_ngrams(query_ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Add a log10 ``score`` to distinct n-grams (``key``, ``count``), grouping them by trie subtree."""
    order, top_counts = model.order, model.top

    def score_group(subtrees: pa.Table) -> pa.Table:
        query_rows, model_rows = (
            subtrees.filter(pc.field("asked") == flag) for flag in (True, False)
        )
        subtree_counts = model_rows["key"].to_numpy(), model_rows["count"].to_numpy()
        levels = build_trie(
            [
                counts_at_order(*(top_counts if k < 2 else subtree_counts), k)
                for k in range(order + 1)
            ]
        )
        scores = log_probabilities(levels, query_rows["key"].to_numpy())
        return pa.table(
            {"key": query_rows["key"], "count": query_rows["count"], "score": scores}
        )

    num_groups = max(
        shuffle_partitions(query_ngrams.sparkSession), model.size // _GRAMS_PER_GROUP
    )
    group_id = F.pmod(F.xxhash64(F.col("key").bitwiseAND(0xFFFF00)), F.lit(num_groups))
    ngrams = model.table.withColumn("asked", F.lit(False)).unionByName(
        query_ngrams.withColumn("asked", F.lit(True))
    )
    grouped = ngrams.withColumn("subtrees", group_id).groupBy("subtrees")
    return grouped.applyInArrow(score_group, "key long, count long, score double")


def _iter_ngram_batches(texts: pa.Array, order: int) -> Iterator[np.ndarray]:
    """Yield the n-gram of every symbol in the texts, in order, in batches of bounded size."""
    prefix = bytes([START]) * order
    suffix = bytes([END])
    padded = b"".join(
        prefix + text + suffix for text in texts.cast(pa.large_binary()).to_pylist()
    )
    stream = np.frombuffer(padded, np.uint8)
    for start in range(order, len(stream), _WINDOW_BYTES):
        stop = min(start + _WINDOW_BYTES, len(stream))
        ngrams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= stream[start - lag : stop - lag]
        yield ngrams[stream[start:stop] != START]
