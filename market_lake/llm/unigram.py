"""A smoothed unigram model, used as the baseline for language model scores."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.llm.frequent import (
    MAX_FREQUENT_KEYS,
    SHORT_WORD_BYTES,
    add_rare_values,
    most_frequent,
)
from market_lake.llm.rows import pack_row
from market_lake.llm.tasks import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    valid_utf8_text,
)
from market_lake.sources.scratch import store

SMOOTHING = 0.1


@dataclass(frozen=True)
class WordCounts:
    """``table`` holds each token (``key``) and its ``count``; the empty string marks end of text."""

    table: DataFrame
    tokens: int
    distinct: int


def fit(docs: DataFrame) -> WordCounts:
    """Count ASCII-lowercased words across all rows, plus one end-of-text token per row."""
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        _count_tokens, "key string, count long"
    )
    table = store(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count")), "word_counts"
    )
    n_tokens, n_distinct = table.agg(F.sum("count"), F.count("*")).first()
    return WordCounts(table, n_tokens or 0, n_distinct)


def score(
    docs: DataFrame, counts: WordCounts, frequent_keys: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Replace each row's text with ``n_tokens``, ``n_known`` and log10 probability ``base_score``.

    Out-of-vocabulary words share one extra vocabulary entry. Null or empty text has only the end token.
    """
    short_words = counts.table.filter(F.octet_length("key") <= SHORT_WORD_BYTES)
    frequent = docs.sparkSession.sparkContext.broadcast(
        most_frequent(short_words, frequent_keys).toArrow()
    )
    log_total = math.log10(counts.tokens + SMOOTHING * (counts.distinct + 1))

    @F.arrow_udf("n_tokens long, n_known long, base_score double, rare array<string>")
    def score_frequent(texts: pa.Array) -> pa.Array:
        tokens, text_idx = _tokenize(texts)
        key_idx = pc.index_in(tokens, frequent.value["key"]).fill_null(-1).to_numpy()
        log_probs = np.append(
            np.log10(frequent.value["count"].to_numpy() + SMOOTHING) - log_total, 0.0
        )
        rare_idx = np.flatnonzero(key_idx < 0)
        rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
        n_tokens, n_rare = (
            np.bincount(idx, minlength=len(texts))
            for idx in (text_idx, text_idx[rare_idx])
        )
        return pc.make_struct(
            n_tokens,
            n_tokens - n_rare,
            np.bincount(text_idx, log_probs[key_idx], len(texts)),
            to_list_array(tokens.take(rare_idx), lengths_to_offsets(n_rare)),
            field_names=["n_tokens", "n_known", "base_score", "rare"],
        )

    def score_rare(rare_tokens: DataFrame) -> DataFrame:
        corpus_count = F.coalesce("seen", F.lit(0))
        return rare_tokens.join(
            counts.table.withColumnRenamed("count", "seen"), "key", "left"
        ).select(
            "key",
            "count",
            (corpus_count > 0).cast("long").alias("n_known"),
            (F.log10(corpus_count + SMOOTHING) - log_total).alias("base_score"),
        )

    score_cols = ("n_tokens", "n_known", "base_score")
    partial = docs.select(
        pack_row(docs, "text", *score_cols),
        score_frequent(valid_utf8_text()).alias("sums"),
    )
    return add_rare_values(partial.select("row", "sums.*"), score_rare).select(
        "row.*", *score_cols
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in a batch and the index of each token's source text."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(pieces.flatten(), "")
    end_tokens = pa.repeat(pa.scalar("", texts.type), len(texts))
    text_idx = [
        pc.list_parent_indices(pieces).filter(is_word).to_numpy(),
        np.arange(len(texts)),
    ]
    return pa.concat_arrays(
        [pieces.flatten().filter(is_word), end_tokens]
    ), np.concatenate(text_idx)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            _tokenize(batch[0])[0].value_counts().flatten(), ["key", "count"]
        )
