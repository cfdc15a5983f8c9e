"""Mine terms associated with toxic labels and build lexicon voters from them."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.llm.tasks import iter_batch_slices
from market_lake.llm.text import bind, shingle_hashes, split_words
from market_lake.llm.toxicity.voters import (
    DENSITY_THRESHOLD,
    DistinctWords,
    Lexicon,
    pack_pairs,
    unpack_pairs,
)
from market_lake.sources.scratch import store

_TERM_LENGTHS = range(3, 15)
# A term counts once per distinct matching word in a text, up to this cap, scaled down at low density.
_MAX_OCCURRENCES_PER_TEXT = 3
_MIN_TOXIC_TEXTS = 2
_NEAR_DUPLICATE_HASHES = 4
_MAX_MINED_LEXICONS = 24
_MIN_PRECISION = 0.5


class DiscriminativeTerm(NamedTuple):
    term: str
    precision: float
    beyond_chance: bool


def with_near_duplicate_weights(sample_df: DataFrame) -> DataFrame:
    """Add a ``weight`` so that each group of near-duplicates in a bounded sample counts about once.

    Otherwise every rare word in one heavily duplicated toxic text would look toxic.
    """

    def compute_signature(hashes: Column) -> Column:
        def compute_minhash(seed: Column) -> Column:
            return F.array_min(
                F.transform(hashes, lambda shingle_hash: F.xxhash64(shingle_hash, seed))
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(_NEAR_DUPLICATE_HASHES)), compute_minhash
        )

    signature = bind(shingle_hashes(split_words(F.lower("text")), 5), compute_signature)
    bucketed_df = store(
        sample_df.select("draw", F.explode(signature).alias("family")), "families"
    )
    with_counts_df = bucketed_df.join(
        F.broadcast(bucketed_df.groupBy("family").count()), "family"
    )
    weights_df = with_counts_df.groupBy("draw").agg(
        (1 / F.max("count")).alias("weight")
    )
    return sample_df.join(F.broadcast(weights_df), "draw")


def mine_discriminative_terms(
    sample_df: DataFrame, limit: int
) -> list[DiscriminativeTerm]:
    """Return the terms most strongly associated with texts that have a high ``label`` (0 to 1).

    Terms are ranked by likelihood ratio against the base rate, the fraction of all occurrences in toxic
    texts. A term is significant (``beyond_chance``) if that ratio exceeds the number of terms tested.
    """
    weighted_df = with_near_duplicate_weights(sample_df).select(
        "text", "label", "weight"
    )
    partial_counts_df = weighted_df.mapInArrow(
        _count_term_occurrences, "term string, uses double, toxic double, texts double"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("uses", "toxic", "texts"))
    terms_df = store(partial_counts_df.groupBy("term").agg(*sum_exprs), "terms")
    num_tested = F.count_if(F.col("uses") >= _MIN_TOXIC_TEXTS)
    total_occurrences, toxic_occurrences, num_tested = terms_df.agg(
        F.sum("uses"), F.sum("toxic"), num_tested
    ).first()
    if not num_tested or not 0 < toxic_occurrences < total_occurrences:
        return []

    def weighted_log_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / F.col("uses") / expected_rate)
        ).otherwise(0.0)

    base_rate = toxic_occurrences / total_occurrences
    log_likelihood_ratio = weighted_log_ratio(
        F.col("toxic"), base_rate
    ) + weighted_log_ratio(F.col("uses") - F.col("toxic"), 1 - base_rate)
    precision = F.col("toxic") / F.col("uses")
    candidates_df = terms_df.filter(
        (F.col("texts") >= _MIN_TOXIC_TEXTS) & (precision > math.sqrt(base_rate))
    )
    top_terms_df = candidates_df.orderBy(
        F.round(log_likelihood_ratio, 6).desc(), F.length("term").desc(), "term"
    ).limit(limit)
    rows = top_terms_df.select(
        "term", precision, log_likelihood_ratio > math.log(num_tested)
    ).collect()
    return [DiscriminativeTerm(*row) for row in rows]


def drop_overlapping_terms(
    terms: Iterable[str], existing_terms: Iterable[str] = ()
) -> list[str]:
    """Drop terms that are a prefix or an extension of an existing or previously selected term."""
    existing_terms, selected_terms = list(existing_terms), []
    for term in terms:
        if not any(
            term.startswith(other) or other.startswith(term)
            for other in existing_terms + selected_terms
        ):
            selected_terms.append(term)
    return selected_terms


def build_mined_lexicons(
    terms: list[DiscriminativeTerm], existing_lexicons: Iterable[Lexicon]
) -> tuple[Lexicon, ...]:
    """Distribute new, significant, high-precision terms round-robin over a bounded number of new lexicons."""
    candidates = (
        t.term for t in terms if t.beyond_chance and t.precision >= _MIN_PRECISION
    )
    stems = drop_overlapping_terms(
        candidates, (term for lexicon in existing_lexicons for term in lexicon.terms)
    )
    lexicon_ids = range(min(len(stems), _MAX_MINED_LEXICONS))
    return tuple(
        Lexicon(f"mined_{k}", tuple(stems[k::_MAX_MINED_LEXICONS])) for k in lexicon_ids
    )


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in iter_batch_slices(full_batch["text"])
    ):
        words = DistinctWords.of(batch["text"])
        words_per_text = np.bincount(words.text, words.count)
        weight = batch["weight"].to_numpy()
        toxic_weight = weight * batch["label"].to_numpy()
        for prefixes in words.beginnings(_TERM_LENGTHS):
            terms = prefixes.dictionary_encode()
            word_to_term = terms.indices.fill_null(-1).to_numpy()[words.word]
            valid_idx = np.flatnonzero(word_to_term >= 0)
            pairs, pair_idx = np.unique(
                pack_pairs(words.text[valid_idx], word_to_term[valid_idx]),
                return_inverse=True,
            )
            text_idx, term_idx = unpack_pairs(pairs)
            density = (
                np.bincount(pair_idx, words.count[valid_idx]) / words_per_text[text_idx]
            )
            occurrences = np.minimum(
                np.bincount(pair_idx), _MAX_OCCURRENCES_PER_TEXT
            ) * np.minimum(density / DENSITY_THRESHOLD, 1)
            weighted_counts = (
                occurrences * weight[text_idx],
                occurrences * toxic_weight[text_idx],
                toxic_weight[text_idx],
            )
            sums = [
                np.bincount(term_idx, counts, len(terms.dictionary)).astype(float)
                for counts in weighted_counts
            ]
            yield pa.record_batch(
                [terms.dictionary, *sums], ["term", "uses", "toxic", "texts"]
            )
