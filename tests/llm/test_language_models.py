import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from market_lake.llm import context_trie, ppm, queries, unigram
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, data_folder, collect_rows

TRAINING_TEXTS = [
    generate_text(1, 40),
    generate_text(1, 40),
    generate_text(8, 300),
    "Ünïcode One one",
    "",
    None,
]


def symbols_in_context(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + (text or "").encode() + b"\xfe"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm_score(
    training_texts: list[str | None], text: str | None, order: int
) -> float:
    """Return the text's log10 probability under standard PPM method C, using an explicit exclusion set."""
    context_counts = defaultdict(Counter)
    for context, symbol in (
        pair for doc in training_texts for pair in symbols_in_context(doc, order)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][symbol] += 1

    def symbol_probability(context: bytes, symbol: int) -> float:
        prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            candidates = {
                s: n
                for s, n in context_counts[context[backoff:]].items()
                if s not in excluded
            }
            if candidates:
                prob *= candidates.get(symbol, len(candidates)) / (
                    sum(candidates.values()) + len(candidates)
                )
            if symbol in candidates:
                return prob
            excluded |= set(candidates)
        return prob / (255 - len(excluded))

    pair_counts = Counter(symbols_in_context(text, order))
    return sum(
        count * math.log10(symbol_probability(*pair))
        for pair, count in pair_counts.items()
    )


def reference_unigram_score(
    counts: Counter, text: str | None
) -> tuple[int, int, float]:
    freqs = [counts[token] for token in [*split_words(text), None]]
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return (
        len(freqs),
        sum(n > 0 for n in freqs),
        sum(math.log10((n + 0.1) / smoothed_total) for n in freqs),
    )


def token_counts(texts) -> Counter:
    return Counter(token for text in texts for token in [*split_words(text), None])


@pytest.mark.parametrize(
    "order, frequent_keys", [(4, 10**6), (4, 150), (6, 0), (1, 20)]
)
def test_ppm_matches_reference_on_edge_cases_for_any_broadcast_size(
    spark, monkeypatch, order, frequent_keys
):
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", 997)
    model = ppm.fit(make_documents(spark, enumerate(TRAINING_TEXTS)), order)
    scored = ppm.score(make_edge_case_documents(spark), model, frequent_keys)
    expected = [
        (doc_id, reference_ppm_score(TRAINING_TEXTS, text, order))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(scored.select("doc_id", "score"), expected)
    assert_extra_columns_preserved(scored, "score")


@pytest.mark.parametrize("context", [b"abr", b"xbr", b"xxa", b"xxx", b"\xff\xff\xff"])
def test_symbol_probabilities_sum_to_one_for_any_context(context):
    ngrams = [
        int.from_bytes(c + bytes([s]))
        for c, s in symbols_in_context("abracadabra bread", 3)
    ]
    counts = [
        context_trie.counts_at_order(np.array(ngrams), np.ones(len(ngrams)), order)
        for order in range(4)
    ]
    candidate_ngrams = int.from_bytes(context) << 8 | np.arange(
        context_trie.ALPHABET_SIZE
    )
    assert (
        10
        ** context_trie.log_probabilities(
            context_trie.build_trie(counts), candidate_ngrams
        )
    ).sum() == (pytest.approx(1))


@pytest.mark.parametrize("frequent_keys", [10**6, 20])
def test_unigram_matches_reference_on_edge_cases_for_any_broadcast_size(
    spark, frequent_keys
):
    counts = unigram.fit(make_documents(spark, enumerate(TRAINING_TEXTS)))
    scored = unigram.score(make_edge_case_documents(spark), counts, frequent_keys)
    expected = [
        (row[0], *reference_unigram_score(token_counts(TRAINING_TEXTS), row[1]))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    assert_extra_columns_preserved(scored)


def test_untrained_models_assign_uniform_probabilities(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, [(1, "ab")])
    assert_same_rows(
        ppm.score(docs, ppm.fit(empty_docs)).select("score"), [(-3 * math.log10(255),)]
    )
    assert_same_rows(
        unigram.score(docs, unigram.fit(empty_docs)).select("n_known", "base_score"),
        [(0, 0.0)],
    )
    assert ppm.score(empty_docs, ppm.fit(docs)).collect() == []


def test_query_trains_on_nine_folds_and_scores_all_ten(spark):
    texts = dict(
        collect_rows(
            queries.read_documents(spark, data_folder("sf0.001")).select(
                "doc_id", "text"
            )
        )
    )
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    }
    training_texts = [text for doc_id, text in texts.items() if not is_held_out[doc_id]]
    counts = token_counts(training_texts)
    result = queries.language_model_scores(spark, data_folder("sf0.001")).toArrow()

    assert_same_rows(
        result.select(
            ["doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"]
        ),
        [
            (n, is_held_out[n], counts.total(), *reference_unigram_score(counts, text))
            for n, text in texts.items()
        ],
    )
    row = next(row for row in result.to_pylist() if row["held_out"])
    assert row["score"] == pytest.approx(
        reference_ppm_score(training_texts, texts[row["doc_id"]], ppm.ORDER)
    )
