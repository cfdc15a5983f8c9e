"""Toxicity classifier tests. The insults and the abusive stem "grox" are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from market_lake.llm import queries
from market_lake.llm.toxicity import classifier, label_model
from market_lake.llm.toxicity.voters import Lexicon, VoterEnsemble, Pattern
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import data_folder, collect_rows

INSULTS = [
    "idiot",
    "Moron,",
    "pathetic",
    "worthless",
    "scum!",
    "trash",
    "loser",
    "clown",
]
SYNTHETIC_INSULTS = ["groxa", "groxen", "groxil", "groxum", "groxer"]


def make_toxic_text(seed: int, toxic_terms: list[str]) -> str:
    words = generate_text(seed, 60).split() + random.Random(seed).sample(
        toxic_terms, min(len(toxic_terms), 3)
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


def predict_labels(spark, model, texts: list[str | None]) -> list[int]:
    scored_df = classifier.score(make_documents(spark, enumerate(texts)), model)
    return [
        predicted
        for _, predicted in sorted(
            collect_rows(scored_df.select("doc_id", "predicted"))
        )
    ]


def test_voters_distinguish_stems_from_whole_words_and_dense_from_sparse_matches():
    ensemble = VoterEnsemble(
        (Lexicon("stem", ("fool",)), Lexicon("word", ("fool$",))),
        (Pattern("marks", "!!"),),
    )
    texts = [
        "",
        "“FOOL”",
        "foolish,fool!! a!!",
        "tomfool",
        "fool fool " + "word " * 1000,
    ]
    assert ensemble.read(pa.array(texts)).votes.tolist() == [
        [0, 0, 0],
        [1, 1, 0],
        [2, 1, 2],
        [0, 0, 0],
        [1, 1, 0],
    ]


def test_label_model_learns_voter_accuracies_and_dependencies_without_labels(spark):
    rng = np.random.default_rng(1)
    is_toxic = rng.random(50_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.8, 0.7, 0.3], [0.02, 0.05, 0.01, 0.03, 0.1]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(np.uint8)[
        :, [0, 1, 2, 3, 4, 4]
    ]
    vote_patterns = [
        (row.tobytes(), None, int(count))
        for row, count in zip(*np.unique(votes, axis=0, return_counts=True))
    ]

    patterns_df = (
        spark.createDataFrame(vote_patterns, "votes binary, label double, count long")
        .coalesce(1)
        .cache()
    )
    model = label_model.fit(patterns_df, voters=6, passes=40)

    assert model.parents[5] == 4
    assert model.toxic_share == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        [is_toxic[vote_column > 0].mean() for vote_column in votes.T], abs=0.08
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.9


def test_weakly_supervised_classifier_learns_words_outside_lexicons(spark):
    texts = [
        make_toxic_text(n, INSULTS) + " blorp" if n % 5 == 0 else make_toxic_text(n, [])
        for n in range(400)
    ]
    model = classifier.fit(make_documents(spark, enumerate(texts)))
    assert predict_labels(
        spark, model, [make_toxic_text(900, INSULTS), make_toxic_text(901, []), None]
    ) == [1, 0, 0]
    baseline_score, learned_word_score = collect_rows(
        classifier.score(
            make_documents(spark, [(1, "ba de"), (2, "ba blorp")]), model
        ).select("score")
    )
    assert learned_word_score > baseline_score


def test_mines_stems_from_labels_without_overfitting_to_near_duplicates(spark):
    texts = [
        make_toxic_text(n, SYNTHETIC_INSULTS if n % 8 == 0 else []) for n in range(400)
    ]
    texts += [
        f"{generate_text(0, 200)} quenby quenby groxa groxen {n}" for n in range(100)
    ]
    labels = [(n, int("grox" in text)) for n, text in enumerate(texts)]
    model = classifier.fit(
        make_documents(spark, enumerate(texts)),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )

    assert [
        lexicon.terms
        for lexicon in model.panel.lexicons
        if lexicon.name.startswith("mined")
    ] == [("grox",)]
    toxic_suffix_text = generate_text(5, 5000) + " groxy groxo" * 40
    unseen_texts = [
        make_toxic_text(900, ["groxy", "groxo"]),
        toxic_suffix_text,
        make_toxic_text(901, ["quenby", "quenby"]),
    ]
    assert predict_labels(spark, model, unseen_texts) == [1, 1, 0]


def test_handles_edge_case_rows_and_labels(spark):
    labels = [
        (7, 0),
        (13, 1),
        (13, 0),
        (None, 1),
        (11, 0),
        (10, 0),
        (14, None),
        (999, 1),
    ]
    model = classifier.fit(
        make_edge_case_documents(spark),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    scored_df = classifier.score(make_edge_case_documents(spark), model)
    rows = collect_rows(scored_df.select("text", "score", "predicted"))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 and not predicted for _, score, predicted in rows
    )
    assert len({score for text, score, _ in rows if not text}) == 1
    assert_extra_columns_preserved(scored_df, "score", "predicted")
    assert_extra_columns_preserved(
        classifier.drop_toxic(make_edge_case_documents(spark), model)
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = classifier.fit(
        make_documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert (
        predict_labels(spark, model, ["word", ""]) == [0, 0]
        and predict_labels(spark, model, []) == []
    )


def test_query_has_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
