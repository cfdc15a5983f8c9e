import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from market_lake.llm import language_id, queries
from market_lake.llm.rows import sample_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, data_folder, collect_rows

# Three synthetic languages; adjacent ones share half of their syllables.
LANGUAGES = {
    "aa": SYLLABLES[:8],
    "bb": SYLLABLES[4:12],
    "cc": [*SYLLABLES[8:12], "жи", "ло", "你", "ñe"],
}


def make_samples(seeds: range, min_words: int) -> list[tuple]:
    return [
        (n, generate_text(n, min_words + n % 40, syllables), lang)
        for n in seeds
        for lang, syllables in LANGUAGES.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(
        make_documents(spark, make_samples(range(100), 5)),
        60,
        landmarks_per_language=15,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana", "bandana 你好", "x"]
    bitsets = np.stack(
        [language_id.NgramHasher(longest=3).bitset(text) for text in texts]
    )
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in map(extract_ngrams, texts)]
        for a in map(extract_ngrams, texts)
    ]
    assert language_id.presence_kernel(bitsets, bitsets) == pytest.approx(
        np.array(expected)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    training_rows = make_samples(range(4), 5)
    hasher = language_id.NgramHasher()
    fitted_model = language_id.fit(make_documents(spark, training_rows), ridge=0.1)
    bitsets = np.stack([hasher.bitset(text) for _, text, _ in training_rows])
    targets = np.array(
        [[lang == name for name in LANGUAGES] for *_, lang in training_rows], float
    )
    dual_coef = np.linalg.solve(
        language_id.presence_kernel(bitsets, bitsets)
        + 0.1 * np.eye(len(training_rows)),
        targets,
    )
    mixed_text = generate_text(77, 30)
    class_scores = np.maximum(
        language_id.presence_kernel(hasher.bitset(mixed_text)[None], bitsets)
        @ dual_coef,
        0,
    )
    prediction = language_id.predict(
        make_documents(spark, [(1, mixed_text)]), fitted_model
    ).first()
    assert prediction.score == pytest.approx(
        class_scores.max() / class_scores.sum(), rel=1e-3
    )


def test_classifies_unseen_texts(spark, model):
    predictions = language_id.predict(
        make_documents(spark, make_samples(range(200, 260), 8)), model
    )
    assert predictions.filter("lang = lang_pred").count() >= 0.98 * 180


def test_long_texts_are_not_truncated(spark, model, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOW_CHARS", 1000)
    rows = [
        (1, "1 " * 50_000 + generate_text(1, 200, syllables), lang)
        for lang, syllables in LANGUAGES.items()
    ]
    assert (
        language_id.predict(make_documents(spark, rows), model)
        .filter("lang = lang_pred")
        .count()
        == 3
    )


def test_fits_edge_cases_and_marks_only_texts_without_letters_undetermined(spark):
    predictions = language_id.predict(
        make_edge_case_documents(spark),
        language_id.fit(make_edge_case_documents(spark)),
    )
    rows = collect_rows(predictions.select("text", "lang_pred", "score"))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, language, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (language in ("aa", "bb") and 0.5 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert_extra_columns_preserved(predictions, "lang_pred", "score")


def test_fit_and_predict_handle_empty_input(spark, model):
    untrained_model = language_id.fit(make_documents(spark, []))
    predictions = language_id.predict(
        make_documents(spark, [(1, "word")]), untrained_model
    )
    assert collect_rows(predictions.select("lang_pred", "score")) == [("und", 0.0)]
    assert language_id.predict(make_documents(spark, []), model).collect() == []


def test_sample_is_capped_per_label_and_ignores_duplicates_and_partitioning(spark):
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    labelled = spark.range(3000).select(
        text.alias("text"), (F.col("id") < 10).alias("label")
    )
    sample = sample_texts(labelled, 100, per_label=True)
    label_counts = sample.groupBy("label").agg(F.count("*"), F.count_distinct("text"))
    assert_same_rows(label_counts, [(True, 7, 7), (False, 100, 100)])
    assert_same_rows(sample, sample_texts(labelled.repartition(5), 100, per_label=True))


def test_query_is_accurate_on_held_out_documents(spark):
    folder = data_folder("sf0.01")
    predictions = queries.languages(spark, folder).join(
        queries.read_documents(spark, folder), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
