"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of character n-grams, of all lengths
up to a maximum, that occur in both, normalised so that self-similarity is 1 (Ionescu, Popescu and
Cahill, 2014). The Nyström method needs only the kernel between each text and a set of landmark texts.
A one-vs-rest ridge regression is then fitted for each language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_lake.llm.rows import pack_row, sample_texts
from market_lake.llm.tasks import limit_arrow_batch_size, valid_utf8_text

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_CHARS = 2**20
_MATRIX_CELLS = 2**22
_FITTING_TASKS = 32
# An odd 64-bit multiplier, from the golden ratio, whose products have well-mixed high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a lower-cased text's character n-grams, from unigrams up, into ``2 ** hash_bits`` buckets."""

    longest: int = 4
    hash_bits: int = 18

    def places(self, text: str) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every n-gram, including repeats, in batches of bounded size."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        for start in range(0, len(code_points), _WINDOW_CHARS):
            window = code_points[start : start + _WINDOW_CHARS + self.longest - 1]
            hashes = np.full(len(window) + 1, _HASH_MULTIPLIER)
            for offset in range(min(self.longest, len(window))):
                hashes = (hashes[:-1] ^ window[offset:]) * _HASH_MULTIPLIER
                yield (hashes >> np.uint64(64 - self.hash_bits)).view(np.int64)

    def bitset(self, text: str) -> np.ndarray:
        present = np.zeros(2**self.hash_bits, bool)
        for buckets in self.places(text):
            present[buckets] = True
        return np.packbits(present).view(np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``places`` lists the hash buckets set by any landmark. ``weights`` has one row per such bucket and
    one column per language, and is the landmarks' normalised presence matrix times the dual
    coefficients. Multiplying a batch's landmark kernel by those coefficients therefore reduces to a
    single product with the batch's presence matrix.
    """

    spectrum: NgramHasher
    languages: list[str]
    places: np.ndarray
    weights: np.ndarray


def fit(
    docs: DataFrame,
    texts_per_language: int = 2000,
    landmarks_per_language: int = 64,
    ridge: float = 0.01,
    hasher: NgramHasher = NgramHasher(),
    max_landmarks: int = 2048,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts per language.

    Rows with a null ``lang`` or no letters are skipped, and duplicates count once. With many languages,
    ``max_landmarks`` is split evenly among them; more languages than that raises ``ValueError``. If no
    row is usable, the model has no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        valid_utf8_text().alias("text"), F.col("lang").alias("label")
    )
    usable = labelled.filter(
        F.isnotnull("label") & F.col("text").rlike(_LETTER_PATTERN)
    )
    sample = sample_texts(usable, texts_per_language, per_label=True)
    languages = sorted(
        row.label for row in sample.select("label").distinct().take(max_landmarks + 1)
    )
    if len(languages) > max_landmarks:
        raise ValueError(f"There are more languages than the {max_landmarks} landmarks")
    if not languages:
        return LanguageModel(
            hasher, [], np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
        )

    per_language = min(landmarks_per_language, max_landmarks // len(languages))
    landmarks = _select_landmarks(sample, per_language, hasher)
    coefficients = _solve_dual_coefficients(sample, languages, landmarks, ridge, hasher)
    weights = np.zeros((2**hasher.hash_bits, len(languages)), np.float32)
    for landmark, row in zip(landmarks, coefficients / _norms(landmarks)[:, None]):
        weights[np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))] += row
    buckets = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(hasher, languages, buckets, weights[buckets])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, without a shuffle.

    Each text is classified independently and in full. The score is the predicted language's share of
    the positive regression outputs. Texts that are null or have no letters get ``und`` with score 0, as
    do all texts if the model has no languages. Ties go to the first language by name. Duplicate rows
    are preserved, and empty input gives an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.places, model.weights)
    )
    hasher = model.spectrum
    languages = model.languages

    @F.arrow_udf("lang_pred string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        scores = _language_scores(texts.to_pylist(), hasher, *broadcast_model.value)
        clipped = np.maximum(scores, 1e-9)
        labels = pa.array(languages).take(scores.argmax(axis=1))
        confidences = clipped.max(axis=1) / clipped.sum(axis=1)
        return pa.StructArray.from_arrays([labels, confidences], ["lang_pred", "score"])

    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if languages:
        prediction = F.when(
            F.col("text").rlike(_LETTER_PATTERN), classify(valid_utf8_text())
        ).otherwise(prediction)
    classified = docs.select(
        pack_row(docs, "lang_pred", "score"), prediction.alias("found")
    )
    return classified.select("row.*", "found.*")


def presence_kernel(bitsets: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the normalised presence kernel between each text and each landmark."""
    overlaps = [
        np.bitwise_count(landmarks & bitset).sum(axis=1, dtype=np.uint32)
        for bitset in bitsets
    ]
    return np.array(overlaps) / np.outer(_norms(bitsets), _norms(landmarks))


def _norms(bitsets: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bitwise_count(bitsets).sum(axis=1))


def _select_landmarks(
    sample: DataFrame, per_language: int, hasher: NgramHasher
) -> np.ndarray:
    """Collect each language's first sampled texts as bitsets, which unlike the texts have a fixed size."""

    @F.arrow_udf("binary")
    def to_bitset(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hasher.bitset(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    selected = sample.withColumn("place", row_number).filter(
        F.col("place") <= per_language
    )
    landmark_rows = sorted(
        selected.select("label", "place", to_bitset("text").alias("bitset")).collect()
    )
    return np.stack([np.frombuffer(row.bitset, np.uint64) for row in landmark_rows])


def _solve_dual_coefficients(
    sample: DataFrame,
    languages: list[str],
    landmarks: np.ndarray,
    ridge: float,
    hasher: NgramHasher,
) -> np.ndarray:
    """Solve for the landmarks' dual coefficients. Tasks emit sums of products, not per-text kernel rows."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks), len(landmarks) + len(languages)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                texts, labels = batch.slice(start, 256).to_pydict().values()
                kernel = presence_kernel(
                    np.stack([hasher.bitset(text) for text in texts]),
                    broadcast_landmarks.value,
                )
                one_hot = [
                    [label == language for language in languages] for label in labels
                ]
                sums += kernel.T @ np.hstack([kernel, one_hot])
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["cell", "value"])

    labelled = sample.select("text", "label").coalesce(_FITTING_TASKS)
    cells = (
        labelled.mapInArrow(sum_products, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)
    gram_matrix, targets = np.hsplit(sums, [len(landmarks)])

    # Whitening by the landmark kernel matrix gives the Nyström features; duplicate landmarks drop out.
    eigenvalues, eigenvectors = np.linalg.eigh(presence_kernel(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    system = whitening.T @ gram_matrix @ whitening + ridge * np.eye(whitening.shape[1])
    return whitening @ np.linalg.solve(system, whitening.T @ targets)


def _language_scores(
    texts: list[str], hasher: NgramHasher, buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each text's regression output per language, scaled by its norm, which cancels in ratios."""
    bucket_to_column = np.full(2**hasher.hash_bits, len(buckets))
    bucket_to_column[buckets] = np.arange(len(buckets))
    batch_size = max(_MATRIX_CELLS // (len(buckets) + 1), 1)
    scores = np.zeros((len(texts), weights.shape[1]))
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        presence = np.zeros((len(batch), len(buckets) + 1), np.float32)
        for row, text in zip(presence, batch):
            for text_buckets in hasher.places(text):
                row[bucket_to_column[text_buckets]] = 1
        scores[start : start + batch_size] = presence[:, :-1] @ weights
    return scores
