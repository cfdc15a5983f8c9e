"""A linear toxicity classifier, trained on the label model's posteriors."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.llm.rows import sample_texts, uniform
from market_lake.llm.tasks import (
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    valid_utf8_text,
)
from market_lake.llm.toxicity import label_model, mining
from market_lake.llm.toxicity.label_model import LabelModel, logistic
from market_lake.llm.toxicity.voters import (
    DENSITY_THRESHOLD,
    VoterResults,
    VoterEnsemble,
)
from market_lake.sources.scratch import store

MAX_LABELS = 20_000
MAX_EXAMPLES = 20_000

_MINED_TERMS = 2000
_FEATURE_TERMS = 200
# Feature terms are selected on the training sample, so scale them down to regularise them more strongly.
_FEATURE_TERM_SCALE = 0.25
# Prior log odds of toxicity: without evidence from training, a text is classified as clean.
_PRIOR_LOG_ODDS = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame | None = None,
    ensemble: VoterEnsemble = VoterEnsemble(),
    max_labels: int = MAX_LABELS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a model from the votes on all ``docs`` and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_labels`` labels are sampled by hash and used to mine more lexicons and to override
    their documents' posteriors. The label model counts the votes on every row. The classifier is fitted
    to at most ``max_examples`` distinct texts. Label rows with nulls are ignored, and conflicting labels
    resolve to toxic. Null text is treated as empty. Empty input yields a model that always predicts clean.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select("doc_id", valid_utf8_text().alias("text"))
    if labels is None:
        texts_df = texts_df.withColumn("label", F.lit(None).cast("double"))
    else:
        texts_df = texts_df.join(
            F.broadcast(_sample_labels(labels, docs, max_labels)), "doc_id", "left"
        )
        terms = mining.mine_discriminative_terms(
            sample_texts(texts_df.dropna(), max_labels), _MINED_TERMS
        )
        ensemble = replace(
            ensemble,
            lexicons=ensemble.lexicons
            + mining.build_mined_lexicons(terms, ensemble.lexicons),
        )

    vote_counts_df = store(
        texts_df.select(_votes(ensemble), "label").groupBy("votes", "label").count(),
        "ballots",
    )
    fitted_label_model = label_model.fit(vote_counts_df, len(ensemble.names))
    soft_label = F.coalesce("label", _posterior(ensemble, fitted_label_model))
    examples_df = store(
        sample_texts(texts_df, max_examples).withColumn("label", soft_label), "examples"
    )
    feature_terms = mining.drop_overlapping_terms(
        t.term for t in mining.mine_discriminative_terms(examples_df, _MINED_TERMS)
    )
    ensemble = replace(ensemble, watched=tuple(feature_terms[:_FEATURE_TERMS]))
    return ToxicityModel(
        ensemble,
        fitted_label_model,
        _fit_logistic_regression(*_build_design_matrix(examples_df, ensemble)),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if score >= 0.5).

    The score depends only on the full text, with null treated as empty, so identical texts score the same.
    Requires no shuffle. Duplicate rows are kept, and empty input yields an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored_df = docs.withColumn("score", _toxicity_probability(model))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(_toxicity_probability(model) < threshold)


def _sample_labels(labels: DataFrame, docs: DataFrame, limit: int) -> DataFrame:
    binary_labels_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("double").alias("label")
    )
    deduplicated_df = (
        binary_labels_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    matched_df = deduplicated_df.join(docs.select("doc_id").distinct(), "doc_id")
    # Downsample first, because with a limit alone every task could emit that many rows.
    sample_key = uniform(F.xxhash64("doc_id"))
    return store(
        matched_df.filter(sample_key * labels.count() < 4 * limit)
        .orderBy(sample_key)
        .limit(limit),
        "labels",
    )


def _votes(ensemble: VoterEnsemble) -> Column:
    @F.arrow_udf("binary")
    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in ensemble.read(texts).votes], pa.binary()
        )

    return compute_votes("text").alias("votes")


def _posterior(ensemble: VoterEnsemble, model: LabelModel) -> Column:
    @F.arrow_udf("double")
    def compute_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(model.posterior(ensemble.read(texts).votes))

    return compute_posterior("text")


def _toxicity_probability(model: ToxicityModel) -> Column:
    ensemble, weights = model.panel, model.weights

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        weighted_sum = (_build_features(ensemble.read(texts)) * weights).sum(axis=1)
        return pa.array(logistic(_PRIOR_LOG_ODDS + weighted_sum))

    return predict_probability(valid_utf8_text())


def _build_features(results: VoterResults) -> np.ndarray:
    """Build features: intercept, text length, lexicon matches (overall and per voter) and feature terms."""
    match_counts = results.listed_words
    density = results.listed_uses / np.maximum(results.all_words, 1) / DENSITY_THRESHOLD
    columns = [
        np.ones(len(match_counts)),
        np.log1p(results.all_words * DENSITY_THRESHOLD),
        np.log1p(match_counts),
        np.minimum(density, 4),
        match_counts > 1,
        (match_counts > 1) & (density >= 1),
        results.votes > 0,
        results.votes > 1,
        results.watched * _FEATURE_TERM_SCALE,
    ]
    return np.column_stack([column.astype(np.float32) for column in columns])


def _build_design_matrix(
    examples_df: DataFrame, ensemble: VoterEnsemble
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the bounded sample's features and labels, sending only nonzero features to the driver."""

    @F.arrow_udf("array<struct<feature int, value float>>")
    def extract_sparse_features(texts: pa.Array) -> pa.Array:
        features = _build_features(ensemble.read(texts))
        row_idx, feature_idx = np.nonzero(features)
        entries = pa.StructArray.from_arrays(
            [np.int32(feature_idx), features[row_idx, feature_idx]],
            ["feature", "value"],
        )
        return to_list_array(
            entries, lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
        )

    sparse_df = examples_df.select(
        "draw", "label", extract_sparse_features("text").alias("cells")
    )
    table = sparse_df.toArrow().sort_by("draw")
    entries = table["cells"].combine_chunks()
    feature_idx, values = (field.to_numpy() for field in entries.flatten().flatten())
    features = np.zeros(
        (table.num_rows, _build_features(ensemble.read(pa.array([""]))).shape[1]),
        np.float32,
    )
    features[entries.value_parent_indices().to_numpy(), feature_idx] = values
    return features, table["label"].to_numpy()


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit logistic regression to soft labels in [0, 1] using Newton's method with step halving."""

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return _PRIOR_LOG_ODDS + (features @ np.float32(weights)).astype(float)

    def loss(weights: np.ndarray) -> float:
        logits = compute_logits(weights)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = logistic(compute_logits(weights))
        gradient = np.float32(predicted - targets) @ features + l2_penalty * weights
        scaled = features * np.float32(np.sqrt(predicted * (1 - predicted)))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-4:
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-3:
            break
    return weights
