"""A generative model of voter outputs on clean and toxic documents.

Given the latent label, each voter depends on at most one other. The dependencies form the forest that
maximises conditional mutual information (Chow and Liu, 1968), so correlated voters are not
double-counted. Structure and probabilities are fitted jointly by expectation maximisation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.llm.toxicity.voters import NUM_VOTE_VALUES

# Vote pseudocounts for clean and toxic documents: the prior assumes each voter is better than chance.
_PRIOR_VOTES = np.array([[10.0, 0.1, 0.01], [1.0, 0.1, 0.1]])
_PRIOR_DOCUMENTS = np.array([9.0, 1.0])
# Minimum fraction of entropy a parent must explain. Weaker edges would only be proxies for the latent label.
_MIN_EXPLAINED_SHARE = 0.1
_AGGREGATION_TASKS = 64


@dataclass(frozen=True)
class LabelModel:
    """``tables[label, voter, parent's vote, vote]`` holds conditional probabilities; a root is its own parent."""

    toxic_share: float
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def from_counts(cls, pair_counts: np.ndarray) -> "LabelModel":
        """Fit a model to the document counts in ``pair_counts[label, voter, vote, other voter, other vote]``.

        A voter's accuracy is the fraction of toxic documents among those on which it does not abstain.
        """
        voter_idx = np.arange(pair_counts.shape[1])
        marginal_counts = np.einsum("yiaia->yia", pair_counts)
        parents = _learn_dependency_forest(pair_counts, marginal_counts)
        marginal_probs = _normalise_counts(marginal_counts + _PRIOR_VOTES[:, None, :])[
            :, :, None, :
        ]
        joint_counts = pair_counts[:, parents, :, voter_idx, :].transpose(1, 0, 2, 3)
        tables = _normalise_counts(
            np.where((parents == voter_idx)[:, None, None], 0, joint_counts)
            + marginal_probs
        )
        class_counts = marginal_counts[:, 0].sum(axis=1) + _PRIOR_DOCUMENTS
        non_abstain_counts = (marginal_counts + _PRIOR_VOTES[:, None, :])[:, :, 1:].sum(
            axis=2
        )
        return cls(
            class_counts[1] / class_counts.sum(),
            parents,
            tables,
            non_abstain_counts[1] / non_abstain_counts.sum(axis=0),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        log_ratios = np.log(self.tables[1] / self.tables[0])
        total_log_ratio = log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ].sum(axis=1)
        return logistic(
            total_log_ratio + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    vote_counts_df: DataFrame,
    voters: int,
    passes: int = 12,
    max_unlabelled_ratio: float = 0.1,
) -> LabelModel:
    """Fit to distinct vote patterns: ``votes`` (one byte per voter), ``count`` and a nullable ``label``.

    Known labels are fixed; the rest are estimated. If both classes have labelled documents, the total
    unlabelled weight is capped at ``max_unlabelled_ratio`` times the labelled count (Nigam et al., 2000).
    Otherwise the volume of unlabelled data would bias the latent label towards the largest vote cluster.

    In each pass, a bounded number of tasks each aggregate their rows into one table of pairwise vote
    counts, whose size depends only on the number of voters.
    """
    class_counts = dict(vote_counts_df.groupBy("label").sum("count").collect())
    if class_counts.keys() == {0, 1, None}:
        scale = min(
            max_unlabelled_ratio
            * (class_counts[0] + class_counts[1])
            / class_counts[None],
            1.0,
        )
        vote_counts_df = vote_counts_df.withColumn(
            "count", F.col("count") * F.nvl2("label", F.lit(1.0), F.lit(scale))
        )
    model = None
    for _ in range(passes):
        previous_model = model
        model = LabelModel.from_counts(
            _expected_pair_counts(vote_counts_df, voters, model)
        )
        if previous_model and np.abs(previous_model.tables - model.tables).max() < 1e-3:
            break
    return model


def _expected_pair_counts(
    vote_counts_df: DataFrame, voters: int, model: LabelModel | None
) -> np.ndarray:
    def sum_pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_counts = np.zeros((2, voters * NUM_VOTE_VALUES, voters * NUM_VOTE_VALUES))
        for batch in batches:
            votes = np.frombuffer(
                b"".join(batch["votes"].to_pylist()), np.uint8
            ).reshape(-1, voters)
            estimated_prob = (
                model.posterior(votes) if model else 1 - 0.5 ** votes.sum(axis=1)
            )
            label = batch["label"].to_numpy(zero_copy_only=False)
            toxic_prob = np.where(np.isnan(label), estimated_prob, label)
            one_hot_votes = np.eye(NUM_VOTE_VALUES)[votes].reshape(len(votes), -1)
            for table, class_prob in zip(pair_counts, (1 - toxic_prob, toxic_prob)):
                table += (
                    one_hot_votes.T
                    * (class_prob * batch["count"].to_numpy())
                    @ one_hot_votes
                )
        yield pa.record_batch([[pair_counts.tobytes()]], ["sums"])

    shape = (2, voters, NUM_VOTE_VALUES, voters, NUM_VOTE_VALUES)
    partial_counts = (
        vote_counts_df.coalesce(_AGGREGATION_TASKS)
        .mapInArrow(sum_pair_counts, "sums binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partial_counts),
        np.zeros(shape),
    )


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _learn_dependency_forest(
    pair_counts: np.ndarray, marginal_counts: np.ndarray
) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of edges with positive penalised gain."""
    eps = 1e-12
    class_counts = marginal_counts[:, 0].sum(axis=1)
    independent_counts = np.einsum(
        "yia,yjb,y->yiajb", marginal_counts, marginal_counts, 1 / (class_counts + eps)
    )
    mutual_info = (
        pair_counts * np.log((pair_counts + eps) / (independent_counts + eps))
    ).sum(axis=(0, 2, 4))
    complexity_penalty = (NUM_VOTE_VALUES - 1) ** 2 * np.log(class_counts.sum() + 1)
    entropy = np.minimum.outer(mutual_info.diagonal(), mutual_info.diagonal())
    gains = mutual_info - np.maximum(complexity_penalty, _MIN_EXPLAINED_SHARE * entropy)

    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
