"""Learn partitions of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained
to predict the partitions of a vector and its neighbours, which generalizes the partitioning to unseen vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from slopewise.llm.arrays import ranks_in_runs

_KNN_GRAPH_DEGREE = 10
# Maximum partition size as a multiple of the mean size.
_MAX_IMBALANCE = 1.05
_PROPAGATION_PASSES = 8
_TRAINING_STEPS = 40
_LEARNING_RATE = 0.1
_ROW_BATCH_SIZE = 512


@dataclass(frozen=True, eq=False)
class Router:
    """A linear classifier over L2-normalized vectors, with one column of `weights` and one bias per partition."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int, seed: int = 42) -> Router:
        """Fit on finite, non-zero vectors. The sample is deduplicated, so the result may have fewer partitions."""
        points = np.unique(l2_normalize(sample), axis=0)
        n_partitions = min(n_partitions, len(points))
        if n_partitions == 1:
            return cls(np.zeros((points.shape[1], 1)), np.zeros(1))
        points = points.astype(np.float32)
        neighbours = build_knn_graph(points, min(_KNN_GRAPH_DEGREE, len(points) - 1))
        votes = _count_label_votes(
            partition_graph(points, neighbours, n_partitions, seed),
            neighbours,
            n_partitions,
        )
        mean = points.mean(axis=0)
        scale = np.sqrt(points.var(axis=0).mean()) or 1.0
        coefficients = _fit_softmax(
            (points - mean) / scale, votes / votes.sum(axis=1, keepdims=True)
        ).astype(float)
        return cls(
            coefficients[:-1] / scale,
            coefficients[-1] - mean @ coefficients[:-1] / scale,
        )

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._log_odds(vectors).argmax(axis=1)

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return, per vector and partition, the log probability that a neighbour of the vector is in that partition."""
        logits = self._log_odds(vectors)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def _log_odds(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.weights + self.biases


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours by inner product, excluding the point itself."""
    neighbours = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        scores = points[start : start + _ROW_BATCH_SIZE] @ points.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbours[start : start + _ROW_BATCH_SIZE] = np.argpartition(
            scores, -degree, axis=1
        )[:, -degree:]
    return neighbours


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, n_partitions: int, seed: int
) -> np.ndarray:
    """Assign each point to a partition using size-constrained label propagation.

    In each pass, a point prefers the partition that most of its edges lead to. Centroid similarity determines the
    initial assignment and breaks near-ties.
    """
    capacity = math.ceil(_MAX_IMBALANCE * len(points) / n_partitions)
    centroids = points[
        np.random.default_rng(seed).choice(len(points), n_partitions, replace=False)
    ]
    labels = _assign_with_capacity(points @ centroids.T, capacity)
    for _ in range(_PROPAGATION_PASSES):
        np.add.at(centroids, labels, points)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        votes = _count_label_votes(labels, neighbours, n_partitions)
        labels = _assign_with_capacity(
            votes / votes.sum(axis=1, keepdims=True) + points @ centroids.T, capacity
        )
    return labels


def _count_label_votes(
    labels: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Count each point's incoming and outgoing edges per partition, plus one vote for its own partition."""
    nodes = np.arange(len(labels))
    src = np.repeat(nodes, neighbours.shape[1])
    dst = neighbours.ravel()
    flat_indices = (
        np.concatenate([nodes, src, dst]) * n_partitions
        + labels[np.concatenate([nodes, dst, src])]
    )
    return (
        np.bincount(flat_indices, minlength=len(labels) * n_partitions)
        .reshape(-1, n_partitions)
        .astype(np.float32)
    )


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each point to its best-scoring partition with spare capacity, highest scores first."""
    labels = np.full(len(scores), -1)
    remaining_capacity = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        masked_scores = np.where(remaining_capacity > 0, scores[unassigned], -np.inf)
        order = np.lexsort([-masked_scores.max(axis=1), masked_scores.argmax(axis=1)])
        best_partitions = masked_scores.argmax(axis=1)[order]
        is_accepted = (
            ranks_in_runs(best_partitions) < remaining_capacity[best_partitions]
        )
        labels[unassigned[order[is_accepted]]] = best_partitions[is_accepted]
        remaining_capacity -= np.bincount(
            best_partitions[is_accepted], minlength=len(remaining_capacity)
        )
    return labels


def _fit_softmax(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize cross-entropy against soft targets with Adam. Return the weights, with the biases as the last row."""
    design = np.column_stack([features, np.ones(len(features), np.float32)])
    weights, first_moment, second_moment = np.zeros(
        (3, design.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        scores = design @ weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        grad = (
            design.T
            @ (scores / scores.sum(axis=1, keepdims=True) - targets)
            / len(design)
        )
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return weights
