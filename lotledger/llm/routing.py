"""Learn a vector space partitioning from the nearest-neighbour graph of a bounded sample."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lotledger.llm.arrays import changes

_SEEDING_PASSES, _REFINING_PASSES = 10, 15
_HIDDEN_UNITS = 256
_BATCH = 256
_STEPS = 1000
_LEARNING_RATE = 0.01
# Strong weight decay keeps the ranking of lower-probability partitions meaningful too.
_WEIGHT_DECAY = 1.0


def balanced_partition(
    vectors: np.ndarray, neighbours: np.ndarray, parts: int, slack: float = 0.05
) -> np.ndarray:
    """Assign each unit vector to a partition, aiming for a small edge cut in `neighbours`.

    Partition size is capped at `1 + slack` times the mean, rounded up. Balanced spherical k-means
    gives the initial assignment. Label propagation then moves each node to the partition it shares
    the most edges with, under the same cap. The assignment with the smallest cut is returned.
    """
    n_vectors = len(vectors)
    rng = np.random.default_rng(0)
    capacity = math.ceil((1 + slack) * n_vectors / parts)
    centroids = vectors[rng.choice(n_vectors, parts, replace=False)]
    for _ in range(_SEEDING_PASSES):
        labels = _assign_with_capacity(vectors @ centroids.T, capacity)
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, labels, vectors)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)

    # Centroid similarity breaks ties between partitions with equal edge counts.
    similarity = vectors @ centroids.T / 2
    best_labels = labels
    for _ in range(_REFINING_PASSES):
        labels = _assign_with_capacity(
            count_edges_to_parts(labels, neighbours, parts) + similarity, capacity
        )
        best_labels = min(
            best_labels,
            labels,
            key=lambda labels: (labels[neighbours] != labels[:, None]).sum(),
        )
    return best_labels


def count_edges_to_parts(
    labels: np.ndarray, neighbours: np.ndarray, parts: int
) -> np.ndarray:
    """Count edges between each node and each partition, in both directions, plus a self-loop."""
    nodes = np.arange(len(labels))
    sources = np.repeat(nodes, neighbours.shape[1])
    targets = neighbours.ravel()
    flat_indices = (
        np.concatenate([nodes, sources, targets]) * parts
        + labels[np.r_[nodes, targets, sources]]
    )
    return (
        np.bincount(flat_indices, minlength=len(nodes) * parts)
        .reshape(-1, parts)
        .astype(np.float32)
    )


@dataclass(frozen=True)
class Router:
    """An MLP with one hidden layer that predicts which partitions contain a vector's neighbours."""

    layers: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, votes: np.ndarray) -> Router:
        """Train with AdamW on cross-entropy loss, using row-normalized `votes` as soft labels."""
        rng, (n_vectors, input_dim), parts = (
            np.random.default_rng(0),
            vectors.shape,
            votes.shape[1],
        )
        targets = votes / votes.sum(axis=1, keepdims=True)
        initial_params = [
            rng.normal(size=(input_dim, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
        ]
        initial_params += [np.zeros((_HIDDEN_UNITS, parts)), np.zeros(parts)]
        router = cls([param.astype(np.float32) for param in initial_params])
        moments = [np.zeros((2, *param.shape), np.float32) for param in router.layers]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(n_vectors, size=min(n_vectors, _BATCH))
            gradients = router._gradients(
                vectors[batch_indices], targets[batch_indices]
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                router.layers, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                param -= lr * (
                    exp_avg / (np.sqrt(exp_avg_sq) + 1e-8) + _WEIGHT_DECAY * param
                )
        return router

    @property
    def width(self) -> int:
        return len(self.layers[0])

    @property
    def parts(self) -> int:
        return len(self.layers[-1])

    def most_probable(self, vectors: np.ndarray, top_k: int) -> np.ndarray:
        """Return the `top_k` most probable partitions for each unit vector, best first."""
        logits = self._forward(vectors)[1]
        if top_k == 1:
            return logits.argmax(axis=1, keepdims=True)
        return np.argsort(-logits, axis=1, kind="stable")[:, :top_k]

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(vectors @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias

    def _gradients(self, vectors: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self._forward(vectors)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(vectors)
        grad_hidden = grad_logits @ self.layers[2].T * (hidden > 0)
        return [
            vectors.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def _assign_with_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each node to its best non-full partition, giving higher scores priority."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(free_slots > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        positions = np.arange(len(order))
        accepted = (
            positions - np.maximum.accumulate(positions * changes(preferred))
            < free_slots[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        free_slots -= np.bincount(preferred[accepted], minlength=len(free_slots))
    return labels
