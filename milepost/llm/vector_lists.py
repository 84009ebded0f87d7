"""Coarse quantizer for an inverted file (IVF) index: centroids, rotation matrix and nprobe."""

import math
from dataclasses import dataclass

import numpy as np

from milepost.llm.dimension_scan import l2_normalize

_KMEANS_ITERATIONS = 8
_MIN_SAMPLE_PER_LIST = 8
_NUM_CALIBRATION_QUERIES = 400


@dataclass(frozen=True)
class VectorLists:
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, k: int, recall: float) -> "VectorLists":
        """Fit centroids on half of the sample and tune nprobe for the target recall on the rest.

        Ground-truth neighbours in the holdout are found by brute force. Neighbours are closer in
        the full table than in a sample, so the estimate is conservative.
        """
        rng = np.random.default_rng(0)
        unit_vectors = l2_normalize(sample)
        training = unit_vectors[::2]
        holdout = unit_vectors[1::2]
        num_lists = max(1, min(math.isqrt(rows), len(training) // _MIN_SAMPLE_PER_LIST))
        centroids = _fit_spherical_kmeans(training, num_lists, rng)
        rotation = np.linalg.qr(rng.standard_normal((unit_vectors.shape[1],) * 2))[0]
        nprobe = _estimate_nprobe(centroids, holdout, k, recall)
        return cls(centroids, rotation.astype(np.float32), nprobe)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return self._nearness(vectors).argmax(axis=1)

    def probed(
        self, vectors: np.ndarray, list_sizes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, list) pairs, nearest first, adding lists if there are too few rows."""
        ranked_lists = np.argsort(
            np.where(list_sizes > 0, -self._nearness(vectors), np.inf), kind="stable"
        )
        rows_before = (
            np.cumsum(list_sizes[ranked_lists], axis=1) - list_sizes[ranked_lists]
        )
        probe_mask = (
            (np.arange(len(list_sizes)) < self.probes) | (rows_before <= k)
        ) & (list_sizes[ranked_lists] > 0)
        return np.nonzero(probe_mask)[0], ranked_lists[probe_mask]

    def _nearness(self, vectors: np.ndarray) -> np.ndarray:
        """Return cosine similarity to each centroid, rounded to remove batch-dependent noise."""
        return np.round(l2_normalize(vectors).astype(float) @ self.centroids.T, 9)


def _fit_spherical_kmeans(
    unit_vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(np.unique(unit_vectors, axis=0))[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(unit_vectors, len(unit_vectors) // 1024 + 1):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        update_mask = sums.any(axis=1)
        centroids[update_mask] = l2_normalize(sums[update_mask])
    return centroids


def _estimate_nprobe(
    centroids: np.ndarray, holdout: np.ndarray, k: int, recall: float
) -> int:
    if len(holdout) <= k or recall >= 1:
        return len(centroids)
    queries = holdout[:_NUM_CALIBRATION_QUERIES]
    similarities = queries @ holdout.T
    np.fill_diagonal(similarities, -np.inf)
    neighbours = holdout[[np.argpartition(row, -k)[-k:] for row in similarities]]
    neighbour_list_ids = (neighbours @ centroids.T).argmax(axis=2)
    list_ranks = np.argsort(np.argsort(-queries @ centroids.T))
    ranks = np.take_along_axis(list_ranks, neighbour_list_ids, axis=1)
    return int(np.quantile(ranks, recall, method="higher")) + 1
