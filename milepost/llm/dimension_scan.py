"""Nearest neighbour search that scans dimensions in blocks and prunes candidates early.

After a random rotation, the first `d` of `D` dimensions give an unbiased estimate of the squared
distance. A candidate is pruned once its estimated distance exceeds the query's current k-th
distance by a factor of `1 + confidence / sqrt(d)`, rejecting the hypothesis that it is closer.

See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and
Efficient Distance Comparison Operations" (SIGMOD 2023), and Kuffo, Krippner and Boncz, "PDX: A
Data Layout for Vector Similarity Search" (SIGMOD 2025).
"""

from dataclasses import dataclass

import numpy as np

from milepost.llm.arrays import lengths_to_indices

BLOCK_DIMENSIONS = 16
_TILE_SIZE = 256
# Upper bound on the float32 rounding error in the squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Vectors:
    """Original vectors and their normalized, rotated copies in (block, vector, dimension) layout."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: np.ndarray

    @classmethod
    def rotated(
        cls, ids: np.ndarray, originals: np.ndarray, rotation: np.ndarray
    ) -> "Vectors":
        rotated_vectors = l2_normalize(originals) @ rotation
        padded = np.pad(
            rotated_vectors, [(0, 0), (0, -len(rotation) % BLOCK_DIMENSIONS)]
        )
        return cls(
            ids,
            originals,
            np.stack(np.hsplit(padded, padded.shape[1] // BLOCK_DIMENSIONS)),
        )


class TopKNeighbours:
    """Top-k candidates per query by exact cosine similarity, with ties broken by lowest id."""

    def __init__(
        self, queries: Vectors, candidates: Vectors, k: int, confidence: float
    ):
        self._queries = queries
        self._candidates = candidates
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        scanned_dims = BLOCK_DIMENSIONS * np.arange(1, len(queries.blocks))
        ratios = (
            scanned_dims
            / queries.originals.shape[1]
            * (1 + confidence / np.sqrt(scanned_dims)) ** 2
        )
        # Pruning threshold after each block, as a fraction of the k-th squared distance.
        self._allowances = np.append(np.minimum(ratios, 1), 1).astype(np.float32)

    def scan(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Compare the queries and candidates at the given indices, one tile at a time."""
        for candidate_start in range(0, len(candidates), _TILE_SIZE):
            for query_start in range(0, len(queries), _TILE_SIZE):
                self._scan_tile(
                    queries[query_start : query_start + _TILE_SIZE],
                    candidates[candidate_start : candidate_start + _TILE_SIZE],
                )

    def _scan_tile(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        query_blocks = self._queries.blocks[:, queries]
        candidate_blocks = self._candidates.blocks[:, candidates]
        sq_radii = (2 - 2 * self.scores[queries, -1] + _ROUNDING_TOLERANCE).astype(
            np.float32
        )
        partial_dists = (
            _squared_norms(query_blocks[0])[:, None]
            + _squared_norms(candidate_blocks[0])
            - 2 * query_blocks[0] @ candidate_blocks[0].T
        )
        non_self_mask = (
            self._queries.ids[queries, None] != self._candidates.ids[candidates]
        )
        unpruned = np.flatnonzero(
            non_self_mask & (partial_dists <= sq_radii[:, None] * self._allowances[0])
        )
        (query_idx, candidate_idx), partial_dists = np.divmod(
            unpruned, len(candidates)
        ), partial_dists.take(unpruned)
        for block in range(1, len(query_blocks)):
            difference = query_blocks[block].take(query_idx, axis=0)
            difference -= candidate_blocks[block].take(candidate_idx, axis=0)
            partial_dists += _squared_norms(difference)
            unpruned = np.flatnonzero(
                partial_dists <= (sq_radii * self._allowances[block]).take(query_idx)
            )
            query_idx = query_idx[unpruned]
            candidate_idx = candidate_idx[unpruned]
            partial_dists = partial_dists[unpruned]

        k = self.scores.shape[1]
        if len(query_idx) > k * len(queries):
            distances = np.full(non_self_mask.shape, np.inf, np.float32)
            distances[query_idx, candidate_idx] = partial_dists
            in_top_k = (
                partial_dists
                <= np.partition(distances, k - 1)[query_idx, k - 1]
                + _ROUNDING_TOLERANCE
            )
            query_idx = query_idx[in_top_k]
            candidate_idx = candidate_idx[in_top_k]
        for start in range(0, len(query_idx), 16 * _TILE_SIZE):
            batch = slice(start, start + 16 * _TILE_SIZE)
            self._admit(queries[query_idx[batch]], candidates[candidate_idx[batch]])

    def _admit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Compute exact scores for the unpruned pairs and merge them into the current top k."""
        k = self.scores.shape[1]
        unique_queries = np.unique(query_idx)
        similarities = _cosine_similarity(
            self._queries.originals[query_idx],
            self._candidates.originals[candidate_idx],
        )
        merged_query_idx = np.concatenate([np.repeat(unique_queries, k), query_idx])
        scores = np.concatenate([self.scores[unique_queries].ravel(), similarities])
        ids = np.concatenate(
            [self.ids[unique_queries].ravel(), self._candidates.ids[candidate_idx]]
        )
        _, rank = lengths_to_indices(np.bincount(merged_query_idx))
        top_k_idx = np.lexsort((ids, -scores, merged_query_idx))[rank < k].reshape(
            -1, k
        )
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k_idx],
            ids[top_k_idx],
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors to unit length and return them as float32."""
    vectors = _rescale_vectors(vectors)
    return (vectors / np.sqrt(_squared_norms(vectors))[:, None]).astype(np.float32)


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = _rescale_vectors(a), _rescale_vectors(b)
    return (a * b).sum(axis=1) / (
        np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
