"""DartMinHash signatures of weighted sets.

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A
dart hits a set if it falls below that element's weight in the set. Darts are hashed into buckets,
and the signature stores the minimum rank of the hits in each bucket. The probability that two
sets match in a bucket equals their weighted Jaccard similarity.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from milepost.llm.arrays import lengths_to_indices, splitmix64

# Maps 16 random bits to a Poisson-distributed number of darts with mean one.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(num_darts)) for num_darts in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def compute_dart_minhash(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Compute one signature per set from (set id, 64-bit element, positive weight) entries.

    Generates only enough low-rank darts to fill every bucket, about `num_hashes * log(num_hashes)`.
    Sets with an unfilled bucket are retried with double the rank limit. Empty sets get infinity.
    """
    signatures = np.full((num_sets, num_hashes), np.inf)
    elements = splitmix64(elements)
    total_weights = np.bincount(set_ids, weights, num_sets)
    rank_limits = (
        num_hashes
        * (math.log(num_hashes) + 2)
        / np.where(total_weights > 0, total_weights, 1)
    )
    while len(set_ids):
        for element_idx, dart_hashes, ranks in _generate_darts(
            elements, weights, rank_limits[set_ids]
        ):
            buckets = ((dart_hashes >> np.uint64(32)).view(np.int64) * num_hashes) >> 32
            np.minimum.at(
                signatures.reshape(-1),
                set_ids[element_idx] * num_hashes + buckets,
                ranks,
            )
        needs_retry = (signatures.max(axis=1) > rank_limits)[set_ids]
        set_ids = set_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        rank_limits = rank_limits * 2
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element index, hash, rank) for all hits within the rank limits, and some beyond.

    Regions double in size along both axes. Each is tiled with unit areas shaped so that few are
    needed per element, whether it has a high weight in a large set or a low weight in a small one.
    """
    for weight_level, weight_region_idx in _iter_regions(
        weights, np.arange(len(weights))
    ):
        for rank_level, active_idx in _iter_regions(rank_limits, weight_region_idx):
            min_weight = 2.0**weight_level - 1
            min_rank = 2.0**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            scaled_weights = (weights[active_idx] - min_weight) / width
            num_cols = np.minimum(np.ceil(scaled_weights), 2**rank_level).astype(
                np.int64
            )
            num_rows = np.minimum(
                np.ceil((rank_limits[active_idx] - min_rank) * width), 2**weight_level
            )

            element_idx, row = lengths_to_indices(num_rows.astype(np.int64))
            region_key = weight_level << 56 | rank_level << 48
            strip_hashes = splitmix64(
                elements[active_idx[element_idx]] ^ (row | region_key).view(np.uint64)
            )
            strip_idx, column = lengths_to_indices(num_cols[element_idx])
            area_hashes = splitmix64(strip_hashes[strip_idx] + column.view(np.uint64))
            area_idx, dart_idx = lengths_to_indices(
                _POISSON_COUNT_TABLE[(area_hashes >> np.uint64(48)).view(np.int64)]
            )
            dart_hashes = splitmix64(area_hashes[area_idx] + dart_idx.view(np.uint64))

            strip_idx = strip_idx[area_idx]
            offsets = dart_hashes.view(np.uint32).reshape(-1, 2) / 2.0**32
            ranks = min_rank + (row[strip_idx] + offsets[:, 1]) / width
            ranks[
                column[area_idx] + offsets[:, 0]
                >= scaled_weights[element_idx][strip_idx]
            ] = np.inf
            yield active_idx[element_idx][strip_idx], splitmix64(dart_hashes), ranks


def _iter_regions(
    extents: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region level along one axis with the subset of `indices` that extend into it."""
    for level in count():
        indices = indices[extents[indices] > 2.0**level - 1]
        if not len(indices):
            return
        yield level, indices
