"""Weighted sets of word shingles for a batch of texts.

Each text has a set of shingles weighted by frequency. If any shingle repeats, the text also gets a
set with unit weights, so that its most repeated line does not determine similarity on its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_indices,
    splitmix64,
    run_start_mask,
)
from milepost.llm.darts import compute_dart_minhash
from milepost.llm.words import tokenize_unicode


@dataclass(frozen=True)
class Shingles:
    """Flattened shingle sets, ordered by set id. Text `i` maps to sets `2 * i` and `2 * i + 1`."""

    sets: int
    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Extract shingles of `shingle_size` words. A shorter text yields one, if it has words."""
        text_indices, hashes, counts = _count_shingles(texts, shingle_size)
        has_repeats = (np.bincount(text_indices, counts > 1) > 0)[text_indices]
        set_ids = np.concatenate([2 * text_indices, 2 * text_indices[has_repeats] + 1])
        hashes = np.concatenate([hashes, hashes[has_repeats]])
        weights = np.concatenate([counts, np.ones_like(counts[has_repeats])])
        order = np.argsort(set_ids, kind="stable")
        return cls(2 * len(texts), set_ids[order], hashes[order], weights[order])

    def band_keys(self, num_bands: int, rows_per_band: int) -> pa.Array:
        """Return each text's LSH keys, one per band of each of its MinHash signatures."""
        signatures = compute_dart_minhash(
            self.owners, self.hashes, self.weights, self.sets, num_bands * rows_per_band
        )
        is_nonempty = np.isfinite(signatures[:, 0])
        keys = np.arange(num_bands, dtype=np.uint64)
        for row in np.split(
            signatures[is_nonempty].view(np.uint64), rows_per_band, axis=1
        ):
            keys = splitmix64(keys ^ row)
        return to_list_array(
            keys.view(np.int64).ravel(),
            lengths_to_offsets(is_nonempty * num_bands)[::2],
        )

    def units(self) -> pa.Array:
        """Return each text's sets, expanded to one hash per unit of weight.

        The Jaccard similarity of two expanded sets equals the weighted Jaccard of the originals.
        """
        shingle_indices, occurrence_indices = lengths_to_indices(self.weights)
        unit_hashes = splitmix64(
            self.hashes[shingle_indices] + occurrence_indices.view(np.uint64)
        ).view(np.int64)
        sizes = np.bincount(self.owners[shingle_indices], minlength=self.sets)
        return to_list_array(
            to_list_array(unit_hashes, lengths_to_offsets(sizes[sizes > 0])),
            lengths_to_offsets(sizes > 0)[::2],
        )


def _count_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle in each text."""
    words = tokenize_unicode(texts)
    # Zero padding fills out short texts and prevents shingles from crossing text boundaries.
    text_offsets = lengths_to_offsets(words.counts + shingle_size)
    padded_hashes = np.zeros(text_offsets[-1], np.uint64)
    padded_hashes[np.arange(len(words.ids)) + words.owners * shingle_size] = (
        words.vocabulary_hashes()[words.ids]
    )

    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_indices, positions = lengths_to_indices(shingle_counts)
    shingle_starts = text_offsets[text_indices] + positions
    hashes = np.zeros(len(text_indices), np.uint64)
    for offset in range(shingle_size):
        hashes = splitmix64(hashes ^ padded_hashes[shingle_starts + offset])
    for text_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1]):
        text_hashes.sort()
    run_starts = np.flatnonzero(run_start_mask(hashes) | (positions == 0))
    return (
        text_indices[run_starts],
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
    )
