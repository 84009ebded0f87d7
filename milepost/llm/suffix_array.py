"""A suffix array over integer symbols, with vectorized binary search for multiple patterns.

Prefix doubling ranks every substring of length 1, 2, 4 and so on. Storing those ranks allows whole
substrings to be compared exactly in one step, so a match of any length takes a logarithmic number
of binary searches, however repetitive the text and patterns are.

See Manber and Myers, "Suffix Arrays: A New Method for On-Line String Searches" (1993).
"""

from typing import NamedTuple

import numpy as np

from milepost.llm.arrays import run_start_mask

_NOT_FOUND = -1


class Matches(NamedTuple):
    """Each pattern's match length and its range `[low, high)` of matching suffixes in `order`."""

    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The suffixes of a text in sorted order. The text must end with a unique sentinel symbol.

    Args:
        max_pattern_length: Maximum match length. Ranks of longer substrings are not stored.
    """

    def __init__(self, text: np.ndarray, max_pattern_length: float = np.inf):
        self.text = text
        self.order, self._ranks = _sort_suffixes(text, max_pattern_length)

    def narrow(self, matches: Matches, level: int, ranks: np.ndarray) -> Matches:
        """Extend each match by the ranked substring of length `2 ** level`; ranges may be empty."""
        rank_table = self._ranks[min(level, len(self._ranks) - 1)]
        low = self._first_from(rank_table, ranks, matches)
        high = self._first_from(rank_table, ranks + 1, matches._replace(low=low))
        return Matches(matches.lengths + (1 << level), low, high)

    def _first_from(
        self, rank_table: np.ndarray, ranks: np.ndarray, matches: Matches
    ) -> np.ndarray:
        """Find the first suffix in each range whose next substring has at least the given rank."""
        low = matches.low.copy()
        high = matches.high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_before = (
                rank_table[self.order[middle] + matches.lengths[pending]]
                < ranks[pending]
            )
            low[pending[is_before]] = middle[is_before] + 1
            high[pending[~is_before]] = middle[~is_before]
            pending = pending[low[pending] < high[pending]]
        return low


class PatternSearch:
    """Matches suffixes of concatenated patterns, each ending in a sentinel absent from the text."""

    def __init__(self, suffix_array: SuffixArray, patterns: np.ndarray):
        self._suffixes = suffix_array
        # Per level, the rank in the text of the substring starting at each pattern position.
        self._ranks: list[np.ndarray] = []
        first_symbols = suffix_array.text[suffix_array.order]
        positions = np.arange(len(patterns))
        low, high = (
            np.searchsorted(first_symbols, patterns, side) for side in ("left", "right")
        )
        matches = Matches(np.ones_like(positions), low, high)
        while (has_match := matches.low < matches.high).any():
            level = len(self._ranks)
            ranks = np.full(len(patterns), _NOT_FOUND, np.int32)
            positions = positions[has_match]
            matches = _pick(matches, has_match)
            ranks[positions] = matches.low
            self._ranks.append(ranks)
            next_ranks = ranks[positions + (1 << level)]
            can_extend = next_ranks != _NOT_FOUND
            positions = positions[can_extend]
            matches = suffix_array.narrow(
                _pick(matches, can_extend), level, next_ranks[can_extend]
            )

    def longest(
        self, starts: np.ndarray, max_lengths: np.ndarray | float = np.inf
    ) -> Matches:
        """Return the longest match at each position in `starts`, capped at `max_lengths`."""
        best = Matches(
            *(np.full_like(starts, n) for n in (0, 0, len(self._suffixes.order)))
        )
        for level in reversed(range(len(self._ranks))):
            next_ranks = self._ranks[level][starts + best.lengths]
            within_limit = best.lengths + (1 << level) <= max_lengths
            candidates = np.flatnonzero((next_ranks != _NOT_FOUND) & within_limit)
            extended = self._suffixes.narrow(
                _pick(best, candidates), level, next_ranks[candidates]
            )
            has_match = extended.low < extended.high
            for best_field, extended_field in zip(best, extended):
                best_field[candidates[has_match]] = extended_field[has_match]
        return best


def _pick(matches: Matches, selection: np.ndarray) -> Matches:
    return Matches(*(field[selection] for field in matches))


def _sort_suffixes(
    text: np.ndarray, max_pattern_length: float
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied.

    Also returns per-pass rank tables. A rank is the first sorted position with the same prefix.
    """
    size = len(text)
    order = np.arange(size)
    ranks = np.zeros(size, np.int64)
    rank_tables = []
    tied = np.arange(size)
    keys = text
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_group_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        if prefix_length <= max_pattern_length:
            rank_tables.append(ranks.astype(np.int32))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order, rank_tables
