"""Simple-8b codec, which packs as many unsigned integers as possible into each 64-bit word.

A word's top 4 bits select the layout of its 60-bit payload. Values are packed in word-aligned
blocks, so each block can be decoded independently given its offset.

Values wider than 60 bits are escaped. The top 4 bits go in a word with selector 0, which otherwise
encodes a run of zeros and has no payload. The remaining bits follow in a word with selector 15.

See Anh and Moffat, "Index Compression Using 64-Bit Words" (2010).
"""

import numpy as np

from milepost.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
_VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_BITS_PER_VALUE = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)
_SINGLE_VALUE_SELECTOR = 15
_PAYLOAD_BITS = np.uint64(60)
_PAYLOAD_MASK = np.uint64((1 << 60) - 1)
_UNPACKABLE_WIDTH = 255


def encode(values: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed words and block offsets. The last offset is the total word count."""
    values = values.astype(np.uint64)
    selectors = _choose_selectors(values, block_size)
    starts = _find_word_starts(selectors, block_size)
    selectors = selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(_VALUES_PER_WORD[selector]):
            payload |= values[value_offsets + slot] << np.uint64(
                slot * int(_BITS_PER_VALUE[selector])
            )
        words[word_indices] |= payload & _PAYLOAD_MASK

    high_bits = values[starts] >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(high_bits)
    words = np.insert(words, escape_indices, high_bits[escape_indices])
    starts = np.insert(starts, escape_indices, starts[escape_indices])
    return words, np.searchsorted(
        starts, np.arange(0, len(values) + block_size, block_size)
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode any number of complete blocks, vectorized over words with the same selector."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    payloads = words & _PAYLOAD_MASK
    is_escape = (selectors == 0) & (payloads > 0)
    starts = lengths_to_offsets(np.where(is_escape, 0, _VALUES_PER_WORD[selectors]))
    values = np.zeros(starts[-1], np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = payloads[word_indices]
        bits = int(_BITS_PER_VALUE[selector])
        for slot in range(_VALUES_PER_WORD[selector]):
            values[value_offsets + slot] = payload >> np.uint64(
                slot * bits
            ) & np.uint64((1 << bits) - 1)
    values[starts[:-1][is_escape]] |= payloads[is_escape] << _PAYLOAD_BITS
    return values


def _choose_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    bit_widths = np.full(
        -(-len(values) // block_size) * block_size, _UNPACKABLE_WIDTH, np.uint8
    )
    bit_widths[: len(values)] = np.frexp(values.astype(float))[1]
    max_widths = bit_widths = bit_widths.reshape(-1, block_size)
    selectors = np.full(bit_widths.shape, _SINGLE_VALUE_SELECTOR, np.uint8)
    window_size = 1
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        # The window size at most doubles per step, so two overlapping windows cover the next one.
        shift = _VALUES_PER_WORD[selector] - window_size
        window_size = _VALUES_PER_WORD[selector]
        max_widths = np.maximum(max_widths[:, :-shift], max_widths[:, shift:])
        fits = max_widths <= _BITS_PER_VALUE[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks one word per iteration."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), block_size)
    while len(positions):
        is_start[positions] = True
        positions = positions + _VALUES_PER_WORD[selectors[positions]]
        positions = positions[
            (positions % block_size > 0) & (positions < len(selectors))
        ]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray):
    """Yield `(selector, word_indices)` for each selector in use that has a payload."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(_BITS_PER_VALUE)) * _BITS_PER_VALUE
    ):
        yield selector, np.flatnonzero(selectors == selector)
