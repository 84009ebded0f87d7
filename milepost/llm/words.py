"""Word-level tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from milepost.llm.arrays import to_binary_array, lengths_to_offsets, to_utf8_buffer

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII punctuation, symbols, whitespace and control characters.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: text `i` has vocabulary ids `ids[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word, stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def tokenize_ascii(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    tokens, token_offsets = extract_byte_runs(data, offsets, _IS_WORD_BYTE[data])
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), token_offsets)


def tokenize_unicode(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and split them into runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    return tokenize_ascii(pc.utf8_lower(normalized))


def extract_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's contiguous byte runs selected by `mask`, and per-text run offsets."""
    continues_run = np.zeros(len(data) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return to_binary_array(
        data[mask], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)
