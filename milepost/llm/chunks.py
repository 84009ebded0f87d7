"""A cache mapping distinct text chunks to integer lists, with vectorised lookup by index."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import from_list_array
from milepost.llm.tasks import MEGABYTE

MAX_CACHE_BYTES = 48 * MEGABYTE
to_int_list_array = partial(pa.array, type=pa.list_(pa.int32()))


class ChunkCache:
    """Caches the result of `compute_fn` per UTF-8 chunk, so repeated chunks only cost a lookup.

    When full, the cache evicts the most recently added half of its entries. Frequent chunks tend
    to appear early and are retained; evicted chunks are recomputed on demand.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.Array],
        chunks: pa.Array | None = None,
        values: pa.Array | None = None,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._work = compute_fn
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.binary()) if chunks is None else chunks
        self._values = compute_fn([]) if values is None else values

    def join(
        self, chunks: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each chunk to its values and return the flattened values with per-text offsets."""
        encoded = chunks.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)[encoded.indices.to_numpy()]
        values, value_offsets = from_list_array(self._values.take(cache_indices))
        while self._chunks.nbytes + self._values.nbytes > self._max_bytes and len(
            self._chunks
        ):
            keep_indices = np.arange(len(self._chunks) // 2)
            self._chunks, self._values = self._chunks.take(
                keep_indices
            ), self._values.take(keep_indices)
        return values, value_offsets[offsets]

    def _entries(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, computing and inserting any misses."""
        input_indices = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_values = self._work(
            unique_chunks.take(misses).cast(pa.string()).to_pylist()
        )
        self._chunks = pa.concat_arrays([self._chunks, unique_chunks.take(misses)])
        self._values = pa.concat_arrays(
            [self._values, new_values.cast(self._values.type)]
        )
        return cache_indices
