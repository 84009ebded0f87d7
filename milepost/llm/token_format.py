"""Token file format: a sequence of segments containing token ids packed with Simple-8b.

Each segment holds consecutive documents and can be read independently. All fields are 64-bit
little-endian.

| Field | Count | Meaning |
| --- | --- | --- |
| magic | 1 | the bytes `MILES8B1` |
| size, checksum | 2 | length in bytes and CRC-32 of the rest of the segment |
| block size, blocks, documents, null count | 4 | documents with a null id come first |
| document ids | documents | |
| document offsets | documents + 1 | in tokens |
| block offsets | blocks + 1 | in words |
| words | the last block offset | |
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from milepost.llm import simple8b

BLOCK_SIZE = 1024
_MAGIC = b"MILES8B1"
_PREAMBLE = struct.Struct("<8sQQ")


@dataclass(frozen=True)
class TokenSegment:
    """In-memory representation of one token file segment."""

    block_size: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    block_offsets: np.ndarray
    words: np.ndarray

    @classmethod
    def pack(
        cls,
        doc_ids: pa.Array,
        token_ids: np.ndarray,
        doc_offsets: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ) -> "TokenSegment":
        """Pack tokenized documents into a segment. Documents with a null id must come first."""
        words, block_offsets = simple8b.encode(token_ids, block_size)
        return cls(block_size, doc_ids, doc_offsets, block_offsets, words)

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenSegment":
        body = memoryview(content)[_PREAMBLE.size :]
        if content[: _PREAMBLE.size] != _PREAMBLE.pack(
            _MAGIC, len(body), zlib.crc32(body)
        ):
            raise ValueError("This is no token segment, or it is damaged.")
        fields = np.frombuffer(body, "<i8")
        block_size, num_blocks, num_docs, null_count = fields[:4].tolist()
        section_offsets = np.cumsum([num_docs, num_docs + 1, num_blocks + 1])
        doc_ids, doc_offsets, block_offsets, words = np.split(
            fields[4:], section_offsets
        )
        doc_ids = pa.array(doc_ids, mask=np.arange(num_docs) < null_count)
        return cls(block_size, doc_ids, doc_offsets, block_offsets, words.view("<u8"))

    def to_bytes(self) -> bytes:
        sections = [
            [self.block_size, len(self.block_offsets) - 1],
            [len(self.doc_ids), self.doc_ids.null_count],
            self.doc_ids.fill_null(0).to_numpy(),
            self.doc_offsets,
            self.block_offsets,
            self.words.view(np.int64),
        ]
        body = np.concatenate(sections, dtype="<i8").tobytes()
        return _PREAMBLE.pack(_MAGIC, len(body), zlib.crc32(body)) + body

    def ids(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decoding only the overlapping blocks."""
        stop = self.doc_offsets[-1] if stop is None else stop
        start_block = start // self.block_size
        stop_block = -(-stop // self.block_size)
        decoded = simple8b.decode(
            self.words[self.block_offsets[start_block] : self.block_offsets[stop_block]]
        )
        return decoded[
            start - start_block * self.block_size : stop - start_block * self.block_size
        ]


def read_segments(file: BinaryIO) -> Iterator[TokenSegment]:
    """Read a token file's segments sequentially from the start, e.g. in a non-Spark data loader."""
    while preamble := file.read(_PREAMBLE.size):
        _, size, _ = _PREAMBLE.unpack(preamble)
        yield TokenSegment.from_bytes(preamble + file.read(size))
