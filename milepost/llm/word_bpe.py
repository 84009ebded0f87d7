"""Encode text with a `tokenizers` definition, caching per word when its config allows it."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from milepost.llm.arrays import to_list_array, from_list_array, to_utf8_buffer
from milepost.llm.chunks import ChunkCache, to_int_list_array
from milepost.llm.words import extract_byte_runs

# Serialized pipeline config of a BPE tokenizer that lowercases text and drops whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
IS_NON_WHITESPACE_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = "\x7f"


def supports_per_word_encoding(config: dict) -> bool:
    """Return whether splitting on ASCII whitespace and encoding each word gives the same ids."""
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["normalized"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class TextEncoder:
    """Produces the same ids as `tokenizers`, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        use_word_cache = supports_per_word_encoding(json.loads(definition))
        self._table = ChunkCache(self._encode_words) if use_word_cache else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        if self._table is None:
            return from_list_array(to_int_list_array(map(self._ids, texts.to_pylist())))
        data, offsets = to_utf8_buffer(texts)
        return self._table.join(
            *extract_byte_runs(data, offsets, IS_NON_WHITESPACE_BYTE[data])
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in batches, using a rare separator token to mark word boundaries."""
        [separator_id] = self._ids(_WORD_SEPARATOR)
        encoded = [to_int_list_array([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = np.array(
                self._ids(f" {_WORD_SEPARATOR} ".join([*batch, ""])), np.int32
            )
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(batch):
                offsets = np.append(0, ends - np.arange(len(ends)))
                encoded.append(to_list_array(ids[ids != separator_id], offsets))
            else:
                encoded.append(to_int_list_array(map(self._ids, batch)))
        return pa.concat_arrays(encoded)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    # Spark allocates one core per task, so `tokenizers` must not start its own thread pool.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
