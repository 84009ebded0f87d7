"""Exact BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning it is unchanged when re-encoded on its own. The last token of a prefix is therefore the
unique token that ends there and is compatible with the last token of the prefix before it, and
the token count is that shorter prefix's count plus one. With end-of-word tokens, each position
has two entries: one for a word that continues, and one for a word truncated there.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import json
import math
import re
import unicodedata
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC, Lowercase

from milepost.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_indices,
    to_utf8_buffer,
)
from milepost.llm.chunks import ChunkCache
from milepost.llm.word_bpe import IS_NON_WHITESPACE_BYTE, supports_per_word_encoding
from milepost.llm.words import extract_byte_runs

_PAIR_CACHE_SIZE = 1 << 17
_WORD_BATCH_SIZE = 100_000
_WORDS_PER_CALL = 200
_NO_MERGE = (-1, -1, -1)
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class PieceCounter:
    """Counts the tokens in each prefix of a piece, a pre-tokenized span that merges never cross."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        eow_suffix = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._origins: dict[int, tuple[int, int, int]] = {}
        reachable = {
            token for token in vocab if len(token.removesuffix(eow_suffix)) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(*pair, rank)
            ):
                self._origins[vocab[left + right]] = (rank, *pair)
                reachable.add(left + right)
        self._agree = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        extra_code_points = count(0x100)
        byte_decoder = {
            b if b in _PRINTABLE_BYTES else next(extra_code_points): b
            for b in range(0x100)
        }
        self._inner: dict[bytes, int] = {}
        self._final: dict[bytes, int] = {} if eow_suffix else self._inner
        for token in reachable:
            token_to_id = self._final if token.endswith(eow_suffix) else self._inner
            token_bytes = (
                token.removesuffix(eow_suffix).translate(byte_decoder).encode("latin-1")
            )
            token_to_id[token_bytes] = vocab[token]

    def steps(self, pieces: list[str]) -> pa.Array:
        """Return the token count delta at each character of each piece. Deltas may be negative.

        Pieces are processed in sorted order, so each reuses the DP entries for the prefix it
        shares with the previous piece.
        """
        order = sorted(range(len(pieces)), key=pieces.__getitem__)
        deltas, prev_piece = [], b""
        last_tokens = [-1]
        counts = [0]
        truncated_counts = [0]
        for index in order:
            piece, prefix_len = pieces[index].encode(), 0
            for byte, prev_byte in zip(piece, prev_piece):
                if byte != prev_byte:
                    break
                prefix_len += 1
            del (
                last_tokens[prefix_len + 1 :],
                counts[prefix_len + 1 :],
                truncated_counts[prefix_len + 1 :],
            )
            for stop in range(prefix_len + 1, len(piece) + 1):
                truncated_counts.append(
                    counts[self._last_start(piece, last_tokens, self._final)] + 1
                )
                start = self._last_start(piece, last_tokens, self._inner)
                counts.append(counts[start] + 1)
                last_tokens.append(self._inner[piece[start:stop]])
            deltas += _to_character_deltas(piece, truncated_counts)
            prev_piece = piece
        lengths = [len(pieces[index]) for index in order]
        return to_list_array(
            np.array(deltas, np.int16), lengths_to_offsets(lengths)
        ).take(np.argsort(order))

    def _last_start(
        self, piece: bytes, last_tokens: list[int], token_to_id: dict[bytes, int]
    ) -> int:
        """Return the start offset of the last token in the shortest prefix without a DP entry."""
        stop = len(last_tokens)
        for start in range(stop - 1, 0, -1):
            token_id = token_to_id.get(piece[start:stop])
            if token_id is not None and self._agree(last_tokens[start], token_id):
                return start
        return 0

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with rank below `rank_limit` crosses the two tokens' boundary.

        Merges are undone in reverse order to find which tokens were adjacent at each step.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins.get(left, _NO_MERGE)
            right_rank, right_prefix, _ = self._origins.get(right, _NO_MERGE)
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class PrefixCounter:
    """Computes the tokenizer's token count for every prefix of a text without encoding any."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        validate_tokenizer_config(config)
        self._split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        self._pieces = ChunkCache(PieceCounter(config["model"]).steps)
        self._words = ChunkCache(self._word_steps)

    def composed(self, texts: pa.Array) -> pa.Array:
        """Apply the tokenizer's initial NFC normalisation, so that every prefix is also in NFC."""
        return pa.array(map(self._compose, texts.to_pylist()), pa.string())

    def tables(self, nfc_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token counts after 0, 1, 2... characters, and per-text offsets."""
        data, byte_offsets = to_utf8_buffer(nfc_texts)
        is_word_byte = IS_NON_WHITESPACE_BYTE[data]
        is_word_char = is_word_byte[data & 0xC0 != 0x80]
        deltas = np.zeros(len(is_word_char), np.int16)
        deltas[is_word_char] = self._words.join(
            *extract_byte_runs(data, byte_offsets, is_word_byte)
        )[0]

        offsets = lengths_to_offsets(pc.utf8_length(nfc_texts).to_numpy() + 1)
        counts = np.zeros(offsets[-1], np.int32)
        for text_idx, (start, stop) in enumerate(zip(offsets, offsets[1:])):
            np.cumsum(
                deltas[start - text_idx : stop - text_idx - 1],
                out=counts[start + 1 : stop],
            )
        return counts, offsets

    def _compose(self, text: str) -> str:
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(NFC().normalize_str, self._special.split(text)))

    def _word_steps(self, words: list[str]) -> pa.Array:
        delta_batches = [np.zeros(0, np.int16)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            text = " ".join(batch) + " "
            # A special token counts as ordinary text until its last character makes it one token.
            deltas = self._ordinary_steps(
                self._special.sub(lambda match: match[0][:-1] + " ", text)
            )
            for match in self._special.finditer(text):
                deltas[match.end() - 1] = 1 - deltas[match.start() : match.end()].sum()
            delta_batches.append(
                np.delete(deltas, np.cumsum([len(word) + 1 for word in batch]) - 1)
            )
        return to_list_array(
            np.concatenate(delta_batches),
            lengths_to_offsets([len(word) for word in words]),
        )

    def _ordinary_steps(self, text: str) -> np.ndarray:
        """Lowercase and pre-tokenize space-terminated words; return per-character count deltas."""
        lowercase = Lowercase().normalize_str
        pieces, starts, total_chars = [], [], 0
        for chunk in map(
            lowercase, re.findall(f"(?:[^ ]* ){{1,{_WORDS_PER_CALL}}}", text)
        ):
            spans = [span for _, span in self._split(chunk)]
            pieces += [chunk[start:stop] for start, stop in spans]
            starts += [total_chars + start for start, _ in spans]
            total_chars += len(chunk)
        piece_offsets = np.arange(len(pieces) + 1)
        piece_deltas, delta_offsets = self._pieces.join(
            pa.array(pieces, pa.binary()), piece_offsets
        )
        piece_idx, char_idx = lengths_to_indices(np.diff(delta_offsets))
        deltas = np.zeros(total_chars, np.int16)
        deltas[np.array(starts, np.int64)[piece_idx] + char_idx] = piece_deltas
        if total_chars == len(text):
            return deltas
        lowercase_lengths = {char: len(lowercase(char)) for char in set(text)}
        return np.add.reduceat(
            deltas,
            lengths_to_offsets([lowercase_lengths[c] for c in text])[:-1],
            dtype=np.int16,
        )


def validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    is_plain_bpe = model["type"] == "BPE" and not (
        model["continuing_subword_prefix"] or model.get("ignore_merges")
    )
    if not (is_plain_bpe and supports_per_word_encoding(config)):
        raise ValueError(
            "Prefix counts need a lower-casing BPE tokenizer that drops white space."
        )


@lru_cache(maxsize=1)
def prefix_counter(definition: str) -> PrefixCounter:
    """Return the per-process counter, whose caches are reused across tasks."""
    return PrefixCounter(definition)


def _to_character_deltas(piece: bytes, truncated_counts: list[int]) -> list[int]:
    """Convert per-byte prefix token counts to per-character deltas."""
    if piece in (b"'re", b"'ve", b"'ll"):
        # A truncated contraction splits into two pieces of one token each.
        truncated_counts = [0, 1, 2, truncated_counts[3]]
    elif not piece.isascii():
        truncated_counts = [
            n for n, byte in zip(truncated_counts, piece + b" ") if byte & 0xC0 != 0x80
        ]
    return list(map(int.__sub__, truncated_counts[1:], truncated_counts))
