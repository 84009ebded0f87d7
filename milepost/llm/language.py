"""Language identification with hyperdimensional character n-gram vectors.

Each character maps to a random bipolar (+1/-1) vector. An n-gram vector is the element-wise product
(binding) of its character vectors, each rotated by position, and a text vector is the sum
(bundling) of its n-gram vectors. A language's prototype is the normalized sum of its training text
vectors, and each text is assigned the language whose prototype has the highest cosine similarity.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

import hashlib
import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import run_start_mask
from milepost.llm.tasks import (
    MEGABYTE,
    map_batches,
    split_text_batches,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)

UNDETERMINED = "und"
# Cap the number of languages because the prototypes are broadcast.
MAX_LANGUAGES = 1000
_GAP, _TEXT_END = ord(" "), 0
_SHORT_TEXT_BYTES = 48
_BATCH_ROWS = 512
_LETTERS_AT_ONCE = 1 << 21
_NGRAM_BATCH_SIZE = 1024
# Matches more consecutive combining marks than any script uses. Symbol runs also match, harmlessly.
_COMBINING_MARK_RUN_PATTERN = re.compile(r"([^\w\x00-\x7F]{32})")


@dataclass(frozen=True)
class TextVectorizer:
    """Encodes texts as vectors, ignoring case and collapsing non-letter runs to one separator."""

    dimensions: int = 2048
    gram_letters: int = 3

    def __post_init__(self):
        if self.dimensions % 8 or not 1 <= self.gram_letters <= 3:
            raise ValueError(
                "Dimensions must be a multiple of 8, and n-grams 1 to 3 letters long."
            )

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Sum the texts' n-gram vectors by group. Texts with no letters are ignored."""
        alphabet, symbols = _encode_symbols(texts)
        char_bits = np.stack([self.letter_bits(code) for code in alphabet])
        sums = np.zeros((num_groups, self.dimensions))
        text_offset = 0
        for start in range(0, len(symbols), _LETTERS_AT_ONCE):
            chunk = symbols[start : start + _LETTERS_AT_ONCE + self.gram_letters - 1]
            num_ngrams = max(len(chunk) - self.gram_letters + 1, 0)
            ngram_ids = np.zeros(num_ngrams, np.int64)
            is_valid = np.ones(num_ngrams, bool)
            for position in range(self.gram_letters):
                ngram_ids = (
                    ngram_ids * len(alphabet) + chunk[position : position + num_ngrams]
                )
                is_valid &= chunk[position : position + num_ngrams] != _TEXT_END
            text_ends = np.flatnonzero(chunk[:num_ngrams] == _TEXT_END)
            text_lengths = np.diff(text_ends, prepend=0, append=num_ngrams)
            text_indices = text_offset + np.arange(len(text_lengths))
            ngram_groups = np.repeat(
                group_ids.take(text_indices, mode="clip"), text_lengths
            )
            self._add_grams(
                sums, char_bits, (ngram_ids * num_groups + ngram_groups)[is_valid]
            )
            text_offset += len(text_ends)
        return sums

    def letter_bits(self, code: int) -> np.ndarray:
        """Return a code point's bit-packed pseudorandom vector, where a set bit encodes -1."""
        digest = hashlib.shake_128(b"letter %d" % code).digest(self.dimensions // 8)
        return np.frombuffer(digest, np.uint8)

    def _bind(self, char_bits: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Return binary n-gram vectors. A 1 encodes -1, so multiplication reduces to XOR."""
        ngram_bits = np.zeros((len(ngram_ids), char_bits.shape[1]), np.uint8)
        for position in range(self.gram_letters):
            ngram_ids, symbols = np.divmod(ngram_ids, len(char_bits))
            ngram_bits ^= np.roll(char_bits[symbols], position, axis=1)
        return np.unpackbits(ngram_bits, axis=1).astype(np.float32)

    def _add_grams(
        self, sums: np.ndarray, char_bits: np.ndarray, keys: np.ndarray
    ) -> None:
        """Add n-gram vectors to the group sums in place, encoding each distinct n-gram once.

        All sums are small integers, so the floating-point arithmetic is exact.
        """
        keys, counts = np.unique(keys, return_counts=True)
        ngram_ids, group_ids = np.divmod(keys, len(sums))
        is_run_start = run_start_mask(ngram_ids)
        unique_ngrams = ngram_ids[is_run_start]
        col_indices = np.cumsum(is_run_start) - 1
        negative_counts = np.zeros(sums.shape, np.float32)
        for start in range(0, len(unique_ngrams), _NGRAM_BATCH_SIZE):
            vectors = self._bind(
                char_bits, unique_ngrams[start : start + _NGRAM_BATCH_SIZE]
            )
            batch = slice(*np.searchsorted(col_indices, [start, start + len(vectors)]))
            count_matrix = np.zeros((len(sums), len(vectors)), np.float32)
            count_matrix[group_ids[batch], col_indices[batch] - start] = counts[batch]
            negative_counts += count_matrix @ vectors
        sums += np.bincount(group_ids, counts, len(sums))[:, None] - 2 * negative_counts


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language, sorted by language name."""

    profiler: TextVectorizer
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity threshold that random vectors rarely reach (3 standard deviations)."""
        return 3 / math.sqrt(self.profiler.dimensions)

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and cosine similarity, clipped to [0, 1]."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        vectors = self.profiler.bundle(texts, np.arange(len(texts)), len(texts))
        scores = np.round(_normalize_rows(vectors) @ self.prototypes.T, 12)
        predicted = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(vectors.any(axis=1), predicted, UNDETERMINED), scores.max(
            axis=1
        ).clip(0, 1)


def train_language_profiles(
    labelled_df: DataFrame, vectorizer: TextVectorizer = TextVectorizer()
) -> LanguageProfiles:
    """Train a prototype per `lang` from `text`, ignoring rows with a null language or no letters.

    Each task pre-aggregates to one vector per language before the shuffle, regardless of row count.
    """

    def sum_vectors_by_language(batches):
        totals = defaultdict(float)
        for batch in split_text_batches(batches, MEGABYTE, 2 * _BATCH_ROWS):
            encoded = batch["lang"].dictionary_encode()
            languages = encoded.dictionary.to_pylist()
            language_ids = encoded.indices.to_numpy()
            vectors = vectorizer.bundle(batch["text"], language_ids, len(languages))
            for language, vector in zip(languages, vectors):
                if vector.any():
                    totals[language] += vector
            _validate_language_count(len(totals))
        for language, total in totals.items():
            yield [language] * len(total), np.arange(len(total)), total.astype(np.int64)

    train_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    sums = (
        map_batches(
            train_df, sum_vectors_by_language, "lang string, dimension int, value long"
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit((MAX_LANGUAGES + 1) * vectorizer.dimensions)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    languages = tuple(sums["lang"].unique().to_pylist())
    _validate_language_count(len(languages))
    vectors = sums["value"].to_numpy().reshape(-1, vectorizer.dimensions).astype(float)
    return LanguageProfiles(vectorizer, languages, _normalize_rows(vectors))


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace `lang_pred` and `score` (0 to 1), using the full `text` as the only input.

    Texts that are null or have no letters get `und` and 0, as do all texts if the profiles are
    empty. Ties are broken by ascending language name. All rows are kept, including duplicates.
    """
    return _with_language_prediction(docs, profiles, "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Return the rows predicted to be in `languages` (default: all trained languages), unchanged.

    Rows scoring below `min_score` (default: `profiles.chance_score`) are also dropped. Short texts
    are exempt from this threshold because they score low in any language. If the profiles are
    empty and `languages` is None, only texts with no letters are dropped.
    """
    if not profiles.languages and languages is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    allowlist = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    threshold = profiles.chance_score if min_score is None else min_score
    passes_score_check = (F.col(score_col) >= threshold) | (
        F.octet_length("text") < _SHORT_TEXT_BYTES
    )
    return (
        _with_language_prediction(docs, profiles, language_col, score_col)
        .where(F.col(language_col).isin(allowlist) & passes_score_check)
        .drop(language_col, score_col)
    )


def _with_language_prediction(
    docs: DataFrame, profiles: LanguageProfiles, language: str, score: str
) -> DataFrame:
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = f"{language} string, {score} double"
    return with_computed_columns(
        docs,
        sanitize_text(),
        lambda texts: broadcast_profiles.value.identify(texts),
        schema,
        max_rows=_BATCH_ROWS,
    )


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the concatenated texts, returning sorted code points and indices into them.

    Each text is padded with a separator on both sides and terminated by `_TEXT_END`.
    """
    concatenated = "".join(
        (
            " " + _normalize_nfc(text).replace("\0", " ") + " \0"
            if any(map(str.isalpha, text))
            else "\0"
        )
        for text in texts.to_pylist()
    )
    codes = np.frombuffer(concatenated.encode("utf-32-le"), np.int32)
    unique_codes = pa.array(codes).unique().to_numpy()
    alphabet, indices = np.unique(
        [_fold_character(chr(code)) for code in unique_codes], return_inverse=True
    )
    code_to_symbol = np.zeros(unique_codes.max() + 1, np.min_scalar_type(len(alphabet)))
    code_to_symbol[unique_codes] = indices
    symbols = code_to_symbol[codes]
    return alphabet, symbols[(alphabet != _GAP)[symbols] | run_start_mask(symbols)]


def _normalize_nfc(text: str) -> str:
    """Normalize text to NFC, splitting long combining-mark runs to avoid quadratic reordering."""
    if unicodedata.is_normalized("NFC", text):
        return text
    return "".join(
        unicodedata.normalize("NFC", chunk)
        for chunk in _COMBINING_MARK_RUN_PATTERN.split(text)
    )


def _fold_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return ord(character.lower()[0])
    return _TEXT_END if character == "\0" else _GAP


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _validate_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"Column lang has more than {MAX_LANGUAGES} distinct values.")
