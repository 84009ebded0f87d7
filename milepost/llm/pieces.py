"""SentencePiece encoding with a broadcast lookup table of distinct marker-prefixed words.

If no piece has a whitespace marker after a non-marker character, no piece crosses a word boundary
and a word's token ids do not depend on context. Spark counts the words in the corpus and encodes
each repeated word once. The resulting table is broadcast and joined to each text's words by
position, so neither texts nor word occurrences are shuffled. Words missing from the table are
encoded on demand within each task.
"""

import re
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from milepost.llm.arrays import to_binary_array, to_list_array, to_utf8_buffer
from milepost.llm.chunks import MAX_CACHE_BYTES, ChunkCache, to_int_list_array
from milepost.llm.tasks import (
    MEGABYTE,
    map_batches,
    ship_package,
    split_text_batches,
    sanitize_text,
    with_computed_columns,
)
from milepost.storage.scratch import materialize

_WORD_BOUNDARY_MARKER = "▁"
_CROSS_WORD_PATTERN = re.compile(f"[^{_WORD_BOUNDARY_MARKER}]{_WORD_BOUNDARY_MARKER}")
# Each task buffers this many per-batch word counts, then pre-aggregates them before the shuffle.
_MAX_BUFFERED_COUNTS = 400_000


class SentencePieceModel:
    """A SentencePiece model that can be applied word by word."""

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.frame = (processor.bos_id(), processor.eos_id())
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        if (
            any(map(_CROSS_WORD_PATTERN.search, pieces))
            or processor.normalize("a") != f"{_WORD_BOUNDARY_MARKER}a"
        ):
            raise ValueError(
                "The model must mark word starts and have no piece that spans words."
            )

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split before each marker run; return words and per-text offsets."""
        normalised = pa.array(
            map(self.processor.normalize, texts.to_pylist()), pa.string()
        )
        data, text_offsets = to_utf8_buffer(
            pc.replace_substring(normalised, _WORD_BOUNDARY_MARKER, " ")
        )
        is_boundary = np.append(data == ord(" "), False)
        is_boundary[1:] &= ~is_boundary[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def segment(self, words: list[str]) -> pa.Array:
        """Encode words that use spaces as markers. SentencePiece re-adds the leading marker."""
        marker_only_ids = [self.processor.piece_to_id(_WORD_BOUNDARY_MARKER)]
        stripped_words = [word[1:] for word in words]
        encoded = self.processor.encode(stripped_words, num_threads=1) if words else []
        return to_int_list_array([ids or marker_only_ids for ids in encoded])

    def framed(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add BOS and EOS ids around each text's token ids."""
        ids = np.insert(
            ids, np.repeat(offsets, 2)[1:-1], np.tile(self.frame, len(offsets) - 1)
        )
        return ids, offsets + 2 * np.arange(len(offsets))

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        rows = id_lists.to_numpy(zero_copy_only=False)
        return [
            None if ids is None else self.processor.decode(ids.tolist()) or ""
            for ids in rows
        ]


def with_sentencepiece_ids(
    docs: DataFrame,
    model_file: str,
    *,
    framed: bool = True,
    packed: bool = False,
    decoded: bool = False,
    table_bytes: int = MAX_CACHE_BYTES * 3 // 4,
) -> DataFrame:
    """Add or replace `ids` and `n_tokens`, matching SentencePiece's encoding of each full `text`.

    Null text is treated as empty and gets only BOS and EOS ids. All rows are kept, including
    duplicates, and other columns pass through. The model file is read on the driver.

    Args:
        framed: Add BOS and EOS ids around each text.
        packed: Return `ids` as one binary value of little-endian 32-bit integers, not an array.
        decoded: Also add `decoded`, the text that the ids decode to.
        table_bytes: Size limit for the broadcast table, which holds the most frequent words.
    """
    model = _broadcast_model(docs, model_file)
    if framed and min(_load_model(model.value).frame) < 0:
        raise ValueError("The model has no begin or end id.")
    words_and_ids = _encode_frequent_words(docs, model, table_bytes)
    word_cache_bc = docs.sparkSession.sparkContext.broadcast(
        ChunkCache(partial(_segment_words, model.value), *words_and_ids)
    )

    def encode(texts):
        tokenizer = _load_model(model.value)
        ids, offsets = word_cache_bc.value.join(*tokenizer.marked_words(texts))
        if framed:
            ids, offsets = tokenizer.framed(ids, offsets)
        id_lists = to_list_array(ids, offsets)
        columns = [
            to_binary_array(ids.astype("<u4"), offsets) if packed else id_lists,
            np.diff(offsets),
        ]
        return [*columns, tokenizer.decode(id_lists)] if decoded else columns

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if decoded else ""
    return with_computed_columns(docs, sanitize_text(), encode, schema)


def with_decoded_text(df: DataFrame, model_file: str) -> DataFrame:
    """Add or replace `decoded`, the text decoded from the `ids` array, or null if `ids` is null."""
    ship_package(df.sparkSession)
    model = _broadcast_model(df, model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(_load_model(model.value).decode(ids), pa.string())

    return df.withColumn("decoded", decode("ids"))


def _encode_frequent_words(
    docs: DataFrame, model: Broadcast, table_bytes: int
) -> list[pa.Array]:
    """Return the words that occur more than once, or the commonest that fit, and their ids."""
    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        lambda batches: _count_words(_load_model(model.value), batches),
        "word binary, uses long",
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    repeated_words = materialize(word_counts.where("uses > 1"))

    # Each entry stores the word's bytes, at most one id per byte, and two offsets.
    max_entry_bytes = 5 * F.octet_length("word") + 8
    freq_bucket = F.floor(4 * F.log2("uses"))
    bucket_sizes = sorted(
        repeated_words.groupBy(freq_bucket).agg(F.sum(max_entry_bytes)).collect(),
        reverse=True,
    )
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in bucket_sizes]), table_bytes, side="right"
    )
    frequent_words = repeated_words.where(
        freq_bucket.isin([bucket for bucket, _ in bucket_sizes[:cutoff]])
    )

    def encode_words(words):
        return [_segment_words(model.value, words.cast(pa.string()).to_pylist())]

    encoded_words = with_computed_columns(
        frequent_words, F.col("word"), encode_words, "ids array<int>"
    )
    sorted_by_freq = encoded_words.toArrow().sort_by([("uses", "descending")])
    return [sorted_by_freq[name].combine_chunks() for name in ("word", "ids")]


def _count_words(tokenizer: SentencePieceModel, batches):
    def aggregate_counts(counts):
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return [totals[name].combine_chunks() for name in ("values", "counts_sum")]

    counts = []
    for batch in split_text_batches(batches, MEGABYTE):
        counts.append(tokenizer.marked_words(batch["text"])[0].value_counts())
        if sum(map(len, counts)) >= _MAX_BUFFERED_COUNTS:
            yield aggregate_counts(counts)
            counts = []
    if counts:
        yield aggregate_counts(counts)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    model = Path(model_file).read_bytes()
    _load_model(model)
    return df.sparkSession.sparkContext.broadcast(model)


def _segment_words(model: bytes, words: list[str]) -> pa.Array:
    return _load_model(model).segment(words)


@lru_cache(maxsize=1)
def _load_model(model: bytes) -> SentencePieceModel:
    return SentencePieceModel(model)
