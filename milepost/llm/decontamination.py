"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array over each shard's words and
binary-searches it for every suffix of the benchmark. Words are compared exactly, never by hash,
and the corpus is not shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_indices,
    run_start_mask,
)
from milepost.llm.suffix_array import PatternSearch, SuffixArray
from milepost.llm.tasks import (
    MEGABYTE,
    map_batches,
    split_text_batches,
    unique_column_name,
    sanitize_text,
    with_computed_columns,
)
from milepost.llm.words import TokenizedTexts, tokenize_ascii
from milepost.operators.frames import union_all
from milepost.storage.scratch import materialize

NGRAM_SIZE = 13
MIN_OVERLAP_PERCENT = 5
# A benchmark is broadcast in blocks of about this size; each block takes a pass over the corpus.
BLOCK_BYTES = 16 * MEGABYTE
_SHARD_BYTES = 2 * MEGABYTE
# Sentinels outside the word id range. _BREAK marks the end of an item or a word missing from the
# shard, _LAST the end of all items, and _NOT_HIT an unmatched word in the shard.
_BREAK, _LAST, _NOT_HIT = -1, -2, -3
_SPANS_SCHEMA = "array<struct<item_id: string, start: long, stop: long>>"
_OVERLAP_SCHEMA = f"struct<n_words: long, longest_match: long, spans: {_SPANS_SCHEMA}>"


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    min_percent: float = MIN_OVERLAP_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add overlap metrics between each document's `text` and the benchmark (`item_id`, `text`).

    A benchmark n-gram is `window` consecutive words of an item, or the whole item if shorter. A
    document word is a hit if it is part of a matching n-gram. Adds or replaces these columns:

    * `n_words` and `n_hit`;
    * `spans`: the word ranges `[start, stop)` covered by each item's n-grams;
    * `longest_match`: the word count of the longest exact match containing an n-gram, or 0;
    * `contaminated`: true if there are hits and they make up at least `min_percent` of the words.

    Null texts on either side and empty benchmarks produce no matches. Each row is evaluated
    independently and in full, regardless of its length or id. Items can also be any length, and
    duplicate items count once.
    """
    overlap_col = unique_column_name(docs, "overlap")
    overlap = F.col(overlap_col)
    columns = {
        "n_words": overlap["n_words"],
        "n_hit": _count_covered_words(overlap["spans"]),
        "spans": F.array_sort(F.array_distinct(overlap["spans"])),
        "longest_match": overlap["longest_match"],
        "contaminated": _is_contaminated(overlap, min_percent),
    }
    overlap_df = _with_overlap(docs, benchmark, overlap_col, window, block_bytes)
    return overlap_df.withColumns(columns).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    min_percent: float = MIN_OVERLAP_PERCENT,
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, leaving the rest unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = _with_overlap(docs, benchmark, overlap_col, window, BLOCK_BYTES)
    return overlap_df.where(~_is_contaminated(F.col(overlap_col), min_percent)).drop(
        overlap_col
    )


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the longest exact corpus match for every suffix of every benchmark item.

    Columns: `item_id`, `item_start`, `length`, `doc_id` and `doc_start`, with offsets and lengths
    in words. Ties are broken by lowest `doc_id`, then lowest offset. Suffixes whose first word is
    not in the corpus are omitted. Documents with a null id cannot be located and are skipped.
    """
    valid_docs = docs.where(F.isnotnull("doc_id")).select(
        "doc_id", sanitize_text().alias("text")
    )
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    shard_matches = union_all(
        map_batches(valid_docs, partial(_find_longest_matches_by_shard, block), schema)
        for block in _blocks(benchmark, BLOCK_BYTES)
    )
    best_match = F.min(F.struct(-F.col("length"), "doc_id", "doc_start", "length"))
    return (
        shard_matches.groupBy("item_id", "item_start")
        .agg(best_match.alias("best"))
        .select("item_id", "item_start", "best.length", "best.doc_id", "best.doc_start")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        stop = F.greatest(acc["stop"], span["stop"])
        new_words = stop - F.greatest(acc["stop"], span["start"])
        return F.struct((acc["words"] + new_words).alias("words"), stop.alias("stop"))

    zero = F.lit(0).cast("long")
    sorted_spans = F.sort_array(
        F.transform(spans, lambda span: span.dropFields("item_id"))
    )
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("words"), zero.alias("stop")), add_span
    )["words"]


def _is_contaminated(overlap: Column, min_percent: float) -> Column:
    hit_count = _count_covered_words(overlap["spans"])
    return (hit_count > 0) & (hit_count * 100 >= overlap["n_words"] * min_percent)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition the benchmark into blocks and broadcast each one's ids and tokens in turn."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_idx in range(num_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        table = items.where(in_block).distinct().toArrow()
        ids, texts = (column.combine_chunks() for column in table.columns)
        yield benchmark.sparkSession.sparkContext.broadcast(
            (ids, tokenize_ascii(texts))
        )


def _with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column with the overlap results merged across all benchmark blocks."""
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def with_block_overlap(df: DataFrame, block: Broadcast, column: str) -> DataFrame:
        compute = partial(_compute_overlaps, block, window)
        return with_computed_columns(
            df, sanitize_text(), compute, f"{column} {_OVERLAP_SCHEMA}", _SHARD_BYTES
        )

    blocks = _blocks(benchmark, block_bytes)
    docs = with_block_overlap(docs, next(blocks), output_col)
    temp_col = unique_column_name(docs, "further")
    old, new = F.col(output_col), F.col(temp_col)
    for block in blocks:
        merged = old.withField("spans", F.concat(old["spans"], new["spans"])).withField(
            "longest_match", F.greatest(old["longest_match"], new["longest_match"])
        )
        docs = (
            with_block_overlap(materialize(docs), block, temp_col)
            .withColumn(output_col, merged)
            .drop(temp_col)
        )
    return docs


class _ShardIndex:
    """Suffix array over a shard's concatenated word ids, queried with every item suffix.

    Each document ends with a unique terminator. `longest` holds one match per item word.
    """

    def __init__(self, texts: pa.Array, items: TokenizedTexts):
        self.words = words = tokenize_ascii(texts)
        self.bounds = lengths_to_offsets(words.counts + 1)
        terminators = len(words.vocabulary) + np.arange(len(texts))
        token_ids = np.insert(words.ids.astype(np.int64), words.bounds[1:], terminators)
        self.suffixes = SuffixArray(token_ids, items.counts.max(initial=0))

        shard_word_ids = (
            pc.index_in(items.vocabulary, words.vocabulary).fill_null(_BREAK).to_numpy()
        )
        self._items = items
        self._starts = np.arange(len(items.ids)) + items.owners
        self._patterns = np.insert(shard_word_ids[items.ids], items.bounds[1:], _BREAK)
        self._search = PatternSearch(self.suffixes, self._patterns)
        self.longest = self._search.longest(self._starts)

    def occurrences(self, ngram_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and position of each n-gram match, given per-item n-gram sizes."""
        word_to_item = self._items.owners
        num_suffixes = len(self.suffixes.order)
        has_match = self.longest.lengths >= ngram_sizes[word_to_item]
        item_idx = word_to_item[has_match]
        _, low, high = self._search.longest(
            self._starts[has_match], ngram_sizes[item_idx]
        )
        item_idx, rank = np.divmod(
            _expand_distinct_ranges(item_idx * num_suffixes + low, high - low),
            num_suffixes,
        )
        return item_idx, self.suffixes.order[rank]

    def match_lengths(
        self, item_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match with any item from each occurrence's start.

        This reverses the search: matched shard words are looked up in the items that matched.
        """
        token_ids = self.suffixes.text
        counts = self._items.counts
        has_match = np.bincount(item_idx, minlength=len(counts)) > 0
        item_suffixes = SuffixArray(
            np.append(self._patterns[np.repeat(has_match, counts + 1)], _LAST)
        )
        start_counts, stop_counts = (
            np.bincount(offsets, minlength=len(token_ids)) for offsets in (start, stop)
        )
        hit_words = np.where(
            np.cumsum(start_counts - stop_counts) > 0, token_ids, _NOT_HIT
        )
        search_positions = np.flatnonzero((hit_words != _NOT_HIT) | (stop_counts > 0))
        search = PatternSearch(item_suffixes, hit_words[search_positions])
        return search.longest(np.searchsorted(search_positions, start)).lengths

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard positions to document indices and word offsets within each document."""
        doc_idx = np.searchsorted(self.bounds, positions, side="right") - 1
        return doc_idx, positions - self.bounds[doc_idx]


def _compute_overlaps(block: Broadcast, window: int, texts: pa.Array) -> list[pa.Array]:
    item_ids, items = block.value
    shard = _ShardIndex(texts, items)
    ngram_sizes = np.minimum(items.counts, window)
    item_idx, start = shard.occurrences(ngram_sizes)
    lengths = shard.match_lengths(item_idx, start, start + ngram_sizes[item_idx])
    # A match shorter than `window` only counts if it is an entire item.
    lengths = np.where(lengths >= window, lengths, ngram_sizes[item_idx])
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, shard.locate(start)[0], lengths)
    spans = _merge_spans(shard, item_ids, item_idx, start, ngram_sizes)
    field_names = ["n_words", "longest_match", "spans"]
    return [
        pa.StructArray.from_arrays(
            [shard.words.counts, max_lengths, spans], field_names
        )
    ]


def _expand_distinct_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Deduplicate ranges and expand them to their values. Ranges must be equal or disjoint."""
    starts, first_idx = np.unique(starts, return_index=True)
    range_idx, offsets = lengths_to_indices(lengths[first_idx])
    return starts[range_idx] + offsets


def _merge_spans(
    shard: _ShardIndex, item_ids: pa.Array, item_idx, start, ngram_sizes
) -> pa.Array:
    """Merge each item's overlapping matches into spans, grouped by document."""
    item_order = np.lexsort((start, item_idx))
    item_idx = item_idx[item_order]
    start = start[item_order]
    stop = start + ngram_sizes[item_idx]
    is_span_start = run_start_mask(item_idx) | (start > np.roll(stop, 1))
    item_idx = item_idx[is_span_start]
    start = start[is_span_start]
    stop = stop[np.roll(is_span_start, -1)]

    start_order = np.argsort(start)
    doc_idx, offsets = shard.locate(start[start_order])
    columns = [
        item_ids.take(item_idx[start_order]),
        offsets,
        offsets + (stop - start)[start_order],
    ]
    spans = pa.StructArray.from_arrays(columns, ["item_id", "start", "stop"])
    return to_list_array(spans, np.searchsorted(doc_idx, np.arange(len(shard.bounds))))


def _find_longest_matches_by_shard(block: Broadcast, batches):
    item_ids, items = block.value
    word_to_item, item_start = lengths_to_indices(items.counts)
    for batch in split_text_batches(batches, _SHARD_BYTES):
        batch = batch.sort_by("doc_id")
        shard = _ShardIndex(batch["text"], items)
        lengths = shard.longest.lengths
        ranges = np.stack(shard.longest[1:], axis=1)
        matched = np.flatnonzero(lengths)
        unique_ranges, range_idx = np.unique(
            ranges[matched], axis=0, return_inverse=True
        )
        first_positions = np.array(
            [shard.suffixes.order[low:high].min() for low, high in unique_ranges], int
        )
        doc_idx, offsets = shard.locate(first_positions[range_idx])
        doc_ids = batch["doc_id"].take(doc_idx)
        yield item_ids.take(word_to_item[matched]), item_start[matched], lengths[
            matched
        ], doc_ids, offsets
