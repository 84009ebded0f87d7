"""Partition a corpus into byte-balanced shards using histogram sort.

Documents are ordered by a 128-bit key. Each pass computes an exact, global histogram of the bytes
between candidate boundaries (probes), then adds finer probes wherever no candidate is close enough
to a target split. These passes read only keys and sizes. The documents are shuffled once, into
ranges finer than the shards, so that multiple tasks can process one shard.

See Kalé and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (ICPP 1993).
"""

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.arrays import to_utf8_buffer
from milepost.llm.tasks import ship_package, unique_column_name
from milepost.sizing import shuffle_partitions
from milepost.storage.scratch import materialize

_KEY_BYTES = 16
_KEY_SPACE = 1 << 8 * _KEY_BYTES
_PROBES_PER_SPLIT = 16
# Splits within a shard only balance tasks, so they may deviate by this fraction of a range.
_RANGE_TOLERANCE = 0.2


@dataclass(frozen=True)
class _Splitter:
    """A boundary key with the cumulative byte and row counts of all smaller keys."""

    key: int
    size: int
    rows: int


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    key: tuple[Column, Column] | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add or replace `size`, `shard` (zero-based) and `slot` (consecutive from 0 in key order).

    All rows and columns are preserved. Rows with equal keys, such as duplicates, get consecutive
    slots in the same shard. Shards can be empty if there are very few rows.

    Args:
        tolerance: Allowed relative deviation of a shard's byte size from the mean. If a single
            key is too large to meet it, the split is placed on the nearer side of that key.
        key: Two integer sort expressions, nulls first. Defaults to a hash of `text` followed by
            `doc_id`, which interleaves sources and keeps identical texts adjacent.
        size: Positive row weight. Defaults to the UTF-8 byte length of `text` (0 if null) plus 1.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be a shard, and the tolerance must not be negative."
        )
    ship_package(docs.sparkSession)
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
        if size is None
        else size
    )
    sort_key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "place")
    key_parts = key or (F.xxhash64("text"), F.col("doc_id"))
    keyed_df = docs.withColumns(
        {sort_key_col: F.concat(*map(_to_sortable_bytes, key_parts)), "size": size}
    )

    ranges_per_shard = -(-shuffle_partitions(docs.sparkSession) // num_shards)
    weights_df = materialize(keyed_df.select(F.col(sort_key_col).alias("key"), "size"))
    splitters = _find_splitters(weights_df, num_shards, ranges_per_shard, tolerance)
    row_offsets = np.array([0, *(splitter.rows for splitter in splitters)])
    slot_offsets = row_offsets - np.repeat(
        row_offsets[::ranges_per_shard], ranges_per_shard
    )
    slot_offset = F.from_json(F.lit(str(slot_offsets.tolist())), "array<long>")[
        F.col(range_col)
    ]

    range_row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(sort_key_col)
    )
    return (
        keyed_df.withColumn(
            range_col,
            _range_index([splitter.key for splitter in splitters], sort_key_col),
        )
        .repartitionById(num_shards * ranges_per_shard, range_col)
        .withColumn("shard", F.floor(F.col(range_col) / ranges_per_shard).cast("int"))
        .withColumn("slot", slot_offset + range_row_number - 1)
        .drop(sort_key_col, range_col)
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, tolerance: float = 0.01
) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by shard."""
    sharded_df = assign_shards(docs, num_shards, tolerance).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(folder)


def _find_splitters(
    weights_df: DataFrame, num_shards: int, ranges_per_shard: int, tolerance: float
) -> list[_Splitter]:
    """Refine probes until every range's lower bound is within tolerance or cannot be improved."""
    num_ranges = num_shards * ranges_per_shard
    probes = _evenly_spaced_probes(0, _KEY_SPACE, num_ranges)
    while buckets := _compute_histogram(weights_df, sorted(probes - {_KEY_SPACE})):
        total_size = buckets[-1][1].size
        size_offsets = [lower.size for lower, _ in buckets]
        splitters = []
        unresolved_splits = Counter()
        probes = set()
        for range_id in range(1, num_ranges):
            target = total_size * range_id / num_ranges
            is_shard_start = range_id % ranges_per_shard == 0
            max_error = total_size * (
                tolerance / 2 / num_shards
                if is_shard_start
                else _RANGE_TOLERANCE / num_ranges
            )
            lower, upper = bucket = buckets[bisect_right(size_offsets, target) - 1]
            splitters.append(
                lower if target - lower.size <= upper.size - target else upper
            )
            probes |= {lower.key, upper.key}
            if (
                abs(splitters[-1].size - target) > max_error
                and upper.key - lower.key > 1
            ):
                unresolved_splits[bucket] += 1
        if not unresolved_splits:
            return splitters
        for (lower, upper), num_splits in unresolved_splits.items():
            probes |= _evenly_spaced_probes(lower.key, upper.key, num_splits)
    return [_Splitter(0, 0, 0)] * (num_ranges - 1)


def _compute_histogram(
    weights_df: DataFrame, probes: list[int]
) -> list[tuple[_Splitter, _Splitter]]:
    """Bucket keys by probe and return each non-empty bucket's tightest bounds, in key order."""
    histogram_df = (
        weights_df.withColumn("cell", _range_index(probes, "key"))
        .groupBy("cell")
        .agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
    )
    buckets, upper = [], _Splitter(0, 0, 0)
    for _, min_key, max_key, size, num_rows in sorted(histogram_df.collect()):
        lower = _Splitter(int.from_bytes(min_key), upper.size, upper.rows)
        upper = _Splitter(
            int.from_bytes(max_key) + 1, lower.size + size, lower.rows + num_rows
        )
        buckets.append((lower, upper))
    return buckets


def _evenly_spaced_probes(low: int, high: int, num_splits: int) -> set[int]:
    num_steps = _PROBES_PER_SPLIT * num_splits
    return {low + (high - low) * step // num_steps for step in range(1, num_steps)}


def _range_index(boundaries: list[int], key_col: str) -> Column:
    """Return each key's range index: the number of boundaries less than or equal to it."""
    valid_boundaries = sorted(
        boundary for boundary in boundaries if boundary < _KEY_SPACE
    )
    boundary_bytes = np.array(
        [boundary.to_bytes(_KEY_BYTES) for boundary in valid_boundaries],
        f"S{_KEY_BYTES}",
    )

    @F.arrow_udf("int")
    def search_boundaries(keys: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            boundary_bytes,
            to_utf8_buffer(keys)[0].view(boundary_bytes.dtype),
            side="right",
        )
        return pa.array(indices, pa.int32())

    return search_boundaries(key_col)


def _to_sortable_bytes(number: Column) -> Column:
    """Encode a signed integer as eight bytes, preserving sort order."""
    min_long = F.lit(-(1 << 63))
    unsigned = F.coalesce(number.cast("long"), min_long).bitwiseXOR(min_long)
    return F.unhex(F.lpad(F.hex(unsigned), 16, "0"))
