"""Ranking, deduplication and row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.operators.frames import create_literal_df
from milepost.operators.sieve import Sieve, should_use_bloom_filter
from milepost.operators.skew import find_hot_keys
from milepost.storage.scratch import materialize


def window_by_key(*key: Column | str) -> WindowSpec:
    """Return a window partitioned by the key's hash followed by the key.

    Spark's sort only compares full rows when the first eight bytes of the first column are equal.
    Ids often share a prefix but their hashes do not, so this makes the sort significantly faster.
    """
    return Window.partitionBy(F.xxhash64(*key), *key)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark also applies the limit map-side, so even a heavily skewed key shuffles only `n` rows
    per task.
    """
    row_number = F.row_number().over(window_by_key(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def prune_and_repartition(
    rows: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    is_hot: Column | None,
) -> DataFrame:
    """Repartition rows for `first_per_key`, deduplicating only hot keys before the shuffle.

    Sorting the other keys before the shuffle would drop few rows and would separate rows from the
    same load, which compress much better when adjacent.

    Args:
        is_hot: The result of `find_hot_keys` for the key or a subset of its columns.
    """
    if is_hot is not None:
        rows = first_per_key(rows.where(is_hot), key, order_by).unionByName(
            rows.where(~is_hot)
        )
    return rows.repartition(*key)


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, without sorting or shuffling rows with a unique key.

    Large inputs are scanned several times and should be materialized.
    """
    if not should_use_bloom_filter(rows):
        return first_per_key(rows, key, order_by)
    candidates_df, unique_df = Sieve.of_repeated(rows, key).split(rows, key)
    pruned_df = prune_and_repartition(
        candidates_df, key, order_by, find_hot_keys(rows, key)
    )
    return first_per_key(pruned_df, key, order_by).unionByName(unique_df)


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global row number starting at 1, without moving all rows to a single partition.

    Rows are sorted globally and materialized with their position in each partition. Only one
    summary row per partition is collected, to compute the partition offsets.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        sorted_df.groupBy("_partition")
        .agg(F.min("_place"), F.count("*").alias("size"))
        .collect()
    )
    starts = accumulate((partition.size for partition in partitions), initial=1)
    offsets_df = create_literal_df(
        rows.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partitions, starts)
        ],
        "_partition int, _shift long",
    )
    return sorted_df.join(F.broadcast(offsets_df), "_partition").select(
        *rows.columns, (F.col("_place") + F.col("_shift")).alias(name)
    )
