"""Skew-tolerant joins using hot key detection and salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.sizing import (
    fits_broadcast,
    fits_hash_join,
    hot_key_threshold,
    shuffle_partitions,
)

# Several splits per partition keep partitions balanced. A key is hot if it exceeds one split.
_SPLITS_PER_PARTITION = 4
# Only this many of the largest keys are treated as hot; adaptive execution handles milder skew.
_MAX_HOT_KEYS = 1000
# This many counters keep the sketch's error below 0.05% of the total row count.
_SKETCH_COUNTERS = 6000
# Above this limit, sketches are merged in two stages so that no single task receives them all.
_SKETCHES_PER_MERGE = 256


def frequent_values(df: DataFrame, value: Column, most: int) -> DataFrame:
    """Estimate the top `most` values by frequency in one pass, shuffling a small sketch per core.

    Returns `item`, its estimated `count` and the exact `total` of non-null values.
    """
    spark = df.sparkSession
    num_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    items_df = (
        df.select(value.alias("item"))
        .where(F.col("item").isNotNull())
        .coalesce(num_tasks)
    )

    def build_sketch_aggs(k: int) -> list[Column]:
        top_k = F.expr(f"approx_top_k(item, {k}, {_SKETCH_COUNTERS})")
        return [top_k.alias("top"), F.count("*").alias("total")]

    if num_tasks <= _SKETCHES_PER_MERGE:
        return items_df.agg(*build_sketch_aggs(most)).select(F.inline("top"), "total")
    return (
        items_df.withColumn(
            "group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("group")
        .agg(*build_sketch_aggs(_SKETCH_COUNTERS))
        .agg(
            F.flatten(F.collect_list("top")).alias("top"), F.sum("total").alias("total")
        )
        .select(F.inline("top"), "total")
        .groupBy("item")
        .agg(F.sum("count").alias("count"), F.max("total").alias("total"))
        .orderBy(F.desc("count"), "item")
        .limit(most)
    )


def find_hot_keys(df: DataFrame, key: Sequence[Column | str]) -> Column | None:
    """Return a condition matching keys too large for one task, or None if there are none.

    Scans the key columns once. The result only affects how work is distributed, never the output.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*key)
    max_keys = min(_pieces(df), _MAX_HOT_KEYS)
    min_rows = F.greatest(F.col("total") / max_keys, F.lit(hot_key_threshold(spark)))
    hot_keys_df = frequent_values(df, key_hash, max_keys).where(
        F.col("count") >= min_rows
    )
    hot_hashes = [row.item for row in hot_keys_df.collect()]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def lookup(
    df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a dimension with one row per key; `how` is inner, left, semi or anti.

    A dimension within the session's broadcast threshold is broadcast. A larger one uses a shuffle
    join in which each hot key is salted across all partitions, and only the dimension rows for
    those keys are replicated.

    Args:
        drawn_from: The source of `df` before an expensive filter. If given, hot keys are detected
            on it instead, which only requires scanning the key columns.
    """
    key = _as_list(on)
    if fits_broadcast(dimension_df):
        return df.join(F.broadcast(dimension_df), key, how)

    # A shuffle hash join avoids a sort, but the hint would prevent Spark from broadcasting the
    # dimension if column pruning later makes it small enough.
    if fits_hash_join(dimension_df) and not fits_broadcast(dimension_df.select(key)):
        dimension_df = dimension_df.hint("shuffle_hash")
    is_hot = find_hot_keys(df if drawn_from is None else drawn_from, key)
    if is_hot is None:
        return df.join(dimension_df, key, how)

    num_salts = F.when(is_hot, _pieces(df)).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(_deterministic_salt(df, key), num_salts))
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def flag_matches(
    df: DataFrame, dimension_df: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add boolean column `flag_col` indicating whether the row's key exists in the dimension."""
    keys_df = dimension_df.select(*_as_list(on), F.lit(True).alias(flag_col))
    return lookup(df, keys_df, on, "left").withColumn(flag_col, F.isnotnull(flag_col))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` with a null-safe semi join against the distinct keys in `keys_df`."""
    key = F.struct(*keys_df.columns).alias("_key")
    return lookup(df.select("*", key), keys_df.select(key), "_key", "semi").drop("_key")


def _pieces(df: DataFrame) -> int:
    return _SPLITS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _deterministic_salt(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a hash-based salt that, unlike a random one, is stable across task retries.

    The first non-key column spreads rows within an input partition, and the partition id spreads
    identical rows from different partitions. Hashing every column would prevent column pruning.
    """
    non_key_cols = [column for column in df.columns if column not in key]
    return F.hash(F.spark_partition_id(), *non_key_cols[:1])


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
