"""Size estimates, and the session settings that pick between small-data and large-data plans."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

HOT_KEY_ROWS = "spark.milepost.hotKeyRows"
SMALL_TABLE_BYTES = "spark.milepost.smallTableBytes"
BLOOM_FILTER_BYTES = "spark.milepost.sieveBytes"

# Small enough for a task to sort in memory, where rows take about 20x their Parquet size.
SPLIT_BYTES = 16 * 1024 * 1024

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITION_COUNT_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Tracking more partitions than this requires cluster tuning.
_MAX_PARTITIONS = 10000
_split_settings_lock = Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimated_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of stored data, optionally filtered, aggregated or enriched.

    The optimizer estimates a join's size as the product of its inputs. Assuming no row fan-out,
    the size of the source files is also an upper bound, so the smaller estimate is returned.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    scans = plan.collectLeaves()
    scanned_bytes = sum(
        _estimated_size_bytes(scans.apply(index)) for index in range(scans.size())
    )
    return min(_estimated_size_bytes(plan), scanned_bytes)


def fits_broadcast(rows: DataFrame) -> bool:
    """Tell whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def allows_broadcast(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return _broadcast_threshold(spark) >= 0


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether each shuffle partition fits the broadcast threshold, assuming no skew."""
    spark = rows.sparkSession
    return estimated_bytes(rows) <= _broadcast_threshold(spark) * shuffle_partitions(
        spark
    )


def is_small_table(table_df: DataFrame) -> bool:
    """Return whether a full table rewrite is cheaper than identifying the changed files."""
    threshold = int(
        table_df.sparkSession.conf.get(SMALL_TABLE_BYTES, str(128 * 1024 * 1024))
    )
    return estimated_bytes(table_df) < threshold


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is never split to mitigate skew."""
    return int(spark.conf.get(HOT_KEY_ROWS, "10000"))


def max_bloom_filter_bytes(spark: SparkSession) -> int:
    """Return the Bloom filter size cap. Once it is reached, the false positive rate increases."""
    return int(spark.conf.get(BLOOM_FILTER_BYTES, str(64 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def bounded_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input split and shuffle partition sizes until the session's last active scope exits.

    Session settings that are already below the caps are preserved.
    """
    limits = {_SPLIT_SETTING: SPLIT_BYTES, _PARTITION_SIZE_SETTING: 2 * SPLIT_BYTES}
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _split_settings_lock:
        if not _active_scope_counts[spark]:
            keys = (*limits, _PARTITION_COUNT_SETTING)
            original = _original_settings[spark] = {
                key: spark.conf.get(key, None) for key in keys
            }
            for key, limit in limits.items():
                spark.conf.set(
                    key, min(to_bytes(original[key]), limit) if original[key] else limit
                )
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _split_settings_lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, *dfs: DataFrame) -> None:
    """Raise the initial shuffle partition count to one per split, until `bounded_splits` exits.

    AQE coalesces small partitions but never splits those of a window or aggregation, so with a
    fixed partition count, per-task memory grows with the table.
    """
    required = min(-(-sum(map(estimated_bytes, dfs)) // SPLIT_BYTES), _MAX_PARTITIONS)
    with _split_settings_lock:
        current = int(
            spark.conf.get(_PARTITION_COUNT_SETTING, None) or shuffle_partitions(spark)
        )
        if _active_scope_counts[spark] and required > current:
            spark.conf.set(_PARTITION_COUNT_SETTING, required)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def _estimated_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
