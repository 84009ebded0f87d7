"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from milepost.sizing import fits_broadcast
from milepost.storage.files import TemporaryFolder

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    return Path(_local_temp_dir().name).as_uri()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the active scratch scope or the checkpoint directory."""
    return f"{_scope.get() or get_checkpoint_dir(spark)}/milepost-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place this context's scratch paths in a new temporary directory and delete it on exit."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Like a checkpoint, this truncates the lineage. It also enables column pruning downstream and
    gives Spark accurate size statistics for join planning.
    """
    path = scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_unless_small(dimension_df: DataFrame) -> DataFrame:
    """Materialize a derived dimension for accurate join statistics, unless it can be broadcast."""
    return dimension_df if fits_broadcast(dimension_df) else materialize(dimension_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows on executor disks for reuse across writes. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create the fallback checkpoint directory for local mode. It is removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="milepost-", ignore_cleanup_errors=True)
