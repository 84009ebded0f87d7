"""Helpers for controlling and inspecting Spark query plans."""

import io
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import functions as F

from milepost.sizing import HOT_KEY_ROWS, SMALL_TABLE_BYTES

# Disable broadcast joins, lower the hot key threshold and force file-level merges.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS: "20",
    SMALL_TABLE_BYTES: "0",
}
# Disable AQE coalescing so small shuffles keep as many partitions as large ones.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def configured(spark, options):
    """Temporarily set Spark session options, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)
