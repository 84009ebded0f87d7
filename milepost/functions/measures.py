"""Aggregates shared by marts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog sketches use 2^14 registers: at most 16 KB each, for a standard error under 1%.
SKETCH_PRECISION = 14


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def rounded_mean(total: Column, count: Column, decimal_places: int) -> Column:
    """Divide two integers, rounding half up using decimal instead of floating-point arithmetic."""
    count = count.cast("long")
    scale = 10**decimal_places
    numerator = total.cast("decimal(30,0)") * (2 * scale) + count
    return ((numerator - numerator % (2 * count)) / (2 * count) / scale).cast("double")


def ingestion_span() -> list[Column]:
    """Return the min and max ingestion timestamps as `first_ingested` and `last_ingested`."""
    return [
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    ]
