"""Types and helpers for declaring table schemas and storage layouts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from milepost.sizing import is_small_table

# Maximum number of output files per task for rows written without a shuffle.
_FILES_PER_TASK = 128


class Layer(StrEnum):
    """Warehouse layers. Each has its own directory, so access can be granted per layer."""

    RAW = "RAW"
    STAGING = "STAGING"
    QUARANTINE = "QUARANTINE"
    MARTS = "MARTS"
    LOGS = "LOGS"


class Field(NamedTuple):
    """A column definition. Schema checks report violations but never truncate or drop data."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None


def text(name: str, max_length: int | None = None, *, required: bool = False) -> Field:
    return Field(name, StringType(), required, max_length)


def text_fields(*names: str) -> tuple[Field, ...]:
    return tuple(text(name) for name in names)


def day(name: str, *, required: bool = False) -> Field:
    return Field(name, DateType(), required)


def timestamp_ntz(name: str, *, required: bool = False) -> Field:
    return Field(name, TimestampNTZType(), required)


def bigint(name: str, *, required: bool = False) -> Field:
    return Field(name, LongType(), required)


def integer(name: str) -> Field:
    return Field(name, IntegerType())


def double(name: str) -> Field:
    return Field(name, DoubleType())


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    Attributes:
        key: Primary key columns, if any.
        stamp: An additional audit timestamp column that records when a row was written.
        month_of: The date column from which the `month` partition column is derived.
        partition_by: Partition columns.
        cluster_by: Date or timestamp columns to sort files by. Rows of one day are co-located.
        part_of: The parent table, if this table is stored as a partition of it. The partition
            value is this table's name.
        codec: Compression codec, if different from the session default.
    """

    layer: Layer
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    stamp: str | None = None
    month_of: str | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    part_of: "Table | None" = None
    codec: str | None = None

    @property
    def qualified_name(self) -> str:
        """The layer-qualified table name used in the audit log."""
        return f"{self.layer}.{self.name.upper()}"

    @property
    def folder(self) -> str:
        """The table directory, relative to the warehouse root."""
        return f"{self.layer.lower()}/{(self.part_of or self).name}"

    @property
    def columns(self) -> list[str]:
        """The declared column names, excluding the audit timestamp and `month`."""
        return [field.name for field in self.fields]

    @property
    def declared_schema(self) -> StructType:
        """The schema of the declared fields, excluding the audit timestamp and `month`."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def schema(self) -> StructType:
        """The schema of all stored columns."""
        schema = self.declared_schema
        if self.stamp:
            schema.add(self.stamp, TimestampNTZType())
        if self.month_of:
            schema.add("month", DateType())
        return schema

    def conform(self, df: DataFrame, run_time: datetime | None = None) -> DataFrame:
        """Conform rows to the schema. A missing audit timestamp defaults to `run_time` or now."""
        if self.stamp and self.stamp not in df.columns:
            now = (
                F.lit(str(run_time)).cast("timestamp_ntz")
                if run_time
                else F.localtimestamp()
            )
            df = df.withColumn(self.stamp, now)
        if self.month_of:
            df = df.withColumn("month", F.trunc(self.month_of, "month"))
        return df.select(self.schema.names).to(self.schema)

    def full_months(self, df: DataFrame, partitions_per_month: int = 1) -> list[date]:
        """Return the months of a large table with enough rows for one output file per task."""
        if is_small_table(df):
            return []
        row_counts = dict(df.groupBy(F.trunc(self.month_of, "month")).count().collect())
        min_rows = sum(row_counts.values()) * partitions_per_month / _FILES_PER_TASK
        return sorted(
            month for month, count in row_counts.items() if month and count >= min_rows
        )

    def gather(self, df: DataFrame, *, spared: Sequence[date] = ()) -> DataFrame:
        """Rebalance rows by month or day, so that an update rewrites only a few files.

        Unlike a repartition, a rebalance splits oversized partitions and needs no sampling.

        Args:
            spared: Months to exclude from the shuffle; see `full_months`.
        """
        if not self.cluster_by:
            return df
        period = (
            F.trunc(self.month_of, "month")
            if self.month_of
            else F.to_date(self.cluster_by[0])
        )
        if spared:
            skip_shuffle = period.isNotNull() & period.isin(*spared)
            return self.gather(df.where(~skip_shuffle)).unionByName(
                df.where(skip_shuffle)
            )
        partition_cols = [name for name in self.partition_by if name in self.columns]
        with_period_df = df.withColumn("_period", period)
        return with_period_df.hint("rebalance", *partition_cols, "_period").drop(
            "_period"
        )

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort conformed rows within each partition by the partition and clustering columns."""
        if not self.cluster_by:
            return df
        return df.sortWithinPartitions(*self.partition_by, *self.cluster_by)
