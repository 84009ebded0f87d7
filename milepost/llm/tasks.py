"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.llm.arrays import lengths_to_offsets
from milepost.storage.files import Folder
from milepost.storage.scratch import get_checkpoint_dir

MEGABYTE = 1 << 20
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = Folder(spark, get_checkpoint_dir(spark))
    archive_name = f"milepost-{uuid4().hex}.zip"
    folder.create(archive_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/{archive_name}")
    _shipped_contexts.add(context)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and malformed UTF-8 with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield slices within the byte and row limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches by row count and the byte size of their `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition. Each item it yields holds one array per `schema` column."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(_iter_with_memory_release(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = MEGABYTE,
    max_rows: int = 10_000,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to a text or binary column.

    Only `input_col` is serialized to Python. Existing columns with the same names are replaced.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_with_memory_release(batches):
            for row_slice in iter_text_slices(values, max_bytes, max_rows):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = compute_columns.asNondeterministic()
    result_col = unique_column_name(df, "computed")
    output_cols = {name: F.col(result_col)[name] for name in arrow_schema.names}
    return (
        df.withColumn(result_col, compute_udf(input_col))
        .withColumns(output_cols)
        .drop(result_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _iter_with_memory_release(batches: Iterable) -> Iterator:
    """Release unused memory between batches, as Arrow would retain it until the worker exits."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
