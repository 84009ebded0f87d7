"""Validation of stored tables against their declared schemas."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.frames import create_literal_df, union_all
from milepost.storage import tables
from milepost.storage.declaration import Field, Table
from milepost.storage.warehouse import Snapshot

CHECKED_TABLES = (tables.STG_MEMBERS, tables.STG_REDEMPTIONS, tables.REDEMPTION_FACT)


def find_schema_violations(
    snapshot: Snapshot, checked_tables: Sequence[Table] = CHECKED_TABLES
) -> DataFrame:
    """List max-length and not-null violations, and columns that differ from the declared schema.

    No data is truncated or dropped: the result shows what a target with fixed-width columns would
    reject. Column-level violations have a null `row_key`.
    """
    column_violations = create_literal_df(
        snapshot.spark,
        [
            (table.name, *violation)
            for table in checked_tables
            for violation in _column_violations(snapshot, table)
        ],
        "table_name string, column_name string, violation string",
    )
    return union_all(
        [
            *(_value_violations(snapshot, table) for table in checked_tables),
            column_violations,
        ]
    )


def _column_violations(snapshot: Snapshot, table: Table) -> Iterator[tuple[str, str]]:
    """Compare the file and declared schemas, skipping partition columns, which files omit."""
    file_schema = snapshot.file_schema(table)
    if file_schema is None:
        return
    actual = {field.name: field.dataType for field in file_schema}
    expected = {
        f.name: f.dataType for f in table.schema if f.name not in table.partition_by
    }
    yield from ((name, "MISSING_COLUMN") for name in expected if name not in actual)
    yield from ((name, "UNDECLARED_COLUMN") for name in actual if name not in expected)
    actual_order = [name for name in actual if name in expected]
    for position, name in enumerate(name for name in expected if name in actual):
        if actual[name] != expected[name]:
            yield name, "WRONG_TYPE"
        elif actual_order[position] != name:
            yield name, "WRONG_POSITION"


def _value_violations(snapshot: Snapshot, table: Table) -> DataFrame:
    violations = [
        violation for field in table.fields for violation in _field_violations(field)
    ]
    return snapshot.read(table).select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws("|", *table.key).alias("row_key"),
        F.inline(F.array_compact(F.array(*violations))),
    )


def _field_violations(field: Field) -> Iterator[Column]:
    def build_violation(violation_type: str, declared_length: int | None) -> Column:
        actual_length = F.length(field.name) if declared_length else F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(violation_type).alias("violation"),
            F.lit(declared_length).cast("int").alias("declared_length"),
            actual_length.cast("int").alias("actual_length"),
        )

    if field.required:
        yield F.when(F.isnull(field.name), build_violation("NULL_VALUE", None))
    if field.max_length:
        yield F.when(
            F.length(field.name) > field.max_length,
            build_violation("TOO_LONG", field.max_length),
        )
