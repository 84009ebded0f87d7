"""Data quality checks detect deliberately injected violations."""

import json

import pytest

from milepost.operators.frames import create_literal_df
from milepost.quality.schemas import find_schema_violations
from milepost.storage import tables
from milepost.storage.declaration import Layer, Table, bigint, text
from milepost.storage.scratch import materialize
from tests.support.rows import frame, values

CODES = Table(
    Layer.STAGING, "codes", (text("code", 2, required=True), bigint("n")), key=("n",)
)


def seed_table(warehouse, table, *records):
    with warehouse.transaction() as tx:
        tx.replace(table, frame(tx.spark, table, records).coalesce(1))


def seed_codes(warehouse, *codes):
    seed_table(
        warehouse, CODES, *({"code": code, "n": n} for n, code in enumerate(codes))
    )


@pytest.fixture
def inconsistent(warehouse):
    """Return a warehouse that violates each cross-table assertion once."""
    lineage = {"source_file_name": "m.txt", "source_file_row_number": 2}
    seed_table(warehouse, tables.STG_MEMBERS, {"member_id": "1"} | lineage)
    seed_table(warehouse, tables.QUARANTINE_MEMBERS, lineage)
    seed_table(
        warehouse, tables.STG_REDEMPTIONS, {"member_id": "1"}, {"member_id": "unknown"}
    )
    duplicates = (
        {"member_id": "1", "country_table": name}
        for name in ("table_usa", "table_india")
    )
    seed_table(warehouse, tables.COUNTRY_MEMBERS, *duplicates)
    return warehouse


def test_length_check_counts_code_points_without_truncating(warehouse):
    seed_codes(warehouse, "😀😀", "abc", None, "")
    violations_df = find_schema_violations(warehouse.snapshot(), [CODES])
    assert values(
        violations_df, "row_key", "violation", "declared_length", "actual_length"
    ) == [
        ("1", "TOO_LONG", 2, 3),
        ("2", "NULL_VALUE", None, None),
    ]


@pytest.mark.parametrize(
    "schema, expected",
    [
        (
            "code string, extra int",
            [("extra", "UNDECLARED_COLUMN"), ("n", "MISSING_COLUMN")],
        ),
        ("code string, n int", [("n", "WRONG_TYPE")]),
        ("n long, code string", [("code", "WRONG_POSITION"), ("n", "WRONG_POSITION")]),
    ],
)
def test_columns_are_validated_against_declared_schema(
    spark, warehouse, schema, expected
):
    with warehouse.transaction() as tx:
        tx.adopt(CODES, materialize(create_literal_df(spark, [], schema)).inputFiles())
        assert (
            values(find_schema_violations(tx, [CODES]), "column_name", "violation")
            == expected
        )
