"""Factories for synthetic feed records. Each record is valid unless a test overrides a field."""

import json
import os
from collections import Counter
from datetime import date, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.operators.frames import create_literal_df
from milepost.plans.members import validate_members
from milepost.plans.redemptions import validate_redemptions
from milepost.settings import RunSettings
from milepost.sources.feeds import MEMBER_LINE_LAYOUT
from milepost.storage import tables

SETTINGS = RunSettings(run_date=date(2025, 1, 15))
HEADER = "|H|Name|Id|Enrolled|Flown|Tier|Agent|State|Country|Born|Active"
MAPPING = [
    ("USA", "USA", "United States"),
    ("US", "USA", "United States"),
    ("IN", "IND", "India"),
    ("CA", "CAN", "Canada"),
    ("AU", "AUS", "Australia"),
    ("PHIL", "PHL", "Philippines"),
]

_line_numbers = count(2)


def load_timestamp(month, day=1, hour=0):
    """Return an ingestion timestamp in 2024."""
    return datetime(2024, month, day, hour)


def member(member_id="1", at=load_timestamp(1), **fields):
    """Return a raw member record with a unique source row number."""
    return {
        "member_name": "Ada Example",
        "member_id": member_id,
        "enrollment_date": "20200301",
        "last_flight_date": "20240601",
        "tier_code": "GLD",
        "agent_name": "Agent",
        "state": "CA",
        "country": "USA",
        "post_code": None,
        "dob": "03051985",
        "is_active": "A",
        "ingestion_timestamp": at,
        "source_file_name": "members.txt",
        "source_file_row_number": next(_line_numbers),
    } | fields


def make_redemption(txn_id="T1", member_id="1", at=load_timestamp(1), **fields):
    """Return a flattened redemption record."""
    return {
        "txn_id": txn_id,
        "member_id": member_id,
        "feed_date": "20240702",
        "txn_date": "20240701",
        "partner": "HomeAir",
        "miles_redeemed": "1000",
        "status": "COMPLETED",
        "ingestion_timestamp": at,
        "source_file_name": "redemptions.json",
    } | fields


def make_member_line(member_id="1", **fields):
    """Return a member record as a pipe-delimited feed line."""
    record = member(member_id, **fields) | {"record_type": "D"}
    return "".join(f"|{record[field] or ''}" for field in MEMBER_LINE_LAYOUT[:-1])


def make_document_line(txn_id="T1", member_id="1", **fields):
    """Return a single-transaction document as a JSON feed line."""
    redemption = make_redemption(txn_id, member_id, **fields)
    document = {key: redemption.pop(key) for key in ("member_id", "feed_date")}
    del redemption["ingestion_timestamp"], redemption["source_file_name"]
    return json.dumps(document | {"redemptions": [redemption]})


def make_document(payload, at=load_timestamp(1), source_file_name="documents.json"):
    """Return a raw document record with ingestion metadata."""
    return {
        "raw_payload": payload,
        "ingestion_timestamp": at,
        "source_file_name": source_file_name,
    }


def frame(spark, table, records):
    """Create a DataFrame from records using the table's schema. Missing fields are null."""
    rows = [[record.get(column) for column in table.columns] for record in records]
    return create_literal_df(spark, rows, table.declared_schema)


def country_mapping(spark):
    return create_literal_df(spark, MAPPING, tables.COUNTRY_MAPPING.schema)


def assessed_members(spark, *records, settings=SETTINGS):
    raw_df = frame(spark, tables.RAW_MEMBER_FEED, records)
    return validate_members(raw_df, country_mapping(spark), settings)


def assessed_redemptions(spark, *records):
    return validate_redemptions(frame(spark, tables.RAW_REDEMPTION_FEED, records))


def store_raw(warehouse, members=(), redemptions=()):
    """Seed the warehouse with the country mapping and the given raw records."""
    with warehouse.transaction() as tx:
        tx.replace(tables.COUNTRY_MAPPING, country_mapping(tx.spark))
        for table, records in (
            (tables.RAW_MEMBER_FEED, members),
            (tables.RAW_REDEMPTION_FEED, redemptions),
        ):
            tx.replace(table, frame(tx.spark, table, records).coalesce(1))


def write_parquet(path, table, records):
    """Write records to a single Parquet file using the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.declared_schema)), path
    )


def deliver(path, *lines):
    """Write lines to a text file to simulate a feed delivery."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def backdate_files(*paths):
    """Move each file's modification time back by a year."""
    for path in paths:
        os.utime(path, (0, path.stat().st_mtime - 366 * 24 * 3600))


def values(df, *columns):
    """Collect columns as tuples, or a single column as scalars, sorted with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def row_multiset(df, table):
    """Collect the table's declared columns as a row multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(table.columns).collect()))


def evaluate_expression(spark, expression, inputs, data_type="string"):
    """Evaluate an expression over column `x` and return a dict of results keyed by input."""
    df = create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
    # Force a shuffle so the expression is evaluated by generated code, not by the optimiser.
    return dict(df.repartition(1).select("x", expression).collect())
