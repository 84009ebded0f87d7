"""Tests for warehouse state after incremental jobs, using synthetic records."""

import re

from milepost.incremental import corrections
from milepost.jobs.build import DERIVED_TABLES, build_tables
from milepost.operators.frames import create_literal_df
from milepost.storage import tables
from tests.support.rows import SETTINGS, frame, member, store_raw, values


def make_raw_member_df(spark, *records):
    return frame(spark, tables.RAW_MEMBER_FEED, records)


def make_raw_redemption_df(spark, *records):
    return frame(spark, tables.RAW_REDEMPTION_FEED, records)


def build(warehouse, wanted=DERIVED_TABLES):
    with warehouse.transaction() as tx:
        build_tables(tx, SETTINGS, wanted)


def test_mapping_change_moves_members_between_staging_and_quarantine(spark, warehouse):
    store_raw(
        warehouse, [member("dropped", country="US"), member("added", country="States")]
    )
    build(warehouse, [tables.STG_MEMBERS, tables.QUARANTINE_MEMBERS])
    mapping_df = create_literal_df(
        spark, [("STATES", "USA", "")], tables.COUNTRY_MAPPING.schema
    )
    with warehouse.transaction() as tx:
        corrections.change_mapping(tx, mapping_df, SETTINGS)
    assert values(warehouse.read(tables.STG_MEMBERS), "member_id") == ["added"]
    assert values(warehouse.read(tables.QUARANTINE_MEMBERS), "member_id_raw") == [
        "dropped"
    ]
