"""Tests for file ingestion, using synthetic files, some of them deliberately corrupted."""

import bz2
import gzip
import os

import pytest

from milepost.jobs.build import load_mapping
from milepost.sources.inbox import Inbox, with_read_order
from milepost.storage import tables
from milepost.storage.scratch import cached
from tests.support.plans import configured
from tests.support.rows import deliver, values

LOAD_RESULT_COLUMNS = (
    "status",
    "rows_parsed",
    "rows_loaded",
    "errors_seen",
    "first_error_line",
)


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "in box"
    inbox_dir.mkdir()
    return inbox_dir


def read_raw_members(warehouse, *columns):
    return values(warehouse.read(tables.RAW_MEMBER_FEED), *columns)


def read_ingestion_logs(warehouse, *columns):
    return values(warehouse.read(tables.INGESTION_LOGS), *columns)


def test_line_numbers_are_stable_after_cache_eviction(spark, inbox):
    deliver(inbox / "large.txt", *range(1, 20_000))
    source = Inbox(str(inbox))
    lines_df = with_read_order(
        source.read(spark, values(source.list_files(spark), "path"))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8k"}), cached(
        lines_df
    ):
        numbered_df = source.number_lines(lines_df)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        # Force any rescan to use different input splits, as it would after a cluster scales down.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "30k")
        assert values(numbered_df, "line_number", "line") == [
            (n, str(n)) for n in range(1, 20_000)
        ]


MAPPING_HEADER = "raw_country_code,standard_country_code,country_name"


def test_load_mapping_overwrites_table_and_preserves_strings(warehouse, tmp_path):
    deliver(
        tmp_path / "m.csv", MAPPING_HEADER, '036,AUS," Down ""Under"", é"', "NA,NAM,"
    )
    deliver(tmp_path / "old.csv", MAPPING_HEADER, "US,USA,")
    for file_name in ("old.csv", "m.csv"):
        with warehouse.transaction() as tx:
            load_mapping(tx, str(tmp_path / file_name))
    stored_rows = values(
        warehouse.read(tables.COUNTRY_MAPPING), *tables.COUNTRY_MAPPING.columns
    )
    assert stored_rows == [("036", "AUS", ' Down "Under", é'), ("NA", "NAM", "")]


@pytest.mark.parametrize(
    "lines, complaint",
    [
        ([MAPPING_HEADER, "US,USA,a", "US,CAN,b"], "more than once"),
        (["country_name,raw_country_code,standard_country_code", "a,US,USA"], "header"),
    ],
)
def test_load_mapping_rejects_invalid_file(warehouse, tmp_path, lines, complaint):
    deliver(tmp_path / "m.csv", *lines)
    with pytest.raises(Exception, match=complaint), warehouse.transaction() as tx:
        load_mapping(tx, str(tmp_path / "m.csv"))
    assert not warehouse.snapshot().holds(tables.COUNTRY_MAPPING)
