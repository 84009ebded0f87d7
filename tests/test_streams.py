"""Test that streaming results match batch results regardless of micro-batching or restarts."""

import pytest

from milepost.jobs.build import build_tables
from milepost.plans.layers import Layers
from milepost.sources.inbox import Inbox
from milepost.storage import tables
from milepost.streaming import files, records, waiting
from milepost.streaming.runner import TriggerConfig
from tests.support.awkward import EdgeCaseRecordGenerator
from tests.support.faults import killed_on_publishing
from tests.support.rows import (
    HEADER,
    SETTINGS,
    backdate_files,
    row_multiset,
    deliver,
    make_document_line,
    load_timestamp,
    member,
    make_member_line,
    make_redemption,
    store_raw,
    values,
    write_parquet,
)

ONE_FILE_PER_BATCH = TriggerConfig(max_batch_files=1)


def run_with_kills(start, *args):
    """Kill a stream just before and just after a batch commit, then run it to completion."""
    for after_commit in (False, True):
        with killed_on_publishing(after_commit):
            start(*args).awaitTermination()
    start(*args).awaitTermination()


def write_parquet_files(directory, table, rows, parts=1):
    """Split rows across new Parquet files, backdated by a year if the directory was not empty."""
    existing_count = len(list(directory.glob("*")))
    for part_index in range(parts):
        path = directory / f"{existing_count + part_index}.parquet"
        write_parquet(path, table, rows[part_index::parts])
        if existing_count:
            backdate_files(path)


def test_concurrent_streams_share_ingestion_log(warehouse, tmp_path):
    feeds = {
        files.land_members: (tmp_path / "members", [HEADER, make_member_line()]),
        files.merge_redemption_documents: (
            tmp_path / "redemptions",
            [make_document_line()],
        ),
    }
    active_queries = []
    for start, (input_dir, _) in feeds.items():
        input_dir.mkdir()
        active_queries.append(
            start(warehouse, Inbox(str(input_dir)), TriggerConfig(interval="1 second"))
        )
    try:
        for input_dir, lines in feeds.values():
            deliver(input_dir / "_uploading", *lines)
            (input_dir / "_uploading").rename(input_dir / "today")
        # Wait twice: the first call may return based on a listing taken before the file arrived.
        for query in active_queries * 2:
            query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    (first_log_id, first_row_count), (second_log_id, second_row_count) = values(
        warehouse.read(tables.INGESTION_LOGS), "log_id", "rows_loaded"
    )
    assert first_log_id < second_log_id and first_row_count == second_row_count == 1
    for table in (tables.RAW_MEMBER_FEED, tables.REDEMPTION_DOCUMENTS):
        assert warehouse.read(table).count() == 1


def test_multipart_input_rejects_batch_file_limit(warehouse, tmp_path):
    with pytest.raises(ValueError, match="parts"):
        files.land_members(
            warehouse, Inbox(str(tmp_path), in_parts=True), ONE_FILE_PER_BATCH
        )


def test_documents_are_ingested_and_merged_per_micro_batch(warehouse, tmp_path):
    deliver(
        tmp_path / "in" / "a.json",
        make_document_line(status="PENDING"),
        make_document_line(None),
        "{",
    )
    deliver(tmp_path / "in" / "b.json", make_document_line(status="CANCELLED"))
    inbox = Inbox(str(tmp_path / "in"))
    run_with_kills(
        files.merge_redemption_documents, warehouse, inbox, ONE_FILE_PER_BATCH
    )
    assert warehouse.read(tables.REDEMPTION_DOCUMENTS).count() == 3
    redemptions = values(warehouse.read(tables.RAW_REDEMPTION_FEED), "txn_id", "status")
    assert redemptions == [(None, "COMPLETED"), ("T1", "CANCELLED")]


def test_member_tables_match_batch_rebuild(warehouse, tmp_path, large_data_plans):
    raw_members = EdgeCaseRecordGenerator().members(300)
    input_dir = tmp_path / "in"
    store_raw(warehouse, raw_members)
    expected = Layers(warehouse.snapshot(), SETTINGS)
    write_parquet_files(input_dir, tables.RAW_MEMBER_FEED, raw_members, parts=3)
    run_with_kills(
        records.keep_members_current,
        warehouse,
        str(input_dir),
        SETTINGS,
        ONE_FILE_PER_BATCH,
    )
    for table in (
        tables.STG_MEMBERS,
        tables.COUNTRY_MEMBERS,
        tables.QUARANTINE_MEMBERS,
    ):
        assert row_multiset(warehouse.read(table), table) == row_multiset(
            expected.read(table), table
        )


def test_live_summary_matches_batch_rebuild(warehouse, tmp_path, large_data_plans):
    generator = EdgeCaseRecordGenerator()
    input_dir = tmp_path / "in"
    table = tables.COUNTRY_SUMMARY
    redemptions = generator.redemptions(600)
    store_raw(warehouse, generator.members(300), redemptions)
    with warehouse.transaction() as tx:
        build_tables(tx, SETTINGS, [tables.STG_MEMBERS, table])
    write_parquet_files(input_dir, tables.RAW_REDEMPTION_FEED, redemptions, parts=3)
    run_with_kills(
        records.keep_summary_current,
        warehouse,
        str(input_dir),
        SETTINGS,
        ONE_FILE_PER_BATCH,
    )
    assert row_multiset(
        warehouse.read(tables.LIVE_COUNTRY_SUMMARY), table
    ) == row_multiset(tx.read(table), table)


def test_live_summary_retracts_superseded_versions(warehouse, tmp_path):
    def ingest_and_get_summary(record):
        write_parquet_files(tmp_path / "in", tables.RAW_REDEMPTION_FEED, [record])
        records.keep_summary_current(
            warehouse, str(tmp_path / "in"), SETTINGS
        ).awaitTermination()
        summary_df = warehouse.read(tables.LIVE_COUNTRY_SUMMARY)
        return values(summary_df, "redemption_status", "max_miles_redeemed")

    store_raw(warehouse, [member()])
    assert ingest_and_get_summary(
        make_redemption(status="PENDING", miles_redeemed="9000")
    ) == [("PENDING", 9000)]
    assert ingest_and_get_summary(make_redemption(at=load_timestamp(3))) == [
        ("COMPLETED", 1000)
    ]
    assert ingest_and_get_summary(
        make_redemption(at=load_timestamp(2), status="CANCELLED")
    ) == [("COMPLETED", 1000)]


def test_each_record_is_routed_exactly_once(warehouse, tmp_path):
    store_raw(warehouse, [member("1"), member("2", country="ZZ")])
    redemptions = [
        *(make_redemption(member_id=n) for n in "1123"),
        make_redemption(miles_redeemed=" many "),
    ]
    input_dir = tmp_path / "in"
    write_parquet_files(input_dir, tables.RAW_REDEMPTION_FEED, redemptions, parts=2)
    run_with_kills(
        records.route_redemptions,
        warehouse,
        str(input_dir),
        SETTINGS,
        ONE_FILE_PER_BATCH,
    )
    assert values(records.routed_records(warehouse.snapshot()), "route", "reason") == [
        ("ACCEPTED", None),
        ("ACCEPTED", None),
        ("ORPHAN", "MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED"),
        ("ORPHAN", "MEMBER_NOT_ENROLLED_OR_UNKNOWN"),
        ("QUARANTINE", "R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE"),
    ]
    rejected_df = warehouse.read(tables.REJECTED_REDEMPTION_RECORDS)
    assert values(rejected_df, "miles_redeemed_raw") == [" many "]


def test_orphan_redemption_is_resolved_by_member_in_backdated_file(warehouse, tmp_path):
    input_dirs = tmp_path / "members", tmp_path / "redemptions"

    def ingest_and_get_outcome(members, redemptions):
        write_parquet_files(input_dirs[0], tables.RAW_MEMBER_FEED, members)
        write_parquet_files(input_dirs[1], tables.RAW_REDEMPTION_FEED, redemptions)
        waiting.resolve_orphans(
            warehouse, *map(str, input_dirs), SETTINGS
        ).awaitTermination()
        (row,) = waiting.waiting_times(warehouse.snapshot()).collect()
        return (
            row.outcome,
            row.days_waited,
            warehouse.read(tables.WAITING_REDEMPTIONS).count(),
        )

    store_raw(warehouse)
    raw_redemptions = [make_redemption(at=load_timestamp(3, 1))]
    assert ingest_and_get_outcome([member(country="ZZ")], raw_redemptions) == (
        "WAITING",
        None,
        1,
    )
    assert ingest_and_get_outcome([member(at=load_timestamp(3, 11))], []) == (
        "RELEASED",
        10,
        0,
    )
    assert ingest_and_get_outcome(
        [member(at=load_timestamp(3, 1))], raw_redemptions
    ) == ("IMMEDIATE", 0, 0)


@pytest.mark.parametrize(
    "start, table, lines_of",
    [
        (
            files.land_members,
            tables.RAW_MEMBER_FEED,
            lambda name: [HEADER, make_member_line(name)],
        ),
        (
            files.merge_redemption_documents,
            tables.RAW_REDEMPTION_FEED,
            lambda name: [make_document_line(name, name)],
        ),
    ],
    ids=["members", "documents"],
)
def test_backdated_and_empty_files_are_logged_once(
    warehouse, tmp_path, start, table, lines_of
):
    input_dir = tmp_path / "in"
    for name, lines in [
        ("fresh", lines_of("fresh")),
        ("empty", []),
        ("old", lines_of("old")),
    ]:
        deliver(input_dir / name, *lines)
        if name == "old":
            backdate_files(input_dir / name)
        start(warehouse, Inbox(str(input_dir))).awaitTermination()
        logged_files = values(warehouse.read(tables.INGESTION_LOGS), "source_file_name")
        assert logged_files == sorted(path.name for path in input_dir.iterdir())
    assert values(warehouse.read(table), "member_id") == ["fresh", "old"]


@pytest.mark.parametrize(
    "start, source, target",
    [
        (records.keep_members_current, tables.RAW_MEMBER_FEED, tables.COUNTRY_MEMBERS),
        (
            records.keep_summary_current,
            tables.RAW_REDEMPTION_FEED,
            tables.LIVE_REDEMPTIONS,
        ),
        (
            records.route_redemptions,
            tables.RAW_REDEMPTION_FEED,
            tables.ACCEPTED_REDEMPTION_RECORDS,
        ),
    ],
    ids=["members", "summary", "routes"],
)
def test_records_in_backdated_files_are_ingested(
    warehouse, tmp_path, start, source, target
):
    store_raw(warehouse, [member("fresh"), member("old")])
    for name in ("fresh", "old"):
        write_parquet_files(
            tmp_path / "in", source, [member(name) | make_redemption(name, name)]
        )
        start(warehouse, str(tmp_path / "in"), SETTINGS).awaitTermination()
    assert values(warehouse.read(target), "member_id") == ["fresh", "old"]


def test_unchanged_live_summary_group_preserves_audit_timestamp(
    warehouse, tmp_path, either_plans
):
    def ingest_and_get_groups(record):
        write_parquet_files(tmp_path / "in", tables.RAW_REDEMPTION_FEED, [record])
        records.keep_summary_current(
            warehouse, str(tmp_path / "in"), SETTINGS
        ).awaitTermination()
        return set(warehouse.read(tables.LIVE_COUNTRY_SUMMARY).collect())

    store_raw(warehouse, [member()])
    assert ingest_and_get_groups(make_redemption("T1")) < ingest_and_get_groups(
        make_redemption("T2", partner="Other")
    )
