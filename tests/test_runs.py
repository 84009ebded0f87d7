"""Tests for builds and the daily and intraday runs, using synthetic files."""

import pytest
from milepost.jobs.build import DERIVED_TABLES, build_layers, compute_table_totals
from milepost.jobs.daily import run_daily
from milepost.sources.feeds import FEEDS
from milepost.sources.inbox import Inbox
from milepost.storage import tables
from milepost.storage.declaration import Layer
from tests.support.faults import killed_before_writing
from tests.support.rows import (
    HEADER,
    MAPPING,
    SETTINGS,
    row_multiset,
    deliver,
    make_document_line,
    frame,
    member,
    make_member_line,
    make_redemption,
    store_raw,
    values,
)


@pytest.fixture
def inboxes(warehouse, tmp_path):
    """Seed the raw tables and write input files that cover every kind of update."""
    store_raw(
        warehouse,
        members=[member("stays"), member("moves"), member("corrected", country="ZZ")],
        redemptions=[
            make_redemption("settles", "stays", status="PENDING"),
            make_redemption("follows its member", "moves"),
            make_redemption("released", "corrected"),
            make_redemption("still waits", "rejected later"),
            *(
                make_redemption(txn_id, "stays")
                for txn_id in ("spoiled", "disowned", "padded")
            ),
            make_redemption(
                " padded", "stays", miles_redeemed="5", source_file_name="earlier.json"
            ),
            make_redemption("spoiled while held", "corrected"),
        ],
    )
    deliver(
        tmp_path / "members" / "today.txt",
        HEADER,
        make_member_line("moves", country="IN", last_flight_date="20250101"),
        make_member_line("corrected", country="CA"),
        make_member_line("rejected later", tier_code="DIA"),
    )
    deliver(
        tmp_path / "redemptions" / "today.json",
        make_document_line("settles", "stays"),
        make_document_line("new orphan", "unknown"),
        make_document_line("disowned", "unknown"),
        *(
            make_document_line(txn_id, status="?")
            for txn_id in ("spoiled", "padded", "spoiled while held")
        ),
        make_document_line("rejected", "stays", miles_redeemed=0),
    )
    return {feed: Inbox(str(tmp_path / feed.name)) for feed in FEEDS}


def build(warehouse, **build_options):
    with warehouse.transaction() as tx:
        build_layers(tx, SETTINGS, **build_options)
    return tx


def test_build_with_empty_input_creates_empty_tables(warehouse):
    store_raw(warehouse)
    counts = dict(
        values(compute_table_totals(build(warehouse)), "table_name", "row_count")
    )
    assert counts.pop("country_mapping") == len(MAPPING)
    assert list(counts.values()) == [0] * 13


def test_single_layer_builds_from_stored_upstream_tables(warehouse):
    store_raw(warehouse, [member()], [make_redemption()])
    staging_tx = build(warehouse, layers=[Layer.STAGING])
    assert not staging_tx.holds(tables.REDEMPTION_FACT)

    store_raw(warehouse)
    marts_tx = build(warehouse, layers=[Layer.MARTS])
    assert marts_tx.paths(tables.STG_MEMBERS) == staging_tx.paths(tables.STG_MEMBERS)
    assert values(marts_tx.read(tables.COUNTRY_SUMMARY), "total_miles_redeemed") == [
        1000
    ]
    row_counts = {
        code: marts_tx.read(table).count()
        for code, table in tables.COUNTRY_TABLES.items()
    }
    assert row_counts == {"USA": 1, "IND": 0, "CAN": 0, "AUS": 0, "PHL": 0}


def test_daily_run_resumes_after_failures_without_data_loss_or_duplicates(
    warehouse, inboxes
):
    def run():
        return run_daily(warehouse, *inboxes.values(), SETTINGS)

    with killed_before_writing(tables.INGESTION_LOGS):
        run()
    assert warehouse.read(tables.RAW_MEMBER_FEED).count() == 3
    with killed_before_writing(tables.QUARANTINE_MEMBERS):
        run()
    assert run() == ["build quarantine", "build marts", "run data tests"]

    snapshot = warehouse.snapshot()
    assert snapshot.read(tables.RAW_MEMBER_FEED).count() == 6
    logged_files = values(snapshot.read(tables.INGESTION_LOGS), "source_file_name")
    assert logged_files == ["today.json", "today.txt"]
    summary = values(
        snapshot.read(tables.COUNTRY_SUMMARY), "member_country", "redemption_status"
    )
    assert summary == [("CAN", "COMPLETED"), ("IND", "COMPLETED"), ("USA", "COMPLETED")]
    assert values(snapshot.read(tables.DATA_TEST_OUTCOMES), "passed") == [True] * 91


def assert_matches_rebuild(warehouse, baseline):
    """Assert that the updated tables match a full rebuild but retain existing quarantine rows."""
    updated = warehouse.snapshot()
    rebuilt = build(warehouse)
    for table in (tables.RAW_REDEMPTION_FEED, tables.HELD_REDEMPTIONS, *DERIVED_TABLES):
        before, after, expected = (
            row_multiset(tx.read(table), table) for tx in (baseline, updated, rebuilt)
        )
        if table.layer == Layer.QUARANTINE:
            added_df = rebuilt.read(table).join(
                baseline.read(table), list(table.key), "anti"
            )
            assert after == before + row_multiset(added_df, table), table.name
            assert set(baseline.read(table).collect()) < set(
                updated.read(table).collect()
            ), table.name
        else:
            assert before != after == expected, table.name
