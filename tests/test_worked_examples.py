"""Test queries on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta
from hashlib import md5

import pytest

from milepost.registry import QUERIES
from milepost.storage import tables
from tests.support.rows import (
    HEADER,
    MAPPING,
    SETTINGS,
    make_document,
    load_timestamp,
    member,
    make_member_line,
    make_redemption,
    values,
    write_parquet,
)

UNKNOWN = "MEMBER_NOT_ENROLLED_OR_UNKNOWN"
QUARANTINED = "MEMBER_EXISTS_BUT_CURRENTLY_QUARANTINED"
MEMBER_TARGET = "RAW.RAW_MEMBER_FEED"
DOCUMENT_TARGET = "RAW.RAW_REDEMPTION_FEED_HIST"


@pytest.fixture
def run(spark, tmp_path):
    """Write records to Parquet, run a query and return the selected columns (all by default)."""

    def run_query(
        query_name, columns="", *, members=(), flat=(), documents=(), lines=(), log=()
    ):
        records_by_table = {
            tables.RAW_MEMBER_FEED: members,
            tables.RAW_REDEMPTION_FEED: flat,
            tables.REDEMPTION_DOCUMENTS: documents,
            tables.MEMBER_FEED_LINES: lines,
            tables.INGESTION_LOGS: log,
            tables.COUNTRY_MAPPING: [
                dict(zip(tables.COUNTRY_MAPPING.columns, m)) for m in MAPPING
            ],
        }
        for table, records in records_by_table.items():
            write_parquet(tmp_path / f"{table.name}.parquet", table, list(records))
        result_df = QUERIES[query_name](spark, str(tmp_path))
        return values(result_df, *(columns.split() or result_df.columns))

    return run_query


def make_redemption_with_miles(txn_id, member_id, miles, **fields):
    return make_redemption(txn_id, member_id, miles_redeemed=str(miles), **fields)


def days_after(start_date, days):
    return f"{start_date + timedelta(days):%Y%m%d}"


def test_member_base_profile(run):
    def days_before_run_date(days):
        return days_after(SETTINGS.run_date, -days)

    members = [
        member("1", last_flight_date=days_before_run_date(90), dob="01151985"),
        member("2", last_flight_date=days_before_run_date(91), dob="01161985"),
        member(
            "3",
            last_flight_date=days_before_run_date(91),
            dob="01011995",
            is_active="I",
        ),
        member("4", last_flight_date=None, dob="01011995"),
        member("5", last_flight_date=None, dob="12312000", country="IN"),
    ]
    assert run("member_base_profile", members=members) == [
        ("IND", "GLD", 1, 1, 0, 0, 1, None, 25, 24),
        ("USA", "GLD", 4, 3, 2, 1, 1, 2 / 3, 35, 34.75),
    ]


def test_members_in_several_countries(run):
    members = [
        member("moved", country="IN", last_flight_date="20240901"),
        member(" moved ", load_timestamp(2), country="CA"),
        *(member("respelled", country=country) for country in ("us", "USA")),
        member("rejected move"),
        member("rejected move", country="IN", tier_code=None),
    ]
    result = run("members_in_several_countries", members=members)
    assert result == [("moved", 2, "CAN,IND", "IND", "CAN")]


def test_member_redemption_profile(run):
    redemptions = [
        make_redemption_with_miles("a", "1", 30, partner="Zed", txn_date="20240201"),
        make_redemption_with_miles("b", "1", 10, partner="blue"),
        make_redemption_with_miles("c", "1", 20, partner="BLUE"),
        make_redemption_with_miles("d", "1", 100, partner=""),
        make_redemption_with_miles("e", "1", 200, partner=None),
        make_redemption_with_miles(
            "f", "1", 500, status="PENDING", txn_date="20240101"
        ),
        make_redemption_with_miles("g", "2", 7, status="CANCELLED"),
    ]
    profile = ("USA", "GLD", "Y")
    assert run(
        "member_redemption_profile", members=map(member, "123"), flat=redemptions
    ) == [
        ("1", *profile, 6, 360, 500, 0, date(2024, 2, 1), date(2024, 7, 1), "BLUE"),
        ("2", *profile, 1, 0, 0, 7, None, None, None),
        ("3", *profile, 0, 0, 0, 0, None, None, None),
    ]


def test_pending_redemption_aging(run):
    def make_pending_redemption(txn_id, age_days, **fields):
        txn_date = days_after(SETTINGS.run_date, -age_days)
        return make_redemption_with_miles(
            str(txn_id), "1", 10, status="PENDING", txn_date=txn_date, **fields
        )

    redemptions = [
        *(
            make_pending_redemption(age_days, age_days)
            for age_days in (-1, 0, 30, 31, 60, 61, 90, 91)
        ),
        *(
            make_pending_redemption(repr(partner), 0, partner=partner)
            for partner in (None, "", "homeair")
        ),
        make_pending_redemption("settled", 500),
        make_redemption("settled", at=load_timestamp(2)),
    ]
    assert run("pending_redemption_aging", members=[member()], flat=redemptions) == [
        (None, "0-30", 1, 1, 10, date(2025, 1, 15)),
        ("", "0-30", 1, 1, 10, date(2025, 1, 15)),
        ("HomeAir", "0-30", 2, 1, 20, date(2024, 12, 16)),
        ("HomeAir", "31-60", 2, 1, 20, date(2024, 11, 16)),
        ("HomeAir", "61-90", 2, 1, 20, date(2024, 10, 17)),
        ("HomeAir", "91+", 1, 1, 10, date(2024, 10, 16)),
        ("HomeAir", "future", 1, 1, 10, date(2025, 1, 16)),
        ("homeair", "0-30", 1, 1, 10, date(2025, 1, 15)),
    ]


def test_redemption_demographic_cube(run):
    redemptions = [
        make_redemption_with_miles("fresh", "1", 10),
        make_redemption_with_miles(
            "stale", "1", 20, partner="Other", txn_date="20241201"
        ),
        make_redemption_with_miles("pending", "1", 40, status="PENDING"),
    ]
    totals_by_partner_type = [
        ("ALL", 2, 1, 30, 20),
        ("ALLIANCE_PARTNER", 1, 1, 20, 20),
        ("INTERNAL", 1, 1, 10, 0),
    ]
    assert run("redemption_demographic_cube", members=[member()], flat=redemptions) == [
        (country, tier, age_band, *totals)
        for country in ("ALL", "USA")
        for tier in ("ALL", "Gold")
        for age_band in ("40-59", "ALL")
        for totals in totals_by_partner_type
    ]


def test_top_members_by_country(run):
    member_ids = [str(number) for number in range(1, 13)]
    redemptions = [
        make_redemption_with_miles(member_id, member_id, 10) for member_id in member_ids
    ]
    redemptions += [
        make_redemption_with_miles("more", "9", 80),
        make_redemption_with_miles("pending", "8", 99, status="PENDING"),
    ]
    columns = "member_rank member_id transactions total_miles miles_share"
    tied_ids = ["1", "10", "11", "12", "2", "3", "4", "5", "6"]
    assert run(
        "top_members_by_country",
        columns,
        members=map(member, member_ids),
        flat=redemptions,
    ) == [
        (1, "9", 2, 90, 0.45),
        *(
            (rank, member_id, 1, 10, 0.05)
            for rank, member_id in enumerate(tied_ids, start=2)
        ),
    ]


def test_enrollment_cohort_activity(run):
    members = [
        member("1"),
        member("idle"),
        member("other cohort", enrollment_date="20190101"),
    ]
    tenures = (-400, -1, 0, 364, 365)
    txn_dates = [days_after(date(2020, 3, 1), tenure) for tenure in tenures]
    redemptions = [
        make_redemption_with_miles(txn_date, "1", 10, txn_date=txn_date)
        for txn_date in txn_dates
    ]
    assert run("enrollment_cohort_activity", members=members, flat=redemptions) == [
        (2020, -1, 2, 1, 0.5, 2, 20),
        (2020, 0, 2, 1, 0.5, 2, 20),
        (2020, 1, 2, 1, 0.5, 1, 10),
    ]


def test_redemption_status_transitions(run):
    redemptions = [
        make_redemption_with_miles(
            "a", "1", 100, at=load_timestamp(1, 1, 23), status="PENDING"
        ),
        make_redemption_with_miles("a", "1", 70, at=load_timestamp(1, 2)),
        make_redemption_with_miles(
            "a", "1", 5, at=load_timestamp(1, 2), status="PENDING"
        ),
        make_redemption_with_miles("a", "2", 70, at=load_timestamp(1, 12)),
        make_redemption_with_miles(
            "b", "1", 10, at=load_timestamp(1, 1), status="PENDING"
        ),
        make_redemption_with_miles(
            "b", "1", 0, at=load_timestamp(1, 2), status="CANCELLED"
        ),
        make_redemption_with_miles("b", "1", 10, at=load_timestamp(1, 5)),
    ]
    assert run("redemption_status_transitions", flat=redemptions) == [
        ("COMPLETED", "COMPLETED", 1, 0, 1, 0, 10),
        ("PENDING", "COMPLETED", 2, 1, 0, -30, 2.5),
    ]


def test_member_country_and_tier_moves(run):
    members = [
        member(),
        member(at=load_timestamp(2), country="us", tier_code="gld", is_active="I"),
        member(at=load_timestamp(3, 1), country="IN", tier_code="PLT"),
        member(at=load_timestamp(3, 2), tier_code="PLT"),
        member(at=load_timestamp(3, 31), country="IN", tier_code="PLT"),
        member(at=load_timestamp(4), country="CA", last_flight_date="20200101"),
    ]
    assert run("member_country_and_tier_moves", members=members) == [
        ("country", date(2024, 3, 1), "IND", "USA", 1, 1),
        ("country", date(2024, 3, 1), "USA", "IND", 2, 1),
        ("tier_code", date(2024, 3, 1), "GLD", "PLT", 1, 1),
    ]


def test_partner_feed_scorecard(run):
    redemptions = [
        *(
            make_redemption(at=load_timestamp(7, day), txn_date="20240703")
            for day in (1, 5, 6)
        ),
        make_redemption(
            member_id="unknown", at=load_timestamp(7, 31), partner=" homeair "
        ),
        *(make_redemption(partner=partner, status="LOST") for partner in (None, "")),
    ]
    assert run("partner_feed_scorecard", members=[member()], flat=redemptions) == [
        ("", date(2024, 1, 1), 2, 2, 0, None, None),
        ("HOMEAIR", date(2024, 7, 1), 4, 0, 1, 2, 30),
    ]


def test_orphan_backlog(run):
    members = [
        member("9", country="ZZ"),
        member("9", load_timestamp(2), is_active=""),
        member(" 10", dob=""),
    ]
    redemptions = [
        make_redemption_with_miles("a", "9", 999, source_file_name="first.json"),
        make_redemption_with_miles("a", "9", 50, at=load_timestamp(2)),
        make_redemption_with_miles(
            "b", "9", 70, status="CANCELLED", txn_date="20240101"
        ),
        make_redemption_with_miles("c", "10", 50),
        make_redemption_with_miles("d", "1", 80, status="CANCELLED"),
    ]
    assert run("orphan_backlog", members=members, flat=redemptions) == [
        ("1", UNKNOWN, 1, 0, date(2024, 7, 1), None, 3),
        ("10", UNKNOWN, 1, 50, date(2024, 7, 1), None, 1),
        ("9", QUARANTINED, 2, 50, date(2024, 1, 1), "R07:INVALID_IS_ACTIVE_FLAG", 2),
    ]


def test_rule_failure_trend(run):
    redemptions = [
        make_redemption(),
        make_redemption(),
        make_redemption(""),
        make_redemption("", status=None),
    ]
    redemptions.append(make_redemption(at=load_timestamp(1, 3)))
    result = run("rule_failure_trend", flat=redemptions)
    assert len(result) == 3 * 5
    assert [row[1:] for row in result if row[2] in ("R01", "R05")] == [
        (date(2024, 1, 1), "R01", 4, 2, 1, 0.5),
        (date(2024, 1, 1), "R05", 4, 1, 0, 0.25),
        (date(2024, 1, 2), "R01", 0, 0, 0, None),
        (date(2024, 1, 2), "R05", 0, 0, 0, None),
        (date(2024, 1, 3), "R01", 1, 0, 0, 0),
        (date(2024, 1, 3), "R05", 1, 0, 0, 0),
    ]


def test_rows_lost_to_null_codes(run):
    members = [
        member(),
        member(tier_code=""),
        member(tier_code=None, country="ZZ"),
        *[member(tier_code=None, is_active=None)] * 3,
    ]
    assert run(
        "rows_lost_to_null_codes", members=members, flat=[make_redemption(status=None)]
    ) == [
        ("members", "members.txt", 1, 2, 1, 3),
        ("redemptions", "redemptions.json", 0, 0, 0, 1),
    ]


def test_duplicate_key_violations(run):
    members = [
        member("1"),
        member("1", load_timestamp(2), source_file_name="again.txt"),
        member(" 1"),
    ]
    redemptions = [
        *(make_redemption("", partner=partner) for partner in (None, None, "")),
        *(make_redemption(txn_id) for txn_id in (None, None, "t", "T")),
    ]
    assert run("duplicate_key_violations", members=members, flat=redemptions) == [
        ("raw_member_feed", "1", 2, 2, 1, load_timestamp(1), load_timestamp(2)),
        ("raw_redemption_feed", "", 3, 1, 2, load_timestamp(1), load_timestamp(1)),
    ]


def test_accepted_value_violations(run):
    members = [
        member(tier_code=" gld ", is_active=None),
        member(tier_code="dia", is_active=" "),
        member(at=load_timestamp(2), tier_code="DIA ", source_file_name="other.txt"),
    ]
    redemptions = [make_redemption(status="pending\t")]
    assert run("accepted_value_violations", members=members, flat=redemptions) == [
        (
            "raw_member_feed",
            "is_active",
            "",
            1,
            1,
            load_timestamp(1),
            load_timestamp(1),
        ),
        (
            "raw_member_feed",
            "tier_code",
            "DIA",
            2,
            2,
            load_timestamp(1),
            load_timestamp(2),
        ),
        (
            "raw_redemption_feed",
            "status",
            "PENDING\t",
            1,
            1,
            load_timestamp(1),
            load_timestamp(1),
        ),
    ]


def test_country_code_coverage(run):
    member_countries = [
        ("1", " us"),
        (" 1", "US"),
        ("", "US"),
        ("2", None),
        ("3", ""),
        ("4", "036"),
    ]
    members = [
        member(member_id, country=country) for member_id, country in member_countries
    ]
    assert run("country_code_coverage", members=members) == [
        ("", None, None, "UNMAPPED", 2, 2),
        ("036", None, None, "UNMAPPED", 1, 1),
        ("AU", "AUS", "Australia", "UNUSED", 0, 0),
        ("CA", "CAN", "Canada", "UNUSED", 0, 0),
        ("IN", "IND", "India", "UNUSED", 0, 0),
        ("PHIL", "PHL", "Philippines", "UNUSED", 0, 0),
        ("US", "USA", "United States", "MAPPED", 3, 1),
        ("USA", "USA", "United States", "UNUSED", 0, 0),
    ]


def test_member_file_layout_drift(run):
    record = make_member_line()
    raw_lines = [
        HEADER,
        "",
        record,
        f"{record}|",
        f"{record}||",
        "| D ",
        "|d",
        HEADER,
        record,
    ]
    lines = [
        {"source_file_name": "m", "byte_offset": 100 * index + 5, "line": text}
        for index, text in enumerate(raw_lines)
    ]
    assert run("member_file_layout_drift", lines=reversed(lines)) == [
        ("m", False, "D", 2, "SHORT", 1, 6),
        ("m", False, "D", 12, "STANDARD", 2, 3),
        ("m", False, "D", 13, "WITH_POST_CODE", 1, 4),
        ("m", False, "D", 14, "LONG", 1, 5),
        ("m", False, "H", 12, "STANDARD", 1, 8),
        ("m", False, "OTHER", 1, "SHORT", 1, 2),
        ("m", False, "OTHER", 2, "SHORT", 1, 7),
        ("m", True, "H", 12, "STANDARD", 1, 1),
    ]


def test_document_key_drift(run):
    documents = [
        make_document(
            '{"member_id": 1e50, "redemptions": [{"Status": null, "txn_id": {"a": 1}}, 5]}'
        ),
        make_document(
            '{"member_id": 2, "redemptions": {"first": {"txn_id": "T"}}}',
            load_timestamp(2),
        ),
        make_document('[{"member_id": "in an array"}]'),
    ]
    assert run("document_key_drift", documents=documents) == [
        (
            "document",
            "member_id",
            "number",
            2,
            load_timestamp(1),
            load_timestamp(2),
            True,
        ),
        (
            "document",
            "redemptions",
            "array",
            1,
            load_timestamp(1),
            load_timestamp(1),
            True,
        ),
        (
            "document",
            "redemptions",
            "object",
            1,
            load_timestamp(2),
            load_timestamp(2),
            True,
        ),
        ("element", "Status", "null", 1, load_timestamp(1), load_timestamp(1), False),
        ("element", "txn_id", "object", 1, load_timestamp(1), load_timestamp(1), True),
    ]


def test_verify_landing_counts(run):
    result = run("verify_landing_counts", members=[member(), member(), member(None)])
    assert result == [("RAW_MEMBER_FEED", 3), ("RAW_REDEMPTION_FEED_HIST", 0)]


def test_list_load_history(run):
    log = [
        {"log_id": log_id, "load_timestamp": load_timestamp(month)}
        for log_id, month in [(9, 1), (2, 3), (5, 3)]
    ]
    assert run("list_load_history", "list_position log_id", log=log) == [
        (1, 5),
        (2, 2),
        (3, 9),
    ]


def test_reconcile_load_log(run):
    entries = [
        (MEMBER_TARGET, "twice", 1),
        (MEMBER_TARGET, "twice", 1),
        (MEMBER_TARGET, "extra", 0),
        (MEMBER_TARGET, "failed", 0),
        (DOCUMENT_TARGET, "twice", 4),
        ("RAW.OTHER", "unlogged", 1),
    ]
    log = [
        dict(zip(("target_table", "source_file_name", "rows_loaded"), e))
        for e in entries
    ]
    loaded_rows = [
        ("twice", 1),
        ("twice", 2),
        ("extra", 1),
        ("unlogged", 1),
        ("unlogged", 1),
    ]
    members = [
        member(at=load_timestamp(month), source_file_name=name)
        for name, month in loaded_rows
    ]
    assert run("reconcile_load_log", members=members, log=log) == [
        (MEMBER_TARGET, "extra", 1, 0, 1, 1, "ROWS_EXTRA"),
        (MEMBER_TARGET, "failed", 1, 0, 0, 0, "MATCH"),
        (MEMBER_TARGET, "twice", 2, 2, 2, 2, "MATCH"),
        (MEMBER_TARGET, "unlogged", 0, 0, 1, 2, "NOT_LOGGED"),
        (DOCUMENT_TARGET, "twice", 1, 4, 0, 0, "ROWS_MISSING"),
    ]


def test_reconcile_member_rows(run):
    members = [
        member("1"),
        member("2", last_flight_date="20241231"),
        member("3", country="ZZ", source_file_row_number=1),
        *(member(member_id, load_timestamp(2)) for member_id in "122"),
        member("3", load_timestamp(2), country="ZZ", source_file_row_number=1),
    ]
    assert run("reconcile_member_rows", members=members) == [
        ("members.txt", load_timestamp(1), 3, 1, 1, 1),
        ("members.txt", load_timestamp(2), 4, 1, 1, 2),
    ]
