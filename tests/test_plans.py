"""Tests for each table's transformation and validation rules, using synthetic records."""

from dataclasses import replace
from datetime import date, datetime
from hashlib import md5

from milepost import codes
from milepost.plans import marts, members, redemptions
from milepost.storage import tables
from tests.support.rows import (
    SETTINGS,
    assessed_members,
    assessed_redemptions,
    frame,
    load_timestamp,
    member,
    make_redemption,
    values,
)


def test_member_fields_are_typed_and_standardised(spark):
    raw_record = member(
        " 007 ", tier_code="slv ", country=" phil", dob="12311985", post_code="0400.5"
    )
    row = assessed_members(spark, raw_record).first()
    assert (row.member_id, row.tier_code, row.country, row.post_code) == (
        "007",
        "SLV",
        "PHL",
        401,
    )
    assert (row.dob, row.age, row.stale_member) == (date(1985, 12, 31), 40, "Y")
    assert row.is_valid


def test_each_member_rule_sets_its_quarantine_reason(spark):
    cases = [
        ({"member_id": " "}, "R01:MEMBER_ID_NULL_OR_EMPTY"),
        ({"member_name": None}, "R02:MEMBER_NAME_NULL_OR_EMPTY"),
        ({"enrollment_date": "20201301"}, "R03:ENROLLMENT_DATE_UNPARSEABLE"),
        ({"country": "ZZ"}, "R04:INVALID_COUNTRY"),
        ({"tier_code": None}, "R05:INVALID_TIER_CODE"),
        ({"dob": "01162025"}, "R06:DOB_INVALID_OR_FUTURE"),
        ({"is_active": ""}, "R07:INVALID_IS_ACTIVE_FLAG"),
        ({"post_code": "AB12"}, "R08:POST_CODE_NON_NUMERIC"),
        (
            {"is_active": "X", "country": None},
            "R04:INVALID_COUNTRY | R07:INVALID_IS_ACTIVE_FLAG",
        ),
        (
            {
                "dob": "01152025",
                "post_code": " ",
                "last_flight_date": "never",
                "state": None,
            },
            None,
        ),
    ]
    validated_df = assessed_members(spark, *(member(**fields) for fields, _ in cases))
    actual = values(
        validated_df, "source_file_row_number", "quarantine_reason", "is_valid"
    )
    assert [row[1:] for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]


def test_lenient_mode_excludes_null_code_from_staging_and_quarantine(spark):
    lenient_settings = replace(SETTINGS, lenient=True)
    validated_df = assessed_members(
        spark, member(tier_code=None), settings=lenient_settings
    )
    assert members.current_members(validated_df).isEmpty()
    assert members.quarantined_members(validated_df).isEmpty()


def test_deduplication_prefers_latest_flight_then_load_file_and_line(spark):
    duplicate_pairs = [
        ({"last_flight_date": "20240602"}, {"at": load_timestamp(9)}),
        ({}, {"at": load_timestamp(9), "last_flight_date": None}),
        ({"at": load_timestamp(9)}, {"source_file_name": "z.txt"}),
        ({"source_file_name": "a.txt"}, {"source_file_name": "Z.txt"}),
        ({"source_file_row_number": 10}, {"source_file_row_number": 9}),
        ({}, {"last_flight_date": "20241231", "country": "ZZ"}),
    ]
    records = [
        member(str(index), state=outcome, **fields)
        for index, pair in enumerate(duplicate_pairs)
        for outcome, fields in zip(("won", "lost"), pair)
    ]
    current_df = members.current_members(assessed_members(spark, *records))
    assert values(current_df, "state") == ["won"] * len(duplicate_pairs)


def test_quarantine_keeps_raw_values_from_latest_rejected_load(spark):
    records = [
        member(" 1 ", load_timestamp(month), dob=dob, source_file_row_number=2)
        for month, dob in [(1, "first"), (2, " second "), (3, "03051985")]
    ]
    quarantined_df = members.quarantined_members(assessed_members(spark, *records))
    assert values(quarantined_df, "member_id_raw", "dob_raw") == [(" 1 ", " second ")]


def test_each_redemption_rule_sets_its_quarantine_reason(spark):
    cases = {
        "R01:TXN_ID_NULL_OR_EMPTY": {"txn_id": None},
        "R02:MEMBER_ID_NULL_OR_EMPTY": {"member_id": " "},
        "R03:TXN_DATE_UNPARSEABLE": {"txn_date": "2024-07-01"},
        "R04:MILES_REDEEMED_INVALID_OR_NON_POSITIVE": {"miles_redeemed": "0.4"},
        "R05:INVALID_STATUS": {"status": None},
        None: {
            "miles_redeemed": "0.5",
            "status": " pending",
            "partner": None,
            "feed_date": "?",
        },
    }
    records = (
        make_redemption(**fields, source_file_name=str(reason))
        for reason, fields in cases.items()
    )
    actual = values(
        assessed_redemptions(spark, *records), "source_file_name", "quarantine_reason"
    )
    assert dict(actual) == {str(reason): reason for reason in cases}


def test_quarantined_redemptions_are_deduplicated_by_record_id(spark):
    loaded_at = datetime(2024, 1, 2, 3, 4, 5, 678_999)
    versions = (
        make_redemption(None, " 1", loaded_at, status=status)
        for status in ("PENDING", None)
    )
    quarantined_df = redemptions.quarantined_redemptions(
        assessed_redemptions(spark, *versions)
    )
    record_id = md5(
        b"| 1|20240701|redemptions.json|2024-01-02 03:04:05.678"
    ).hexdigest()
    assert values(quarantined_df, "quarantine_record_id", "status_raw") == [
        (record_id, None)
    ]


def test_invalid_or_orphaned_update_keeps_previous_version(spark, either_plans):
    validated_df = assessed_redemptions(
        spark,
        *(
            make_redemption(txn_id)
            for txn_id in ("revised", "invalid", "orphaned", "tied")
        ),
        make_redemption(" revised", at=load_timestamp(2), status="PENDING"),
        make_redemption(
            "invalid", at=load_timestamp(2), status="PENDING", miles_redeemed="0"
        ),
        make_redemption("orphaned", "2", load_timestamp(2), status="PENDING"),
        make_redemption("tied", status="CANCELLED"),
    )
    members_df = members.current_members(assessed_members(spark, member()))
    assert values(
        redemptions.current_redemptions(validated_df, members_df), "txn_id", "status"
    ) == [
        ("invalid", "COMPLETED"),
        ("orphaned", "COMPLETED"),
        ("revised", "PENDING"),
        ("tied", "CANCELLED"),
    ]


def test_orphan_reason_distinguishes_quarantined_and_unknown_members(
    spark, either_plans
):
    invalid_records = (
        member(member_id, country="ZZ") for member_id in ("1", "2", "2", " 3")
    )
    members_df = assessed_members(spark, member("1"), *invalid_records)
    status_df = redemptions.member_clean_status(
        members.current_members(members_df), members.quarantined_members(members_df)
    )
    redemptions_df = assessed_redemptions(
        spark, *(make_redemption(f"T{n}", str(n)) for n in (1, 2, 2, 3, 4))
    )
    assert values(
        redemptions.orphaned_redemptions(redemptions_df, status_df),
        "txn_id",
        "orphan_reason",
    ) == [
        ("T2", codes.MEMBER_QUARANTINED),
        ("T3", codes.MEMBER_UNKNOWN),
        ("T4", codes.MEMBER_UNKNOWN),
    ]


def test_relocated_member_is_routed_to_new_country_only(spark):
    relocated = member(country="AU", last_flight_date="20241001")
    routed_df = marts.route_members(
        members.current_members(assessed_members(spark, member(), relocated))
    )
    assert values(routed_df, "country_table") == ["table_australia"]


def test_fact_and_summary(spark):
    members_df = assessed_members(
        spark, member("1"), member("2", last_flight_date=None)
    )
    redemptions_df = assessed_redemptions(
        spark,
        make_redemption("T1", "1", txn_date="20240830", miles_redeemed="1"),
        make_redemption("T2", "1", txn_date="20240831", miles_redeemed="2"),
        make_redemption("T3", "2", txn_date="20200229", miles_redeemed="2"),
    )
    profiles_df = marts.member_profiles(members.current_members(members_df))
    fact_df = marts.fact_from_feed(redemptions_df, profiles_df, "homeair")
    duration_columns = ["member_tenure_days_at_txn", "days_since_last_flight_at_txn"]
    assert values(fact_df, "txn_id", *duration_columns, "was_stale_at_redemption") == [
        ("T1", 1643, 90, "N"),
        ("T2", 1644, 91, "Y"),
        ("T3", -1, None, None),
    ]
    group_key = ("USA", "HomeAir", "INTERNAL", "COMPLETED")
    date_range = (date(2020, 2, 29), date(2024, 8, 31))
    assert marts.country_summary(fact_df).collect() == [
        (*group_key, 3, 2, 5, 1.67, 1, 2, 1, 2, *date_range)
    ]
