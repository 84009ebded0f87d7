"""Tests for reports and monitoring, using synthetic histories with hand-calculated results."""

from datetime import date

from milepost.plans import marts
from milepost.plans.members import current_members
from milepost.quality import drift, failures, freshness, reconciliation
from milepost.reports import history, members, redemptions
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


def make_single_member_df(spark):
    """Return a current-members DataFrame with only member 1, who last flew on 1 June 2024."""
    return current_members(assessed_members(spark, member()))


def build_redemption_fact(spark, *records):
    profiles_df = marts.member_profiles(make_single_member_df(spark))
    return marts.fact_from_feed(
        assessed_redemptions(spark, *records), profiles_df, "HomeAir"
    )


def spent(day, miles, **fields):
    return make_redemption(
        f"{day}/{miles}", txn_date=day, miles_redeemed=str(miles), **fields
    )


def make_round_trip_moves(spark):
    """Build a member's move to India in March and back in May, with an outdated record between."""
    return assessed_members(
        spark,
        member(at=load_timestamp(1), last_flight_date="20231201"),
        member(at=load_timestamp(2), last_flight_date="20231201", country="us"),
        member(at=load_timestamp(3), last_flight_date="20240101", country="IN"),
        member(at=load_timestamp(4), last_flight_date="20230101", country="CA"),
        member(at=load_timestamp(5), last_flight_date="20240430"),
    )


def test_profile_periods_ignore_unchanged_and_outdated_records(spark):
    periods_df = history.profile_periods(make_round_trip_moves(spark))
    assert values(periods_df, "version", "country", "valid_from", "valid_to") == [
        (1, "USA", load_timestamp(1), load_timestamp(3)),
        (2, "IND", load_timestamp(3), load_timestamp(5)),
        (3, "USA", load_timestamp(5), None),
    ]


def test_month_end_snapshots_use_point_in_time_profile_and_staleness(spark):
    snapshots_df = history.month_end_member_base(make_round_trip_moves(spark))
    assert values(snapshots_df, "month_end", "country", "stale_members") == [
        (date(2024, 1, 31), "USA", 0),
        (date(2024, 2, 29), "USA", 0),
        (date(2024, 3, 31), "IND", 0),
        (date(2024, 4, 30), "IND", 1),
        (date(2024, 5, 31), "USA", 0),
    ]


def test_backfill_overwrites_only_the_requested_month_end(spark, warehouse):
    with warehouse.transaction() as tx:
        history.backfill_month_ends(tx, make_round_trip_moves(spark))
        corrected_df = assessed_members(
            spark, member(country="AU"), member(at=load_timestamp(5))
        )
        history.backfill_month_ends(tx, corrected_df, [date(2024, 2, 29)])
    stored_rows = values(
        warehouse.read(tables.MONTH_END_MEMBERS), "month_end", "country"
    )
    assert [country for _, country in stored_rows] == [
        "USA",
        "AUS",
        "IND",
        "IND",
        "USA",
    ]


def test_redemption_joins_to_profile_as_of_transaction_date(spark):
    fact_df = build_redemption_fact(
        spark, *(spent(day, 1) for day in ("20231231", "20240229", "20240301"))
    )
    result_df = history.profiles_at_transaction(fact_df, make_round_trip_moves(spark))
    assert [
        row[1:]
        for row in values(result_df, "txn_date", "country_at_txn", "current_country")
    ] == [
        (None, "USA"),
        ("USA", "USA"),
        ("IND", "USA"),
    ]


def test_late_arriving_records_restate_a_closed_month(spark):
    versions_df = assessed_redemptions(
        spark,
        make_redemption("on time", at=load_timestamp(7, 31, 23)),
        make_redemption("late", at=load_timestamp(8), miles_redeemed="300"),
        make_redemption("withdrawn", at=load_timestamp(7), miles_redeemed="50"),
        make_redemption("withdrawn", at=load_timestamp(9), status="CANCELLED"),
    )
    result_df = history.restatements(
        versions_df, make_single_member_df(spark).select("member_id")
    )
    assert result_df.collect() == [(date(2024, 7, 1), 2, 2, 1050, 1300, 250)]


def test_growth_requires_previous_month_and_year_to_date_resets(spark):
    miles_by_date = {"20241001": 10, "20241201": 20, "20250101": 30}
    null_partner = spent("20250101", 90, partner=None)
    trend_df = redemptions.partner_trend(
        build_redemption_fact(
            spark, null_partner, *map(spent, miles_by_date, miles_by_date.values())
        )
    )
    home_airline_df = trend_df.where("partner = 'HOMEAIR'")
    assert values(
        home_airline_df, "total_miles", "country_share", "growth", "year_to_date_miles"
    ) == [
        (10, 1.0, None, 10),
        (20, 1.0, None, 30),
        (30, 0.25, 0.5, 30),
    ]


def test_cash_out_peak_uses_30_day_window_and_breaks_ties_by_earliest_date(spark):
    miles_by_date = {"20240701": 100, "20241001": 100, "20241030": 100, "20241031": 100}
    cancelled = spent("20241031", 900, status="CANCELLED")
    result_df = redemptions.cash_outs(
        build_redemption_fact(
            spark, cancelled, *map(spent, miles_by_date, miles_by_date.values())
        )
    )
    assert result_df.collect() == [
        ("1", "USA", 3, 300, 0.75, 152, 200, date(2024, 10, 30))
    ]


def test_accounts_are_linked_across_a_name_change(spark):
    validated_df = assessed_members(
        spark,
        member("9", member_name="zoë old"),
        member("10", member_name="ZOË OLD"),
        member("10", member_name="Zoë New"),
        member("11", member_name="Zoë New"),
        member("12", member_name="Zoë New", dob="03061985"),
        member("13", member_name="Zoe New"),
    )
    assert values(
        members.linked_accounts(validated_df), "member_id", "person_id", "account_count"
    ) == [
        ("10", "10", 3),
        ("11", "10", 3),
        ("12", "12", 1),
        ("13", "13", 1),
        ("9", "10", 3),
    ]


def test_correction_must_follow_the_latest_rejection(spark):
    rejected = [
        member(member_id, load_timestamp(3), country="ZZ")
        for member_id in ("fixed", "never", "same load")
    ]
    valid = [member("fixed", load_timestamp(3, day)) for day in (5, 9)] + [
        member("same load", load_timestamp(3))
    ]
    recovery_df = failures.member_recovery(assessed_members(spark, *rejected, *valid))
    assert values(recovery_df, "member_id", "outcome", "days_to_correct") == [
        ("fixed", "CORRECTED", 4),
        ("never", "NEVER_CLEAN", None),
        ("same load", "OLDER_RECORD_IN_FORCE", None),
    ]


def test_reconciliation_counts_exactly_one_duplicate_as_clean(spark):
    records = [make_redemption()] * 3 + [
        make_redemption(member_id="2"),
        make_redemption(miles_redeemed="-5"),
    ]
    validated_df = assessed_redemptions(spark, *records)
    outcomes_df = reconciliation.redemption_row_outcomes(
        validated_df, make_single_member_df(spark)
    )
    assert values(outcomes_df, "fate", "row_count", "miles") == [
        ("CLEAN", 1, 1000),
        ("ORPHAN", 1, 1000),
        ("REJECTED", 1, -5),
        ("SUPERSEDED", 2, 2000),
    ]


def test_drift_reports_lines_changed_added_or_removed_by_any_load(spark):
    lines_by_month = {1: (2, 3, 4), 2: (2, 3), 3: (2, 3, 5)}
    records = {
        (month, line): member(at=load_timestamp(month), source_file_row_number=line)
        for month, lines in lines_by_month.items()
        for line in lines
    }
    records[2, 3] |= {"state": None, "country": "ZZ"}
    changes_df = drift.changed_reloaded_lines(
        assessed_members(spark, *records.values())
    )
    columns = (
        "source_file_row_number",
        "file_loads",
        "loads",
        "rejected_loads",
        "changed_fields",
    )
    assert values(changes_df, *columns, "first_ingested") == [
        (3, 3, 3, 1, "state,country", load_timestamp(1)),
        (4, 3, 1, 0, "", load_timestamp(1)),
        (5, 3, 1, 0, "", load_timestamp(3)),
    ]


def test_freshness_only_considers_loads_up_to_the_run_date(spark):
    attempts = [
        ("a", 1, "FAILED"),
        ("a", 2, "LOADED"),
        ("b", 9, "LOADED"),
        ("c", 20, "FAILED"),
    ]
    log_records = (
        {
            "target_table": tables.RAW_MEMBER_FEED.qualified_name,
            "source_file_name": file_name,
            "load_timestamp": load_timestamp(12, day),
            "status": status,
        }
        for file_name, day, status in attempts
    )
    logs_df = frame(spark, tables.INGESTION_LOGS, log_records)
    result_df = freshness.feed_freshness(logs_df, SETTINGS.run_date, allowed_days=37)
    assert sorted(result_df.collect()) == [
        ("RAW.RAW_MEMBER_FEED", load_timestamp(12, 9), 37, False, 2, 7, 1),
        ("RAW.RAW_REDEMPTION_FEED_HIST", None, None, True, 0, None, 0),
    ]
    earlier_df = freshness.feed_freshness(logs_df, load_timestamp(12, 8).date())
    assert min(earlier_df.collect()) == (
        "RAW.RAW_MEMBER_FEED",
        load_timestamp(12, 2),
        6,
        True,
        1,
        None,
        0,
    )
