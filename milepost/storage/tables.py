"""Table definitions for all warehouse layers."""

from dataclasses import replace

from pyspark.sql.types import BinaryType, BooleanType, DecimalType

from milepost import codes
from milepost.storage.declaration import (
    Field,
    Layer,
    Table,
    bigint,
    day,
    double,
    timestamp_ntz,
    integer,
    text,
    text_fields,
)

_LOAD_FIELDS = (
    timestamp_ntz("ingestion_timestamp", required=True),
    text("source_file_name", required=True),
)
_LINE_LOAD_FIELDS = (*_LOAD_FIELDS, bigint("source_file_row_number", required=True))
_MEMBER_ID = text("member_id", 18, required=True)
_MEMBER_NAME = text("member_name", 255, required=True)
_BY_LOAD_TIME = ("ingestion_timestamp",)

# Raw layer: feed data stored as strings, so malformed values cannot fail a load. The two landing
# tables are append-only, which keeps each load in separate files without a shuffle.

MEMBER_FEED_LINES = Table(
    Layer.RAW,
    "member_feed_lines",
    (
        text("source_file_name"),
        bigint("byte_offset"),
        text("line"),
        timestamp_ntz("arrived_at"),
    ),
    key=("source_file_name", "byte_offset"),
)
REDEMPTION_FEED_LINES = replace(MEMBER_FEED_LINES, name="redemption_feed_lines")

MEMBER_FEED_FIELDS = (
    "member_name",
    "member_id",
    "enrollment_date",
    "last_flight_date",
    "tier_code",
    "agent_name",
    "state",
    "country",
    "post_code",
    "dob",
    "is_active",
)
RAW_MEMBER_FEED = Table(
    Layer.RAW,
    "raw_member_feed",
    (*text_fields(*MEMBER_FEED_FIELDS), *_LINE_LOAD_FIELDS),
    key=("ingestion_timestamp", "source_file_name", "source_file_row_number"),
)

REDEMPTION_DOCUMENTS = Table(
    Layer.RAW,
    "raw_redemption_feed_hist",
    (text("member_id"), text("raw_payload"), *_LOAD_FIELDS, bigint("line_number")),
)

REDEMPTION_FEED_FIELDS = (
    "txn_id",
    "member_id",
    "feed_date",
    "txn_date",
    "partner",
    "miles_redeemed",
    "status",
)


def flat_redemption_table(feed_fields: tuple[str, ...]) -> Table:
    """Build the flattened redemption table definition for the given feed fields."""
    fields = (*text_fields(*feed_fields), *_LOAD_FIELDS)
    return Table(
        Layer.RAW, "raw_redemption_feed", fields, ("txn_id",), cluster_by=_BY_LOAD_TIME
    )


RAW_REDEMPTION_FEED = flat_redemption_table(REDEMPTION_FEED_FIELDS)

# Staging layer: typed, validated data with one row per member or transaction.

COUNTRY_MAPPING = Table(
    Layer.STAGING,
    "country_mapping",
    text_fields("raw_country_code", "standard_country_code", "country_name"),
    key=("raw_country_code",),
)
PROPOSED_COUNTRY_MAPPING = replace(COUNTRY_MAPPING, name="country_mapping_next")

STG_MEMBERS = Table(
    Layer.STAGING,
    "stg_members",
    (
        _MEMBER_ID,
        _MEMBER_NAME,
        day("enrollment_date", required=True),
        day("last_flight_date"),
        day("dob"),
        text("tier_code", 5, required=True),
        text("country", required=True),
        text("is_active", 1, required=True),
        text("agent_name", 255),
        text("state", 5),
        bigint("post_code"),
        integer("age"),
        text("stale_member", 1),
        *_LINE_LOAD_FIELDS,
    ),
    key=("member_id",),
    cluster_by=_BY_LOAD_TIME,
)

STG_REDEMPTIONS = Table(
    Layer.STAGING,
    "stg_redemptions",
    (
        text("txn_id", required=True),
        _MEMBER_ID,
        day("feed_date"),
        day("txn_date", required=True),
        text("partner"),
        bigint("miles_redeemed", required=True),
        text("status", required=True),
        *_LOAD_FIELDS,
    ),
    key=("txn_id",),
    month_of="txn_date",
    partition_by=("month",),
    cluster_by=("txn_date",),
)

ACCEPTED_REDEMPTION_RECORDS = Table(
    Layer.STAGING, "accepted_redemption_records", STG_REDEMPTIONS.fields
)

# The latest version of each transaction, enriched with the member attributes for the live summary.
LIVE_REDEMPTIONS = replace(
    STG_REDEMPTIONS,
    name="live_redemptions",
    fields=(
        *STG_REDEMPTIONS.fields,
        *text_fields(
            "member_country",
            "partner_type",
            "redemption_status",
            "was_stale_at_redemption",
        ),
    ),
    partition_by=("member_country", "month"),
)

MEMBERS_CLEAN_SINCE = Table(
    Layer.STAGING,
    "members_clean_since",
    (text("member_id"), timestamp_ntz("member_clean_at")),
    key=("member_id",),
    cluster_by=("member_clean_at",),
)

RELEASED_REDEMPTIONS = Table(
    Layer.STAGING,
    "released_redemptions",
    (text("txn_id"), text("member_id"), timestamp_ntz("received_at")),
    key=("txn_id", "member_id"),
    cluster_by=("received_at",),
)

# Quarantine layer: records that could not be staged, with the rejection reason.

QUARANTINE_MEMBERS = Table(
    Layer.QUARANTINE,
    "quarantine_members",
    (
        *text_fields(
            "member_id_raw",
            "member_name",
            "enrollment_date_raw",
            "last_flight_date_raw",
        ),
        *text_fields(
            "dob_raw", "tier_code", "country", "is_active", "agent_name", "state"
        ),
        text("post_code_raw"),
        *_LINE_LOAD_FIELDS,
        text("quarantine_reason"),
    ),
    key=("source_file_name", "source_file_row_number"),
    stamp="quarantined_at",
    cluster_by=_BY_LOAD_TIME,
)

QUARANTINE_REDEMPTIONS = Table(
    Layer.QUARANTINE,
    "quarantine_redemptions",
    (
        *text_fields(
            "quarantine_record_id", "txn_id_raw", "member_id_raw", "feed_date_raw"
        ),
        *text_fields("txn_date_raw", "partner", "miles_redeemed_raw", "status_raw"),
        *_LOAD_FIELDS,
        text("quarantine_reason"),
    ),
    key=("quarantine_record_id",),
    stamp="quarantined_at",
    cluster_by=_BY_LOAD_TIME,
)

ORPHAN_REDEMPTIONS = Table(
    Layer.QUARANTINE,
    "orphan_redemptions",
    (*STG_REDEMPTIONS.fields, text("orphan_reason")),
    key=("source_file_name", "txn_id"),
    stamp="detected_at",
    cluster_by=_BY_LOAD_TIME,
)

REJECTED_REDEMPTION_RECORDS = replace(
    QUARANTINE_REDEMPTIONS, name="rejected_redemption_records", key=()
)
ORPHAN_REDEMPTION_RECORDS = replace(
    ORPHAN_REDEMPTIONS, name="orphan_redemption_records", key=()
)

# Valid redemption versions awaiting a valid member record. The orphan table cannot be used for
# this: it keeps one version per transaction and file, regardless of member ID.
HELD_REDEMPTIONS = Table(
    Layer.STAGING,
    "held_redemptions",
    STG_REDEMPTIONS.fields,
    key=("txn_id", "member_id", "source_file_name"),
)
WAITING_REDEMPTIONS = replace(
    RELEASED_REDEMPTIONS, layer=Layer.QUARANTINE, name="waiting_redemptions"
)

# Marts layer: reporting tables.

# The five country tables are partitions of a single table. They are written in one pass, so a
# member whose country changes moves between partitions in the same write.
COUNTRY_MEMBERS = Table(
    Layer.MARTS,
    "country_members",
    (text("country_table", required=True), *STG_MEMBERS.fields),
    key=("country_table", "member_id"),
    stamp="mart_loaded_at",
    partition_by=("country_table",),
    cluster_by=_BY_LOAD_TIME,
)
COUNTRY_TABLES = {
    code: Table(
        Layer.MARTS,
        name,
        STG_MEMBERS.fields,
        key=("member_id",),
        stamp="mart_loaded_at",
        part_of=COUNTRY_MEMBERS,
    )
    for code, name in codes.COUNTRY_TABLE_NAMES.items()
}

REDEMPTION_FACT = Table(
    Layer.MARTS,
    "fct_member_redemptions",
    (
        text("txn_id", required=True),
        _MEMBER_ID,
        day("feed_date"),
        day("txn_date", required=True),
        text("partner", required=True),
        text("partner_type", required=True),
        bigint("miles_redeemed", required=True),
        text("redemption_status", required=True),
        _MEMBER_NAME,
        text("member_tier_code", 5, required=True),
        text("member_tier_name", 20, required=True),
        text("member_country", required=True),
        text("member_state", 5),
        text("member_is_active", 1, required=True),
        integer("member_age"),
        text("member_age_group", 20),
        day("member_enrollment_date", required=True),
        day("member_last_flight_date"),
        integer("member_tenure_days_at_txn"),
        integer("days_since_last_flight_at_txn"),
        text("was_stale_at_redemption", 1),
        timestamp_ntz("redemption_ingestion_timestamp", required=True),
    ),
    key=("txn_id",),
    stamp="mart_loaded_at",
    month_of="txn_date",
    partition_by=("member_country", "month"),
    cluster_by=("txn_date",),
    # This is the largest table, and much of it is IDs and names, which Snappy compresses poorly.
    codec="zstd",
)

COUNTRY_SUMMARY = Table(
    Layer.MARTS,
    "agg_country_redemption_summary",
    (
        *text_fields("member_country", "partner", "partner_type", "redemption_status"),
        bigint("total_transactions"),
        bigint("unique_redeeming_members"),
        bigint("total_miles_redeemed"),
        double("avg_miles_per_txn"),
        bigint("min_miles_redeemed"),
        bigint("max_miles_redeemed"),
        bigint("stale_member_txn_count"),
        bigint("stale_member_miles_redeemed"),
        day("earliest_txn_date"),
        day("latest_txn_date"),
    ),
    key=("member_country", "partner", "partner_type", "redemption_status"),
    stamp="mart_loaded_at",
)

# Monthly partial aggregates per summary group, with the measures that roll up across months.
MONTHLY_TOTALS = Table(
    Layer.MARTS,
    "monthly_summary_totals",
    (
        *text_fields(*COUNTRY_SUMMARY.key),
        day("month"),
        bigint("total_transactions"),
        Field("miles", DecimalType(38, 0)),
        bigint("min_miles_redeemed"),
        bigint("max_miles_redeemed"),
        bigint("stale_member_txn_count"),
        Field("stale_miles", DecimalType(38, 0)),
        day("earliest_txn_date"),
        day("latest_txn_date"),
    ),
    key=(*COUNTRY_SUMMARY.key, "month"),
)

LIVE_COUNTRY_SUMMARY = replace(COUNTRY_SUMMARY, name="live_country_redemption_summary")
LIVE_MONTHLY_TOTALS = replace(MONTHLY_TOTALS, name="live_monthly_summary_totals")

MEMBER_HISTORY = Table(
    Layer.MARTS,
    "member_profile_history",
    (
        text("member_id"),
        integer("version"),
        *text_fields("country", "tier_code", "is_active"),
        timestamp_ntz("valid_from"),
        timestamp_ntz("valid_to"),
    ),
    key=("member_id", "version"),
    stamp="mart_loaded_at",
)

MONTH_END_MEMBERS = Table(
    Layer.MARTS,
    "month_end_members",
    (
        day("month_end"),
        *text_fields("country", "tier_code"),
        bigint("members"),
        bigint("active_members"),
        bigint("stale_members"),
        bigint("no_flight_members"),
    ),
    key=("month_end", "country", "tier_code"),
    stamp="mart_loaded_at",
    partition_by=("month_end",),
)

MEMBER_REDEMPTION_PROFILE = Table(
    Layer.MARTS,
    "member_redemption_profile",
    (
        *text_fields("member_id", "country", "tier_code", "stale_member"),
        bigint("transactions"),
        bigint("completed_miles"),
        bigint("pending_miles"),
        bigint("cancelled_miles"),
        day("first_txn_date"),
        day("last_txn_date"),
        text("top_partner"),
    ),
    key=("member_id",),
    stamp="mart_loaded_at",
)

MONTHLY_MEMBER_SKETCHES = Table(
    Layer.MARTS,
    "monthly_member_sketches",
    (
        *text_fields("txn_month", "member_country", "partner_type"),
        bigint("transactions"),
        Field("members", BinaryType()),
    ),
    key=("txn_month", "member_country", "partner_type"),
    stamp="mart_loaded_at",
)

# Logs layer: job audit logs and data quality results.

INGESTION_LOGS = Table(
    Layer.LOGS,
    "ingestion_logs",
    (
        bigint("log_id"),
        *text_fields(
            "batch_id", "target_table", "source_file_name", "stage_name", "status"
        ),
        bigint("rows_parsed"),
        bigint("rows_loaded"),
        bigint("errors_seen"),
        text("first_error_message"),
        bigint("first_error_line"),
        timestamp_ntz("load_timestamp"),
        text("loaded_by"),
    ),
    key=("log_id",),
)

COUNTRY_TABLE_CHANGES = Table(
    Layer.LOGS,
    "country_table_changes",
    (text("action"), *COUNTRY_MEMBERS.fields),
    stamp="applied_at",
)

_DATA_TEST_FIELDS = text_fields("test_group", "table_name", "column_name", "test")
DATA_TEST_OUTCOMES = Table(
    Layer.LOGS,
    "data_test_outcomes",
    (
        *_DATA_TEST_FIELDS,
        bigint("rows_checked"),
        bigint("failures"),
        Field("passed", BooleanType()),
    ),
    stamp="tested_at",
    partition_by=("test_group",),
)
DATA_TEST_VIOLATIONS = Table(
    Layer.LOGS,
    "data_test_violations",
    (*_DATA_TEST_FIELDS, text("violating_row")),
    stamp="tested_at",
    partition_by=("test_group",),
)

# Externally sourced tables, from which all other tables are derived.
SOURCE_TABLES = (
    MEMBER_FEED_LINES,
    REDEMPTION_FEED_LINES,
    RAW_MEMBER_FEED,
    REDEMPTION_DOCUMENTS,
    RAW_REDEMPTION_FEED,
    COUNTRY_MAPPING,
    PROPOSED_COUNTRY_MAPPING,
    INGESTION_LOGS,
)

# Incrementally maintained tables, mapped to the upstream tables they must be in sync with.
TABLE_DEPENDENCIES = {
    STG_MEMBERS: (RAW_MEMBER_FEED, COUNTRY_MAPPING),
    STG_REDEMPTIONS: (RAW_REDEMPTION_FEED, STG_MEMBERS),
    COUNTRY_MEMBERS: (STG_MEMBERS,),
    REDEMPTION_FACT: (STG_REDEMPTIONS, STG_MEMBERS),
    COUNTRY_SUMMARY: (REDEMPTION_FACT,),
    LIVE_COUNTRY_SUMMARY: (LIVE_REDEMPTIONS,),
}

BY_NAME = {
    table.name: table
    for table in (*globals().values(), *COUNTRY_TABLES.values())
    if isinstance(table, Table)
}
