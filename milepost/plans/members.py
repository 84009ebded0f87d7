"""Transform raw member records into the clean and quarantine member tables."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.attributes import calendar_age, stale_flag
from milepost.functions.parsing import parse_mdy, parse_whole_number, parse_ymd
from milepost.functions.text import normalize_code
from milepost.operators.ranking import first_per_key
from milepost.operators.rules import Rule, apply_rules
from milepost.operators.skew import lookup
from milepost.plans.dead_letters import to_quarantine_rows
from milepost.settings import RunSettings
from milepost.storage import tables

LINEAGE_COLUMNS = tables.RAW_MEMBER_FEED.key
# Sort keys that determine a member's latest record: descending in this order, nulls last.
RECENCY_COLUMNS = ("last_flight_date", *LINEAGE_COLUMNS)

MEMBER_RULES = (
    Rule("R01", "MEMBER_ID_NULL_OR_EMPTY", "member_id <> ''"),
    Rule("R02", "MEMBER_NAME_NULL_OR_EMPTY", "member_name <> ''"),
    Rule("R03", "ENROLLMENT_DATE_UNPARSEABLE", "enrollment_date IS NOT NULL"),
    Rule("R04", "INVALID_COUNTRY", "mapped_country IS NOT NULL"),
    Rule.code_list("R05", "INVALID_TIER_CODE", "tier_code", codes.TIER_CODES),
    Rule("R06", "DOB_INVALID_OR_FUTURE", "dob <= run_date"),
    Rule.code_list("R07", "INVALID_IS_ACTIVE_FLAG", "is_active", codes.ACTIVITY_FLAGS),
    Rule(
        "R08",
        "POST_CODE_NON_NUMERIC",
        "coalesce(trim(landed.post_code), '') = '' OR post_code IS NOT NULL",
    ),
)


def latest_record_first() -> list[Column]:
    """Return the sort order that ranks a member's current record first."""
    return [F.desc_nulls_last(column) for column in RECENCY_COLUMNS]


def latest_load_first() -> list[Column]:
    """Return the sort order that ranks the last ingested record first, regardless of content."""
    return [F.desc(column) for column in LINEAGE_COLUMNS]


def validate_members(
    raw_df: DataFrame, country_mapping: DataFrame, settings: RunSettings
) -> DataFrame:
    """Parse raw member records and apply the validation rules without dropping any rows.

    The result has the staging columns, `is_valid`, `quarantine_reason`, and the raw feed values in
    the `landed` struct. Clean and rejected rows both derive from it, which keeps them consistent.
    """
    parsed_df = raw_df.withColumns(
        {
            "landed": F.struct(*tables.MEMBER_FEED_FIELDS),
            **{
                name: F.trim(name)
                for name in ("member_id", "member_name", "agent_name", "state")
            },
            **{
                name: normalize_code(name)
                for name in ("tier_code", "country", "is_active")
            },
            **{
                name: parse_ymd(name)
                for name in ("enrollment_date", "last_flight_date")
            },
            "dob": parse_mdy("dob"),
            "post_code": parse_whole_number("post_code"),
            "run_date": F.lit(settings.run_date),
        }
    )
    country_lookup = country_mapping.select(
        F.col("raw_country_code").alias("country"),
        F.col("standard_country_code").alias("mapped_country"),
    )
    normalized_df = lookup(parsed_df, country_lookup, "country", "left").withColumn(
        "country", F.coalesce("mapped_country", "country")
    )
    return apply_rules(
        with_run_date_columns(normalized_df, settings.run_date),
        MEMBER_RULES,
        settings.lenient,
    )


def with_run_date_columns(members: DataFrame, run_date: date) -> DataFrame:
    """Set the columns that depend on the run date and can change without a record update."""
    return members.withColumns(_run_date_columns(run_date))


def filter_outdated_members(members: DataFrame, run_date: date) -> DataFrame:
    """Return the member rows that `with_run_date_columns` would change."""
    run_date_cols = _run_date_columns(run_date)
    expected = F.struct(*(value.alias(name) for name, value in run_date_cols.items()))
    return members.where(F.struct(*run_date_cols) != expected)


def valid_records(validated_df: DataFrame) -> DataFrame:
    """Return all records that pass validation, including superseded ones."""
    return validated_df.where("is_valid").select(tables.STG_MEMBERS.columns)


def current_members(validated_df: DataFrame) -> DataFrame:
    """Return each member's latest valid record, ignoring any newer invalid records."""
    return first_per_key(
        valid_records(validated_df), ["member_id"], latest_record_first()
    )


def rejected_members(validated_df: DataFrame) -> DataFrame:
    """Return all records that fail validation, with their raw values and all failure reasons."""
    return to_quarantine_rows(validated_df, tables.QUARANTINE_MEMBERS)


def quarantined_members(validated_df: DataFrame) -> DataFrame:
    """Return one quarantine row per file and line, from the latest load in which it failed."""
    key = tables.QUARANTINE_MEMBERS.key
    return first_per_key(rejected_members(validated_df), key, latest_load_first())


def _run_date_columns(run_date: date) -> dict[str, Column]:
    return {
        "age": calendar_age("dob", run_date),
        "stale_member": stale_flag("last_flight_date", F.lit(run_date)),
    }
