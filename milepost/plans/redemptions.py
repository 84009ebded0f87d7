"""Transform flattened redemption records into the clean, orphan and quarantine tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.parsing import parse_whole_number, parse_ymd
from milepost.functions.text import normalize_code, record_hash, format_timestamp
from milepost.operators.ranking import prune_and_repartition, first_per_key
from milepost.operators.rules import Rule, apply_rules
from milepost.operators.sieve import Sieve, should_use_bloom_filter
from milepost.operators.skew import find_hot_keys, flag_matches, lookup
from milepost.plans.dead_letters import to_quarantine_rows
from milepost.storage import tables
from milepost.storage.scratch import materialize

REDEMPTION_RULES = (
    Rule("R01", "TXN_ID_NULL_OR_EMPTY", "txn_id <> ''"),
    Rule("R02", "MEMBER_ID_NULL_OR_EMPTY", "member_id <> ''"),
    Rule("R03", "TXN_DATE_UNPARSEABLE", "txn_date IS NOT NULL"),
    Rule("R04", "MILES_REDEEMED_INVALID_OR_NON_POSITIVE", "miles_redeemed > 0"),
    Rule.code_list("R05", "INVALID_STATUS", "status", codes.STATUSES),
)

# Break ties within a file and load in ascending order so that reruns are deterministic.
TIE_BREAKERS = (
    "status",
    "member_id",
    "feed_date",
    "txn_date",
    "partner",
    "miles_redeemed",
)
# Equivalent tie-breakers for rejected rows that share a record ID.
DEAD_LETTER_ORDER = (
    "status_raw",
    "feed_date_raw",
    "partner",
    "miles_redeemed_raw",
    "txn_id_raw",
    "member_id_raw",
    "txn_date_raw",
    "ingestion_timestamp",
)


def latest_version_first(tie_breakers: tuple[str, ...] = TIE_BREAKERS) -> list[Column]:
    """Return the sort order that ranks a transaction's current version first."""
    recency_order = [F.desc("ingestion_timestamp"), F.desc("source_file_name")]
    return [*recency_order, *map(F.asc_nulls_first, tie_breakers)]


def validate_redemptions(flat: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse flattened records and apply the validation rules without dropping any rows.

    The result has the staging columns, `is_valid`, `quarantine_reason`, and the raw feed values in
    the `landed` struct.
    """
    parsed_df = flat.withColumns(
        {
            "landed": F.struct(*tables.REDEMPTION_FEED_FIELDS),
            **{name: F.trim(name) for name in ("txn_id", "member_id", "partner")},
            **{name: parse_ymd(name) for name in ("feed_date", "txn_date")},
            "miles_redeemed": parse_whole_number("miles_redeemed"),
            "status": normalize_code("status"),
        }
    )
    return apply_rules(parsed_df, REDEMPTION_RULES, lenient)


def valid_versions(validated_df: DataFrame) -> DataFrame:
    """Return all records that pass validation, whether or not they match a clean member."""
    return validated_df.where("is_valid").select(tables.STG_REDEMPTIONS.columns)


def latest_versions(versions: DataFrame, *group_cols: str) -> DataFrame:
    """Keep each transaction's latest version, optionally within each `group_cols` group."""
    return first_per_key(versions, [*group_cols, "txn_id"], latest_version_first())


def accepted_versions(validated_df: DataFrame, members: DataFrame) -> DataFrame:
    """Return all valid records that match a clean member, with the columns of `members`."""
    versions = valid_versions(validated_df)
    if members.columns != ["member_id"] or not should_use_bloom_filter(versions):
        return lookup(versions, members, "member_id", drawn_from=validated_df)
    return _filter_by_clean_members(materialize(versions), members)


def drop_superseded_versions(versions: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate transactions with multiple versions, keeping the latest accepted version.

    Single-version transactions pass through, so the caller's join must check their members.
    `versions` is read several times and should be materialized.
    """
    key = ["txn_id"]
    duplicates_df, unique_df = Sieve.of_repeated(versions, key).split(versions, key)
    accepted_df = _filter_by_clean_members(duplicates_df, members.select("member_id"))
    candidates_df = prune_and_repartition(
        accepted_df, key, latest_version_first(), find_hot_keys(versions, key)
    )
    return latest_versions(candidates_df).unionByName(unique_df)


def _filter_by_clean_members(versions: DataFrame, member_ids: DataFrame) -> DataFrame:
    unverified_df, matched_df = build_unknown_member_filter(versions, member_ids).split(
        versions, ["member_id"]
    )
    return lookup(unverified_df, member_ids, "member_id").unionByName(matched_df)


def build_unknown_member_filter(rows: DataFrame, members: DataFrame) -> Sieve:
    """Build a Bloom filter of member IDs in `rows` but not in `members`, shuffling only the IDs."""
    referenced_ids = rows.select("member_id").distinct()
    known_ids = members.select("member_id")
    return Sieve.of(referenced_ids.join(known_ids, "member_id", "anti"), ["member_id"])


def current_redemptions(validated_df: DataFrame, members: DataFrame) -> DataFrame:
    """Return each transaction's latest version among those that are valid and match a member."""
    accepted_df = accepted_versions(validated_df, members.select("member_id"))
    return latest_versions(accepted_df).select(tables.STG_REDEMPTIONS.columns)


def split_clean_and_held(
    versions: DataFrame, members: DataFrame, drawn_from: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split valid versions by whether their member is clean, using one join and one ranking.

    Returns the latest matched version per transaction, and the latest unmatched version per
    transaction, member and file. In a large feed, single-version transactions skip both steps if
    their member is known to be clean.
    """
    if should_use_bloom_filter(versions):
        versions = drawn_from = materialize(versions)
    if not should_use_bloom_filter(versions):
        return _rank(_flag_clean_members(versions, members, drawn_from))
    unverified_df, matched_df = build_unknown_member_filter(versions, members).split(
        versions, ["member_id"]
    )
    matched_df = matched_df.withColumn("is_clean", F.lit(True))
    duplicates_df, unique_df = Sieve.of_repeated(versions, ["txn_id"]).split(
        matched_df, ["txn_id"]
    )
    candidates_df = _flag_clean_members(unverified_df, members, drawn_from).unionByName(
        duplicates_df
    )
    is_hot = find_hot_keys(versions, ["txn_id"])
    clean_df, held_df = _rank(
        prune_and_repartition(
            candidates_df, _version_key(), latest_version_first(), is_hot
        )
    )
    return clean_df.unionByName(unique_df), held_df


def _flag_clean_members(
    versions: DataFrame, members: DataFrame, drawn_from: DataFrame | None
) -> DataFrame:
    member_flags = members.select("member_id", F.lit(True).alias("is_clean"))
    return lookup(versions, member_flags, "member_id", "left", drawn_from=drawn_from)


def _version_key() -> list[Column | str]:
    is_held = F.isnull("is_clean")
    return [
        "txn_id",
        *(F.when(is_held, F.col(name)) for name in ("member_id", "source_file_name")),
    ]


def _rank(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_df = materialize(
        first_per_key(flagged_df, _version_key(), latest_version_first())
    )
    return latest_df.where("is_clean"), latest_df.where("is_clean IS NULL")


def with_clean_member_flag(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add `has_clean_member`, indicating whether the row's member ID is in `members`."""
    return flag_matches(rows, members, "member_id", "has_clean_member")


def member_clean_status(members: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Return one row per member ID in the feed, with an `is_clean` flag.

    A single join to this result determines both whether a redemption is an orphan and why.
    """
    clean_ids = members.select("member_id", F.lit(True).alias("is_clean"))
    rejected_ids = quarantined_df.select("member_id_raw", F.lit(False))
    return (
        clean_ids.union(rejected_ids)
        .groupBy("member_id")
        .agg(F.bool_or("is_clean").alias("is_clean"))
    )


def with_orphan_reason(
    rows: DataFrame, member_status: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Set `orphan_reason`, which is null where the member is clean."""
    is_clean = F.col("is_clean")
    reason = F.when(is_clean.isNull(), codes.MEMBER_UNKNOWN).when(
        ~is_clean, codes.MEMBER_QUARANTINED
    )
    joined_df = lookup(rows, member_status, "member_id", "left", drawn_from=drawn_from)
    return joined_df.withColumn("orphan_reason", reason).drop("is_clean")


def orphan_versions(validated_df: DataFrame, member_status: DataFrame) -> DataFrame:
    """Return all valid records that have no clean member, with their orphan reason."""
    versions = valid_versions(validated_df)
    if should_use_bloom_filter(versions):
        unknown_member_filter = build_unknown_member_filter(
            validated_df, member_status.where("is_clean")
        )
        versions, _ = unknown_member_filter.split(versions, ["member_id"])
    flagged_df = with_orphan_reason(versions, member_status, drawn_from=validated_df)
    return flagged_df.where(F.isnotnull("orphan_reason")).select(
        tables.ORPHAN_REDEMPTIONS.columns
    )


def orphaned_redemptions(
    validated_df: DataFrame, member_status: DataFrame
) -> DataFrame:
    """Return the latest orphan record per file and transaction."""
    return latest_versions(
        orphan_versions(validated_df, member_status), "source_file_name"
    )


def rejected_redemptions(validated_df: DataFrame) -> DataFrame:
    """Return all records that fail validation, with their raw values and all failure reasons.

    Records are identified by a hash because the transaction ID may be missing.
    """
    record_id = record_hash(
        "landed.txn_id",
        "landed.member_id",
        "landed.txn_date",
        "source_file_name",
        format_timestamp(F.col("ingestion_timestamp")),
    )
    keyed_df = validated_df.withColumn("quarantine_record_id", record_id)
    return to_quarantine_rows(keyed_df, tables.QUARANTINE_REDEMPTIONS)


def quarantined_redemptions(validated_df: DataFrame) -> DataFrame:
    """Return one quarantine row per record ID."""
    key = tables.QUARANTINE_REDEMPTIONS.key
    return first_per_key(rejected_redemptions(validated_df), key, DEAD_LETTER_ORDER)
