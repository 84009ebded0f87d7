"""Reprocess quarantined rows once the cause of their rejection has been fixed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.jobs.build import build_tables, store_mapping
from milepost.operators.sieve import bloom_prefilter
from milepost.operators.skew import flag_matches
from milepost.plans import members, redemptions
from milepost.plans.layers import Layers
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.scratch import materialize
from milepost.storage.upserts import upsert
from milepost.storage.warehouse import Snapshot, Transaction


def reassess_orphans(tx: Transaction, member_status_df: DataFrame) -> DataFrame:
    """Remove and return orphans whose member is now valid; update `orphan_reason` for the rest."""
    orphans_df = tx.read_or_empty(tables.ORPHAN_REDEMPTIONS)
    reassessed_df = materialize(
        redemptions.with_orphan_reason(orphans_df, member_status_df)
    )
    tx.replace(
        tables.ORPHAN_REDEMPTIONS, reassessed_df.where(F.isnotnull("orphan_reason"))
    )
    return reassessed_df.where(F.isnull("orphan_reason"))


def replay_orphans(tx: Transaction, settings: RunSettings) -> None:
    """Move orphan redemptions whose member is now valid to the staging table.

    Released rows are upserted, so a later version of the same redemption takes precedence.
    """
    released_df = reassess_orphans(tx, Layers(tx, settings).standing)
    upsert(tx, tables.STG_REDEMPTIONS, released_df, redemptions.latest_version_first())


def get_orphan_replay_outcomes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each orphan's replay outcome by comparing two warehouse snapshots."""
    key_cols = list(tables.ORPHAN_REDEMPTIONS.key)
    reason = F.col("orphan_reason")
    before_df = before.read(tables.ORPHAN_REDEMPTIONS).select(
        *key_cols, "member_id", "miles_redeemed", reason.alias("reason_before")
    )
    after_df = after.read(tables.ORPHAN_REDEMPTIONS).select(
        *key_cols, reason.alias("reason_after")
    )
    staged_df = bloom_prefilter(after.read(tables.STG_REDEMPTIONS), before_df, key_cols)
    outcome = F.when(F.col("reason_after").isNull(), "RELEASED").otherwise(
        "STILL_ORPHAN"
    )
    return (
        flag_matches(before_df, staged_df, [*key_cols, "member_id"], "is_current")
        .join(after_df, key_cols, "left")
        .select(
            *before_df.columns, outcome.alias("outcome"), "reason_after", "is_current"
        )
    )


def change_mapping(
    tx: Transaction, mapping_df: DataFrame, settings: RunSettings
) -> None:
    """Store a new country mapping and revalidate the full member history against it."""
    store_mapping(tx, mapping_df)
    build_tables(tx, settings, [tables.STG_MEMBERS, tables.QUARANTINE_MEMBERS])


def get_mapping_change_impact(
    before: Snapshot, after: Snapshot, settings: RunSettings
) -> DataFrame:
    """Return the raw member rows whose quarantine reason differs between two country mappings.

    Each row is validated against both mappings in a single pass to avoid a self-join.
    """
    reason = F.col("quarantine_reason")
    old_reason = F.col("reason_before")
    new_reason = F.col("reason_after")
    validated_df = Layers(before, settings).assessed_members.select(
        "landed.*", *members.LINEAGE_COLUMNS, reason.alias("reason_before")
    )
    revalidated_df = members.validate_members(
        validated_df, after.read(tables.COUNTRY_MAPPING), settings
    ).select(
        *members.LINEAGE_COLUMNS,
        F.col("landed.member_id").alias("member_id_raw"),
        F.col("landed.country").alias("country_raw"),
        old_reason,
        reason.alias("reason_after"),
    )
    change_type = (
        F.when(new_reason.isNull(), "RELEASED")
        .when(old_reason.isNull(), "NEWLY_REJECTED")
        .otherwise("REASON_CHANGED")
    )
    changed_df = revalidated_df.where(~old_reason.eqNullSafe(new_reason)).withColumn(
        "change", change_type
    )
    return flag_matches(
        changed_df,
        after.read(tables.STG_MEMBERS),
        members.LINEAGE_COLUMNS,
        "is_current",
    )
