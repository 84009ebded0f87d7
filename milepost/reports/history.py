"""Point-in-time reports on members and transactions.

A member's profile as of a given time is the latest valid record ingested by then, using the same
ordering as staging. It can therefore be computed as a running maximum over the member's records.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.attributes import stale_flag
from milepost.functions.measures import sum_if
from milepost.operators.ranking import window_by_key
from milepost.operators.timelines import (
    Timeline,
    max_aggregate,
    join_as_of,
    min_aggregate,
    row_count,
)
from milepost.plans import members, redemptions
from milepost.storage import tables
from milepost.storage.scratch import materialize
from milepost.storage.upserts import replace_partitions
from milepost.storage.warehouse import Transaction

_TRACKED_COLUMNS = ("country", "tier_code", "is_active")
_TRANSITION_COLUMNS = ("country", "tier_code")


def profile_periods(assessed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each member's country, tier and activity flag."""
    valid_from = F.col("ingestion_timestamp")
    periods = (
        _profile_changes(assessed)
        .look_back("earlier_periods", row_count())
        .look_ahead("valid_to", min_aggregate(valid_from))
    )
    version = (F.col("earlier_periods") + 1).cast("int").alias("version")
    return periods.rows.select(
        "member_id",
        version,
        *_TRACKED_COLUMNS,
        valid_from.alias("valid_from"),
        "valid_to",
    )


def profile_transitions(assessed: DataFrame) -> DataFrame:
    """Count country and tier transitions per month."""
    transitions = (
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.trunc(F.to_date("ingestion_timestamp"), "month").alias("move_month"),
            F.col(f"previous.{attribute}").alias("from_value"),
            F.col(attribute).alias("to_value"),
        )
        for attribute in _TRANSITION_COLUMNS
    )
    return (
        _profile_changes(assessed)
        .rows.select("member_id", F.inline(F.array(*transitions)))
        .where(F.col("from_value") != F.col("to_value"))
        .groupBy("attribute", "move_month", "from_value", "to_value")
        .agg(
            F.count("*").alias("moves"), F.count_distinct("member_id").alias("members")
        )
    )


def profiles_at_transaction(fact: DataFrame, assessed: DataFrame) -> DataFrame:
    """Join each redemption to the member's profile as of its date, keeping the current country."""
    transactions = materialize(
        fact.select(
            "txn_id", "member_id", "txn_date", "miles_redeemed", "member_country"
        )
    )
    profiles = members.valid_records(assessed).select(
        "member_id",
        F.to_date("ingestion_timestamp").alias("known_since"),
        F.struct(*members.RECENCY_COLUMNS, "country", "tier_code").alias("profile"),
    )
    joined = join_as_of(
        transactions, profiles, "member_id", "txn_date", "known_since", "profile"
    )
    return joined.select(
        "txn_id",
        "member_id",
        "txn_date",
        "miles_redeemed",
        F.col("profile.country").alias("country_at_txn"),
        F.col("profile.tier_code").alias("tier_at_txn"),
        F.col("profile.last_flight_date").alias("last_flight_at_txn"),
        stale_flag("profile.last_flight_date", "txn_date").alias("stale_at_txn"),
        F.col("member_country").alias("current_country"),
    )


def month_end_member_base(assessed: DataFrame) -> DataFrame:
    """Count members by country and tier as of each month end.

    The window has at most one row per member and month. Members with the same attributes and month
    range are pre-aggregated before the range is exploded, so no full snapshot is ever built.
    """
    month = F.trunc(F.to_date("ingestion_timestamp"), "month")
    max_month = F.lit(assessed.agg(F.max(month)).first()[0]).cast("date")
    member_window = window_by_key("member_id").orderBy("first_month")
    periods = (
        members.valid_records(assessed)
        .groupBy("member_id", month.alias("first_month"))
        .agg(
            F.max(F.struct(*members.RECENCY_COLUMNS, *_TRACKED_COLUMNS)).alias(
                "profile"
            )
        )
        .select(
            F.max("profile").over(member_window).alias("profile"),
            "first_month",
            F.add_months(F.lead("first_month").over(member_window), -1).alias(
                "last_month"
            ),
        )
    )
    first_stale_day = F.date_add("profile.last_flight_date", codes.STALE_AFTER_DAYS + 1)
    period_counts = periods.groupBy(
        "first_month",
        "last_month",
        *(F.col(f"profile.{column}").alias(column) for column in _TRACKED_COLUMNS),
        F.last_day(first_stale_day).alias("stale_from"),
    ).count()
    months = F.sequence(
        "first_month", F.coalesce("last_month", max_month), F.expr("INTERVAL 1 MONTH")
    )
    stale_from = F.col("stale_from")
    return (
        period_counts.withColumn("month", F.explode(months))
        .withColumn("month_end", F.last_day("month"))
        .groupBy("month_end", "country", "tier_code")
        .agg(
            F.sum("count").alias("members"),
            sum_if(F.col("is_active") == codes.ACTIVE, "count").alias("active_members"),
            sum_if(stale_from <= F.col("month_end"), "count").alias("stale_members"),
            sum_if(stale_from.isNull(), "count").alias("no_flight_members"),
        )
    )


def backfill_month_ends(
    tx: Transaction, assessed: DataFrame, month_ends: Collection[date] | None = None
) -> None:
    """Overwrite the member base partitions for `month_ends`, or all partitions if it is None."""
    partition_filter = (
        F.lit(True) if month_ends is None else F.col("month_end").isin(*month_ends)
    )
    member_base = month_end_member_base(assessed).where(partition_filter)
    replace_partitions(tx, tables.MONTH_END_MEMBERS, partition_filter, member_base)


def status_transitions(assessed: DataFrame) -> DataFrame:
    """Aggregate the changes between consecutive transaction versions by status transition."""
    versions = Timeline.of_events(
        redemptions.valid_versions(assessed),
        "txn_id",
        "ingestion_timestamp",
        redemptions.latest_version_first(),
        drawn_from=assessed.where("txn_id <> ''"),
    )
    version = F.struct("ingestion_timestamp", "status", "miles_redeemed", "member_id")
    previous = F.col("previous")
    transitions = versions.look_back("previous", max_aggregate(version)).rows.where(
        previous.isNotNull()
    )
    miles_change = F.col("miles_redeemed") - previous["miles_redeemed"]
    elapsed_days = F.datediff("ingestion_timestamp", previous["ingestion_timestamp"])
    return transitions.groupBy(
        previous["status"].alias("from_status"), F.col("status").alias("to_status")
    ).agg(
        F.count("*").alias("transitions"),
        F.count_if(miles_change != 0).alias("miles_revised"),
        F.count_if(F.col("member_id") != previous["member_id"]).alias("member_revised"),
        F.sum(miles_change).alias("net_miles_change"),
        F.avg(elapsed_days).alias("avg_days"),
    )


def restatements(assessed: DataFrame, member_ids: DataFrame) -> DataFrame:
    """Compare each month's completed redemptions as of month-end close with the current totals.

    Both sides use the current members, so any difference comes from late-arriving data alone. The
    window has at most one row per transaction and month.
    """
    versions = redemptions.accepted_versions(assessed, member_ids).withColumns(
        {
            "reported_in": F.trunc(F.to_date("ingestion_timestamp"), "month"),
            "txn_month": F.trunc("txn_date", "month"),
        }
    )
    replaced_in = F.lead("reported_in").over(
        window_by_key("txn_id").orderBy("reported_in")
    )
    month = F.col("txn_month")
    is_current = F.isnull("replaced_in")
    current_at_close = (F.col("reported_in") <= month) & (
        is_current | (F.col("replaced_in") > month)
    )
    return (
        redemptions.latest_versions(versions, "reported_in")
        .withColumn("replaced_in", replaced_in)
        .where((F.col("status") == codes.COMPLETED) & (current_at_close | is_current))
        .groupBy(month)
        .agg(
            F.count_if(current_at_close).alias("transactions_at_close"),
            F.count_if(is_current).alias("transactions_now"),
            sum_if(current_at_close, "miles_redeemed").alias("miles_at_close"),
            sum_if(is_current, "miles_redeemed").alias("miles_now"),
        )
        .withColumn("restated_miles", F.col("miles_now") - F.col("miles_at_close"))
    )


def _profile_changes(assessed: DataFrame) -> Timeline:
    """Return each member's first record and every superseding one that changes a tracked column.

    The `previous` column holds the superseded record.
    """
    timeline = Timeline.of_events(
        members.valid_records(assessed),
        "member_id",
        "ingestion_timestamp",
        members.latest_record_first(),
        drawn_from=assessed.where("member_id <> ''"),
    )
    record = F.struct("last_flight_date", "ingestion_timestamp", *_TRACKED_COLUMNS)
    previous = F.col("previous")
    has_changed = F.struct(*_TRACKED_COLUMNS) != F.struct(
        *(previous[column] for column in _TRACKED_COLUMNS)
    )
    is_new_period = previous.isNull() | ((record > previous) & has_changed)
    return timeline.look_back("previous", max_aggregate(record)).where(is_new_period)
