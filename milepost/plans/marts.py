"""Reporting marts: country member tables, the redemption fact table and its summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.attributes import age_group, partner_type, stale_flag, tier_name
from milepost.functions.measures import rounded_mean
from milepost.operators.frames import union_all
from milepost.operators.sieve import should_use_bloom_filter
from milepost.operators.skew import lookup
from milepost.plans.redemptions import (
    accepted_versions,
    latest_versions,
    valid_versions,
    drop_superseded_versions,
)
from milepost.sizing import fits_broadcast, is_small_table, scale_shuffle_partitions
from milepost.storage import tables
from milepost.storage.scratch import materialize

_PROFILE_COLUMNS = (
    "tier_code",
    "country",
    "state",
    "is_active",
    "age",
    "enrollment_date",
    "last_flight_date",
)


def route_members(members: DataFrame) -> DataFrame:
    """Add each member's target `country_table`, dropping members whose country has no table."""
    table_names = codes.COUNTRY_TABLE_NAMES
    table_by_country = F.map_from_arrays(
        F.lit(list(table_names)), F.lit(list(table_names.values()))
    )
    routable_df = members.where(F.col("country").isin(*table_names))
    return routable_df.select(
        F.element_at(table_by_country, F.col("country")).alias("country_table"), "*"
    )


def member_profiles(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the member attributes used by the fact table, aliased to its column names."""
    aliased_cols = (
        F.col(column).alias(f"member_{column}") for column in _PROFILE_COLUMNS
    )
    return members.select("member_id", "member_name", *aliased_cols, *extra_cols)


def redemption_fact(
    redemptions: DataFrame,
    profiles: DataFrame,
    home_partner: str,
    gathered: bool = False,
) -> DataFrame:
    """Enrich each clean redemption with its member's current profile.

    Args:
        gathered: Repartition the rows for writing before the derived columns widen them.
    """
    no_shuffle_months = (
        _plan_months_without_reshuffle(redemptions, profiles) if gathered else ()
    )
    return _build_fact(
        lookup(redemptions, profiles, "member_id"),
        home_partner,
        gathered,
        no_shuffle_months,
    )


def fact_from_feed(
    validated_df: DataFrame,
    profiles: DataFrame,
    home_partner: str,
    gathered: bool = False,
) -> DataFrame:
    """Build the fact table directly from the validated feed when no staging table is stored.

    A single join filters to clean members and adds their profiles, which saves a shuffle. Large
    feeds are deduplicated before the join, so rows are shuffled before profile columns widen them.
    """
    versions = valid_versions(validated_df)
    if not should_use_bloom_filter(versions):
        joined_df = latest_versions(accepted_versions(validated_df, profiles))
        return _build_fact(joined_df, home_partner, gathered)
    versions = materialize(versions)
    latest_df = drop_superseded_versions(versions, profiles)
    joined_df = lookup(latest_df, profiles, "member_id", drawn_from=versions)
    no_shuffle_months = (
        _plan_months_without_reshuffle(versions, profiles) if gathered else ()
    )
    return _build_fact(joined_df, home_partner, gathered, no_shuffle_months)


def add_fact_columns(joined_df: DataFrame, home_partner: str) -> DataFrame:
    """Add the derived fact columns to redemptions already joined to member profiles."""
    return joined_df.withColumns(
        {
            "partner_type": partner_type("partner", home_partner),
            "redemption_status": F.col("status"),
            "member_tier_name": tier_name(F.col("member_tier_code")),
            "member_age_group": age_group(F.col("member_age")),
            "member_tenure_days_at_txn": F.datediff(
                "txn_date", "member_enrollment_date"
            ),
            "days_since_last_flight_at_txn": F.datediff(
                "txn_date", "member_last_flight_date"
            ),
            "was_stale_at_redemption": stale_flag(
                "member_last_flight_date", "txn_date"
            ),
            "redemption_ingestion_timestamp": F.col("ingestion_timestamp"),
        }
    )


def was_stale_at_redemption() -> Column:
    """Return a predicate for fact rows whose member had no recent flight at redemption time."""
    return F.col("was_stale_at_redemption") == codes.STALE


def country_summary(fact_df: DataFrame) -> DataFrame:
    """Aggregate the fact table by country, partner, partner type and status.

    The grain is one row per transaction, so only members need a distinct count. With a single
    distinct count, Spark pre-aggregates each member's rows before the shuffle instead of
    expanding them.
    """
    member_count = F.count_distinct("member_id").alias("unique_redeeming_members")
    return finalize_summary(
        fact_df.groupBy(*tables.COUNTRY_SUMMARY.key).agg(
            member_count, *_summary_aggregates()
        )
    )


def summary_from_monthly_totals(monthly_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Build the country summary from `monthly_totals`, shuffling only the fact's member IDs."""
    group_cols = tables.COUNTRY_SUMMARY.key
    count_col = "unique_redeeming_members"
    member_counts = fact_df.groupBy(*group_cols).agg(
        F.count_distinct("member_id").alias(count_col)
    )
    grouped = union_all([monthly_df, member_counts]).groupBy(*group_cols)
    return finalize_summary(
        grouped.agg(F.sum(count_col).alias(count_col), *totals_of_months())
    )


def monthly_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate each summary group by month, omitting the non-additive distinct member count."""
    month = F.trunc("txn_date", "month").alias("month")
    return fact_df.groupBy(*tables.COUNTRY_SUMMARY.key, month).agg(
        *_summary_aggregates()
    )


def totals_of_months() -> list[Column]:
    """Return the aggregate expressions that roll up `monthly_totals` rows."""
    columns_by_agg = {
        F.sum: ("total_transactions", "miles", "stale_member_txn_count", "stale_miles"),
        F.min: ("min_miles_redeemed", "earliest_txn_date"),
        F.max: ("max_miles_redeemed", "latest_txn_date"),
    }
    return [
        agg_fn(name).alias(name)
        for agg_fn, names in columns_by_agg.items()
        for name in names
    ]


def finalize_summary(totals: DataFrame) -> DataFrame:
    """Project totals onto the summary schema.

    Sums that overflow 64 bits become null, which a data test reports.
    """
    miles_metrics = {
        "total_miles_redeemed": F.col("miles").try_cast("long"),
        "avg_miles_per_txn": rounded_mean(
            F.col("miles"), F.col("total_transactions"), 2
        ),
        "stale_member_miles_redeemed": F.col("stale_miles").try_cast("long"),
    }
    return totals.withColumns(miles_metrics).select(tables.COUNTRY_SUMMARY.columns)


def _plan_months_without_reshuffle(
    redemptions: DataFrame, profiles: DataFrame
) -> list[date]:
    """Return the months that shuffle join tasks can write without a second shuffle.

    Those tasks must sort their output, so this also scales shuffle partitions to one per split.
    """
    if fits_broadcast(profiles) or is_small_table(redemptions):
        return []
    scale_shuffle_partitions(redemptions.sparkSession, redemptions, profiles)
    country_count = profiles.select("member_country").distinct().count()
    return tables.REDEMPTION_FACT.full_months(redemptions, country_count)


def _build_fact(
    joined_df: DataFrame, home_partner: str, gathered: bool, spared: Sequence[date] = ()
) -> DataFrame:
    fact_table = tables.REDEMPTION_FACT
    partitioned_df = (
        fact_table.gather(joined_df, spared=spared) if gathered else joined_df
    )
    return add_fact_columns(partitioned_df, home_partner).select(fact_table.columns)


def _summary_aggregates() -> list[Column]:
    miles = F.col("miles_redeemed").cast("decimal(19,0)")
    return [
        F.count("*").alias("total_transactions"),
        F.sum(miles).alias("miles"),
        F.min("miles_redeemed").alias("min_miles_redeemed"),
        F.max("miles_redeemed").alias("max_miles_redeemed"),
        F.count_if(was_stale_at_redemption()).alias("stale_member_txn_count"),
        F.zeroifnull(F.sum(F.when(was_stale_at_redemption(), miles))).alias(
            "stale_miles"
        ),
        F.min("txn_date").alias("earliest_txn_date"),
        F.max("txn_date").alias("latest_txn_date"),
    ]
