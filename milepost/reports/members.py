"""Reports on the member base."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.attributes import completed_age
from milepost.functions.measures import sum_if
from milepost.operators.components import connected_components
from milepost.operators.skew import lookup
from milepost.plans import members
from milepost.storage.scratch import materialize


def base_profile(clean_members: DataFrame, run_date: date) -> DataFrame:
    """Aggregate member activity, staleness and age by country and tier."""
    is_active = F.col("is_active") == codes.ACTIVE
    is_stale = F.col("stale_member") == codes.STALE
    enriched = members.with_run_date_columns(clean_members, run_date)
    return enriched.groupBy("country", "tier_code").agg(
        F.count("*").alias("members"),
        F.count_if(is_active).alias("active_members"),
        F.count_if(is_stale).alias("stale_members"),
        F.count_if(is_active & is_stale).alias("active_but_stale"),
        F.count_if(is_stale.isNull()).alias("no_flight_members"),
        F.avg(is_stale.cast("int")).alias("stale_share"),
        F.avg("age").alias("avg_age"),
        F.avg(completed_age("dob", run_date)).alias("avg_completed_age"),
    )


def multi_country_members(assessed: DataFrame) -> DataFrame:
    """Find members with valid records in more than one country.

    Members are routed by the record with the latest flight. If the last ingested record has a
    different country, the member may have moved and not flown since.
    """
    countries = F.collect_set("country")
    return (
        members.valid_records(assessed)
        .groupBy("member_id")
        .agg(
            F.size(countries).alias("country_count"),
            F.array_join(F.sort_array(countries), ",").alias("countries"),
            F.max_by("country", F.struct(*members.RECENCY_COLUMNS)).alias(
                "routed_country"
            ),
            F.max_by("country", F.struct(*members.LINEAGE_COLUMNS)).alias(
                "last_received_country"
            ),
        )
        .where(F.col("country_count") > 1)
    )


def redemption_profiles(
    clean_members: DataFrame, clean_redemptions: DataFrame
) -> DataFrame:
    """Aggregate redemptions per member, with zero totals for members who never redeemed."""
    status = F.col("status")
    completed_txn_date = F.when(status == codes.COMPLETED, F.col("txn_date"))
    eligible_partner = F.when(
        (status == codes.COMPLETED) & (F.col("partner") != ""), F.upper("partner")
    )
    status_filters = {
        f"{name.lower()}_miles": status == name for name in codes.STATUSES
    }
    total_columns = ["transactions", *status_filters]
    by_partner = clean_redemptions.groupBy(
        "member_id", eligible_partner.alias("partner")
    ).agg(
        F.count("*").alias("transactions"),
        *(
            sum_if(condition, "miles_redeemed").alias(name)
            for name, condition in status_filters.items()
        ),
        F.min(completed_txn_date).alias("first_txn_date"),
        F.max(completed_txn_date).alias("last_txn_date"),
    )
    partner_sort_key = F.when(
        F.isnotnull("partner"), F.struct(-F.col("completed_miles"), "partner")
    )
    by_member = by_partner.groupBy("member_id").agg(
        *(F.sum(name).alias(name) for name in total_columns),
        F.min("first_txn_date").alias("first_txn_date"),
        F.max("last_txn_date").alias("last_txn_date"),
        F.min_by("partner", partner_sort_key).alias("top_partner"),
    )
    return (
        clean_members.select("member_id", "country", "tier_code", "stale_member")
        .join(by_member, "member_id", "left")
        .fillna(0, total_columns)
    )


def linked_accounts(assessed: DataFrame) -> DataFrame:
    """Group the accounts that ever shared a name and birth date, directly or transitively.

    Accounts with the same match key are linked to their minimum member id rather than pairwise,
    so even a placeholder name on millions of accounts produces only one edge per account.
    """
    match_keys = ["name", "dob"]
    identities = materialize(
        members.valid_records(assessed)
        .select("member_id", F.upper("member_name").alias("name"), "dob")
        .distinct()
    )
    shared_identities = (
        identities.groupBy(*match_keys)
        .agg(F.min("member_id").alias("a"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
    )
    edges = lookup(identities, shared_identities, match_keys).select(
        "a", F.col("member_id").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "member_id")
    persons = components.groupBy("component").agg(
        F.min("member_id").alias("person_id"), F.count("*").alias("account_count")
    )
    return (
        identities.select("member_id")
        .distinct()
        .join(lookup(components, persons, "component"), "member_id", "left")
        .select(
            "member_id",
            F.coalesce("person_id", "member_id").alias("person_id"),
            F.coalesce("account_count", F.lit(1)).alias("account_count"),
        )
    )
