"""Reports built on the redemption fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.measures import sum_if
from milepost.functions.text import normalize_label
from milepost.operators.frames import with_subtotals
from milepost.operators.ranking import top_n_per_key
from milepost.plans.marts import was_stale_at_redemption
from milepost.storage.scratch import materialize

_DAYS_PER_TENURE_YEAR = 365
_PEAK_DAYS = 30


def country_slice(
    fact_df: DataFrame, country: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one country's transactions in an inclusive date range, using partition pruning."""
    return fact_df.where(
        (F.col("member_country") == country)
        & F.col("month").between(start_date.replace(day=1), end_date)
        & F.col("txn_date").between(start_date, end_date)
    ).select(
        "txn_id",
        "txn_date",
        "member_country",
        "member_id",
        "member_tier_name",
        "partner",
        "partner_type",
        "redemption_status",
        "miles_redeemed",
        "was_stale_at_redemption",
    )


def pending_aging(clean_redemptions_df: DataFrame, run_date: date) -> DataFrame:
    """Aggregate pending redemptions by partner and aging bucket (days since the transaction)."""
    age_days = F.datediff(F.lit(run_date), "txn_date")
    age_band = (
        F.when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 60, "31-60")
        .when(age_days <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        clean_redemptions_df.where(F.col("status") == codes.PENDING)
        .groupBy("partner", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("member_id").alias("members"),
            F.sum("miles_redeemed").alias("pending_miles"),
            F.min("txn_date").alias("oldest_txn_date"),
        )
    )


def demographic_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate completed redemptions by country, tier, age group and partner type, with subtotals.

    A member has one country, tier and age group, so distinct counts are additive across those
    dimensions. Only the partner type subtotal must be computed from transaction rows. This
    doubles the row count, whereas a full cube would multiply it by sixteen.
    """
    member_dimensions = ("member_country", "member_tier_name", "member_age_group")
    dimensions = (*member_dimensions, "partner_type")
    base_agg_df = (
        with_subtotals(_filter_completed(fact_df), "partner_type")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("member_id").alias("members"),
            F.sum("miles_redeemed").alias("total_miles"),
            sum_if(was_stale_at_redemption(), "miles_redeemed").alias("stale_miles"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in base_agg_df.columns
        if name not in dimensions
    )
    return (
        with_subtotals(base_agg_df, *member_dimensions)
        .groupBy(*dimensions)
        .agg(*sum_exprs)
    )


def partner_trend(fact_df: DataFrame) -> DataFrame:
    """Compute monthly completed miles by partner and country, with share, growth and YTD total.

    The window functions run over monthly aggregates rather than individual transactions.
    """
    monthly_df = (
        _filter_completed(fact_df)
        .groupBy(
            "member_country",
            normalize_label("partner").alias("partner"),
            F.trunc("txn_date", "month").alias("txn_month"),
        )
        .agg(*_volume_aggregates())
    )
    miles = F.col("total_miles")
    year = F.year("txn_month")
    country_month_window = Window.partitionBy("member_country", "txn_month")
    partner_window = Window.partitionBy("member_country", "partner")
    prev_month_window = partner_window.orderBy(
        year * 12 + F.month("txn_month")
    ).rangeBetween(-1, -1)
    ytd_window = Window.partitionBy("member_country", "partner", year).orderBy(
        "txn_month"
    )
    return monthly_df.withColumns(
        {
            "country_share": miles / F.sum(miles).over(country_month_window),
            "growth": miles / F.sum(miles).over(prev_month_window) - 1,
            "year_to_date_miles": F.sum(miles).over(ytd_window),
        }
    )


def top_members(fact_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N members by completed miles in each country and tier.

    Group totals are aggregated separately. Computing them in the ranking window would shuffle
    every member of a group to one task instead of only each partition's top N.
    """
    group_cols = ["member_country", "member_tier_code"]
    member_totals_df = materialize(
        _filter_completed(fact_df)
        .groupBy(*group_cols, "member_id", "member_name")
        .agg(*_volume_aggregates())
    )
    order_by = [F.desc("total_miles"), "member_id"]
    group_totals_df = member_totals_df.groupBy(*group_cols).agg(
        F.sum("total_miles").alias("group_miles")
    )
    return (
        top_n_per_key(member_totals_df, group_cols, order_by, top_n, "member_rank")
        .join(group_totals_df, group_cols)
        .select(
            *group_cols,
            "member_rank",
            "member_id",
            "member_name",
            "transactions",
            "total_miles",
            (F.col("total_miles") / F.col("group_miles")).alias("miles_share"),
        )
    )


def cash_outs(fact_df: DataFrame) -> DataFrame:
    """Summarize cash-outs (redemptions while stale) per member, with the rolling 30-day peak.

    Rows are pre-aggregated by member and day, so the number of days bounds each window partition.
    """
    cash_out_date = F.when(was_stale_at_redemption(), F.col("txn_date"))
    daily_df = (
        fact_df.where(F.col("redemption_status") != codes.CANCELLED)
        .groupBy("member_id", "member_country", cash_out_date.alias("day"))
        .agg(
            *_volume_aggregates(),
            F.max("days_since_last_flight_at_txn").alias("idle_days"),
        )
    )
    is_cash_out = F.isnotnull("day")
    epoch_day = F.unix_date("day")
    window = (
        Window.partitionBy("member_id")
        .orderBy(epoch_day)
        .rangeBetween(1 - _PEAK_DAYS, 0)
    )
    cash_out_miles = sum_if(is_cash_out, "total_miles")
    return (
        daily_df.withColumn(
            "recent_miles", F.when(is_cash_out, F.sum("total_miles").over(window))
        )
        .groupBy("member_id", "member_country")
        .agg(
            sum_if(is_cash_out, "transactions").alias("cash_outs"),
            cash_out_miles.alias("cash_out_miles"),
            (cash_out_miles / F.sum("total_miles")).alias("cash_out_share"),
            F.max("idle_days").alias("max_days_since_flight"),
            F.max("recent_miles").alias("peak_30_day_miles"),
            F.max_by("day", F.struct("recent_miles", -epoch_day)).alias(
                "peak_end_date"
            ),
        )
        .where(F.col("cash_outs") > 0)
    )


def cohort_activity(fact_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute the share of each enrollment cohort that redeems in each tenure year.

    Redemptions dated before enrollment are assigned to tenure year -1.
    """
    enrollment_year = F.year("member_enrollment_date").alias("enrollment_year")
    cohort_sizes_df = profiles_df.groupBy(enrollment_year).agg(
        F.count("*").alias("cohort_members")
    )
    tenure_year = F.floor(F.col("member_tenure_days_at_txn") / _DAYS_PER_TENURE_YEAR)
    activity_df = (
        _filter_completed(fact_df)
        .groupBy(
            enrollment_year,
            F.greatest(tenure_year, F.lit(-1)).cast("int").alias("tenure_year"),
        )
        .agg(
            F.count_distinct("member_id").alias("redeeming_members"),
            *_volume_aggregates(),
        )
    )
    return activity_df.join(cohort_sizes_df, "enrollment_year").select(
        "enrollment_year",
        "tenure_year",
        "cohort_members",
        "redeeming_members",
        (F.col("redeeming_members") / F.col("cohort_members")).alias("redeeming_share"),
        "transactions",
        "total_miles",
    )


def _filter_completed(fact_df: DataFrame) -> DataFrame:
    return fact_df.where(F.col("redemption_status") == codes.COMPLETED)


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        F.sum("miles_redeemed").alias("total_miles"),
    ]
