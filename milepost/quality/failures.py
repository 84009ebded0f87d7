"""Reports on validation failure rates, affected partners and members, and later corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.measures import sum_if
from milepost.functions.text import normalize_label
from milepost.operators.frames import union_all
from milepost.operators.ranking import first_per_key, add_global_row_number
from milepost.operators.rules import failure_reason
from milepost.operators.skew import lookup
from milepost.plans import members, redemptions
from milepost.sources.feeds import MEMBER_FEED, REDEMPTION_FEED, Feed
from milepost.storage.scratch import materialize

_RULES = {
    MEMBER_FEED: members.MEMBER_RULES,
    REDEMPTION_FEED: redemptions.REDEMPTION_RULES,
}


def daily_rule_failures(
    validated_members: DataFrame, validated_redemptions: DataFrame
) -> DataFrame:
    """Count each rule's failures per feed and day. Days without a load have zero counts."""
    member_failures = _daily_failures(validated_members, MEMBER_FEED)
    return member_failures.unionByName(
        _daily_failures(validated_redemptions, REDEMPTION_FEED)
    )


def lenient_mode_losses(
    validated_members: DataFrame, validated_redemptions: DataFrame
) -> DataFrame:
    """Count the rows per file that lenient mode would drop or report with fewer reasons."""
    member_losses = _lenient_losses_per_file(validated_members, MEMBER_FEED)
    return member_losses.unionByName(
        _lenient_losses_per_file(validated_redemptions, REDEMPTION_FEED)
    )


def partner_scorecard(validated_df: DataFrame, clean_members: DataFrame) -> DataFrame:
    """Summarize rejected rows, orphans and reporting delay per partner and month.

    Percentiles are exact. They are computed from a histogram of delays in days, whose size is
    bounded by the date range rather than by the partner's row count.
    """
    is_valid = F.col("is_valid")
    ingestion_date = F.to_date("ingestion_timestamp")
    delays_df = validated_df.select(
        normalize_label("partner").alias("partner"),
        F.trunc(ingestion_date, "month").alias("ingestion_month"),
        F.when(is_valid, F.datediff(ingestion_date, "txn_date")).alias("delay"),
        "member_id",
        is_valid,
    )
    group_cols = ["partner", "ingestion_month"]
    histogram = (
        redemptions.with_clean_member_flag(delays_df, clean_members)
        .groupBy(*group_cols, "delay")
        .agg(
            F.count("*").alias("landed"),
            F.count_if(is_valid).alias("valid"),
            F.count_if(is_valid & ~F.col("has_clean_member")).alias("orphans"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.withColumns(
        {
            "valid_so_far": F.sum("valid").over(group_window.orderBy("delay")),
            "valid_in_all": F.sum("valid").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("valid_so_far") * 100 >= F.col("valid_in_all") * percent
        return F.min(F.when(meets_threshold, F.col("delay")))

    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("landed").alias("landed_rows"),
        F.sum(F.col("landed") - F.col("valid")).alias("rejected_rows"),
        F.sum("orphans").alias("orphan_rows"),
        percentile(50).alias("median_delay_days"),
        percentile(95).alias("p95_delay_days"),
    )


def member_recovery(validated_df: DataFrame) -> DataFrame:
    """Report whether and how soon a valid record followed each member's last rejection."""
    ingested_at = F.col("ingestion_timestamp")
    corrected_at = F.col("corrected_at")
    rejections = materialize(
        validated_df.where(~F.col("is_valid") & (F.col("member_id") != ""))
        .groupBy("member_id")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.min(ingested_at).alias("first_rejected_at"),
            F.max(ingested_at).alias("last_rejected_at"),
        )
    )
    valid_df = members.valid_records(validated_df).select("member_id", ingested_at)
    outcomes = (
        lookup(
            valid_df, rejections.select("member_id", "last_rejected_at"), "member_id"
        )
        .groupBy("member_id")
        .agg(
            F.min(F.when(ingested_at > F.col("last_rejected_at"), ingested_at)).alias(
                "corrected_at"
            )
        )
        .withColumn(
            "outcome",
            F.when(corrected_at.isNotNull(), "CORRECTED").otherwise(
                "OLDER_RECORD_IN_FORCE"
            ),
        )
    )
    return rejections.join(outcomes, "member_id", "left").select(
        *rejections.columns,
        corrected_at,
        F.datediff(corrected_at, "last_rejected_at").alias("days_to_correct"),
        F.coalesce("outcome", F.lit("NEVER_CLEAN")).alias("outcome"),
    )


def missing_member_backlog(
    orphans: DataFrame, quarantined_members: DataFrame
) -> DataFrame:
    """Rank missing members by their orphaned miles, with each one's latest quarantine reason."""
    orphan_totals = (
        redemptions.latest_versions(orphans, "member_id")
        .groupBy("member_id")
        .agg(
            F.max_by("orphan_reason", "ingestion_timestamp").alias("orphan_reason"),
            F.count("*").alias("transactions"),
            sum_if(F.col("status") != codes.CANCELLED, "miles_redeemed").alias(
                "blocked_miles"
            ),
            F.min("txn_date").alias("oldest_txn_date"),
        )
    )
    latest_rejections = first_per_key(
        quarantined_members, ["member_id_raw"], members.latest_load_first()
    )
    latest_reasons = latest_rejections.select(
        F.col("member_id_raw").alias("member_id"),
        F.col("quarantine_reason").alias("latest_quarantine_reason"),
    )
    backlog = orphan_totals.join(latest_reasons, "member_id", "left")
    return add_global_row_number(
        backlog, [F.desc("blocked_miles"), "member_id"], "priority"
    )


def _daily_failures(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Count daily failures per rule, pre-aggregating by day and reasons to reduce data volume."""
    ingestion_date = F.to_date("ingestion_timestamp").alias("ingestion_date")
    counts = validated_df.groupBy(ingestion_date, "quarantine_reason").agg(
        F.count("*").alias("rows")
    )
    date_spine = (
        validated_df.select(ingestion_date)
        .agg(F.sequence(F.min("ingestion_date"), F.max("ingestion_date")).alias("days"))
        .select(F.explode("days").alias("ingestion_date"), F.lit(0).alias("rows"))
    )
    rules = _RULES[feed]
    failure_text_by_code = F.map_from_arrays(
        F.lit([rule.code for rule in rules]),
        F.lit([rule.failure_text for rule in rules]),
    )
    reason = F.col("quarantine_reason")
    failure_text = F.col("failure_text")
    return (
        union_all([counts, date_spine])
        .select("*", F.explode(failure_text_by_code).alias("rule_code", "failure_text"))
        .groupBy(F.lit(feed.name).alias("feed"), "ingestion_date", "rule_code")
        .agg(
            F.sum("rows").alias("landed_rows"),
            sum_if(reason.contains(failure_text), "rows").alias("failed_rows"),
            sum_if(reason == failure_text, "rows").alias("sole_failures"),
        )
        .withColumn("failure_rate", F.try_divide("failed_rows", "landed_rows"))
    )


def _lenient_losses_per_file(validated_df: DataFrame, feed: Feed) -> DataFrame:
    is_valid = F.col("is_valid")
    strict_reason = F.col("strict")
    lenient_reason = F.col("lenient")
    rules = _RULES[feed]
    reasons = {
        "strict": failure_reason(rules),
        "lenient": failure_reason(rules, lenient=True),
    }
    return (
        validated_df.withColumns(reasons)
        .groupBy(F.lit(feed.name).alias("feed"), "source_file_name")
        .agg(
            F.count_if(is_valid).alias("valid_rows"),
            F.count(lenient_reason).alias("flagged_rows"),
            F.count_if(lenient_reason != strict_reason).alias("shortened_rows"),
            F.count_if(~is_valid & lenient_reason.isNull()).alias("lost_rows"),
        )
    )
