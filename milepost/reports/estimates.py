"""Approximate reports that accept a small, bounded error to avoid shuffling the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.measures import SKETCH_PRECISION
from milepost.operators.frames import ALL, with_subtotals
from milepost.operators.skew import frequent_values

_PERCENTILES = {"p50_miles": 0.5, "p90_miles": 0.9, "p99_miles": 0.99}
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def build_monthly_sketches(fact: DataFrame) -> DataFrame:
    """Compute a transaction count and member HLL sketch per month, country and partner type."""
    month = F.date_format("txn_date", "yyyy-MM").alias("txn_month")
    return fact.groupBy(month, "member_country", "partner_type").agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg("member_id", SKETCH_PRECISION).alias("members"),
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct members per month, year and overall, with subtotals."""
    periods = F.array("txn_month", F.substring("txn_month", 1, 4), F.lit(ALL))
    expanded = with_subtotals(sketches, "member_country", "partner_type")
    return (
        expanded.withColumn("period", F.explode(periods))
        .groupBy("period", "member_country", "partner_type")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
        )
    )


def estimate_miles_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of miles per country, partner type and status."""
    probabilities = list(_PERCENTILES.values())
    estimates = F.percentile_approx(
        "miles_redeemed", probabilities, _PERCENTILE_ACCURACY
    )
    return fact.groupBy("member_country", "partner_type", "redemption_status").agg(
        F.count("*").alias("transactions"),
        *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
    )


def find_hot_members(
    raw_redemptions: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find the members that account for at least `min_share` of the feed's rows.

    Counts are accurate to within 0.05% of the total row count, so the default threshold finds
    every member with at least 0.5% of the rows.
    """
    member_id = F.nullif(F.trim("member_id"), F.lit(""))
    candidates = frequent_values(raw_redemptions, member_id, most=int(2 / min_share))
    hot_members = candidates.where(F.col("count") >= F.col("total") * min_share)
    return hot_members.toDF("member_id", "approx_rows", "total_rows")
