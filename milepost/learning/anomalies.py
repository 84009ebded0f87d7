"""Anomaly scoring for redemptions, used to prioritise reviews.

Three signals are computed for each transaction:

* size: miles relative to the member's other redemptions, smoothed towards the tier average;
* dormancy: the member's longest gap in flights and redemptions that ended within the past week;
* burst: the member's redemption count that day relative to their other active days.

The model is the empirical distribution of each signal. A tail probability of 1 in 100 scores two
points, 1 in 1,000 scores three, and the anomaly score is the sum across signals. A sudden large
cash-out from a dormant account is an outlier on several signals, so it ranks highest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.skew import lookup
from milepost.operators.timelines import join_as_of
from milepost.storage.scratch import materialize

# Signal columns, keyed by the reason code reported when that signal scores highest.
_SIGNAL_COLUMNS = {
    "SIZE": "size_ratio",
    "DORMANCY": "dormant_days",
    "BURST": "burst_ratio",
}
# Signals are binned on a log2 scale, with four bins per doubling up to 2^24.
_BINS_PER_DOUBLING = 4
_MAX_BIN = 96
# Weight of the tier average, as an equivalent number of the member's own redemptions.
_PEER_WEIGHT = 3
# A cash-out can span several days, which all share the same preceding inactivity gap.
_BURST_WINDOW_DAYS = 7
# Flag a transaction for review when its total score or any single signal reaches its threshold.
REVIEW_SCORE_THRESHOLD = 5.0
REVIEW_SIGNAL_THRESHOLD = 3.0


def compute_redemption_signals(
    fact_df: DataFrame, member_records_df: DataFrame
) -> DataFrame:
    """Compute each transaction's signals against a leave-one-out baseline for its member.

    Flight and enrollment dates come from all valid records in `member_records_df`. Only dates up
    to the transaction date count, so a later flight does not mask an inactivity gap.
    """
    txn_columns = ["txn_id", "member_id", "txn_date", "miles_redeemed"]
    activity_date = F.explode(
        F.array_compact(F.array("last_flight_date", "enrollment_date"))
    )
    activity_df = member_records_df.select(
        "member_id", activity_date.alias("active_on")
    )
    transactions_df = materialize(fact_df.select(*txn_columns, "member_tier_code"))
    log_miles = F.log("miles_redeemed")
    tier_avg_df = transactions_df.groupBy("member_tier_code").agg(
        F.avg(log_miles).alias("peer_size")
    )

    total_weight = F.col("in_all") - 1 + _PEER_WEIGHT
    baseline_log_miles = (
        F.col("size_in_all") - log_miles + _PEER_WEIGHT * F.col("peer_size")
    ) / total_weight
    baseline_daily_count = (F.col("in_all") - F.col("that_day") + 1) / F.col(
        "active_days"
    )
    enriched_df = lookup(transactions_df, materialize(tier_avg_df), "member_tier_code")
    daily_activity_df = _compute_daily_activity(transactions_df, activity_df)
    return lookup(enriched_df, daily_activity_df, ["member_id", "txn_date"]).select(
        *txn_columns,
        F.round(F.exp(log_miles - baseline_log_miles), 3).alias("size_ratio"),
        "dormant_days",
        F.round(F.col("that_day") / baseline_daily_count, 3).alias("burst_ratio"),
    )


def train_anomaly_model(signals_df: DataFrame, model_folder: str) -> None:
    """Save the points for each signal and bin: -log10 of the bin's upper-tail probability."""
    binned_df = signals_df.select(
        *(_bin_signal(column).alias(name) for name, column in _SIGNAL_COLUMNS.items())
    )
    bin_counts_df = (
        binned_df.unpivot([], list(_SIGNAL_COLUMNS), "signal", "bin")
        .groupBy("signal", "bin")
        .count()
    )
    all_bins_df = signals_df.sparkSession.range(_MAX_BIN + 1).select(
        F.explode(F.lit(list(_SIGNAL_COLUMNS))), "id", F.lit(0)
    )
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("bin")))
    points = F.log10((F.sum("count").over(signal_window) + 1) / (tail_count + 1))
    bin_scores_df = (
        bin_counts_df.union(all_bins_df)
        .select("signal", "bin", points.alias("points"))
        .distinct()
    )
    bin_scores_df.write.parquet(model_folder)


def score_signals(signals_df: DataFrame, model_folder: str) -> DataFrame:
    """Add `score`, `main_reason` and `needs_review` columns using the saved model."""
    bin_scores = sorted(signals_df.sparkSession.read.parquet(model_folder).collect())
    points = {
        name: F.get(
            F.lit([row.points for row in bin_scores if row.signal == name]),
            _bin_signal(column),
        )
        for name, column in _SIGNAL_COLUMNS.items()
    }
    top_signal = F.greatest(
        *(
            F.struct(points[name].alias("points"), F.lit(name).alias("name"))
            for name in points
        )
    )
    scored_df = signals_df.withColumns(
        {"score": F.round(sum(points.values()), 3), "main_reason": top_signal["name"]}
    )
    needs_review = (F.col("score") >= REVIEW_SCORE_THRESHOLD) | (
        top_signal["points"] >= REVIEW_SIGNAL_THRESHOLD
    )
    return scored_df.withColumn("needs_review", needs_review)


def score_redemptions(
    fact_df: DataFrame, member_records_df: DataFrame, model_folder: str
) -> DataFrame:
    """Train the anomaly model on the fact table and score each of its transactions."""
    signals_df = materialize(compute_redemption_signals(fact_df, member_records_df))
    train_anomaly_model(signals_df, model_folder)
    return score_signals(signals_df, model_folder)


def _compute_daily_activity(
    transactions_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Compute statistics per member and redemption date. The daily grain bounds window size."""
    member_window = Window.partitionBy("member_id")
    date_window = member_window.orderBy("day_number")
    last_active_date = F.greatest(F.lag("txn_date").over(date_window), "active_on")
    daily_df = transactions_df.groupBy("member_id", "txn_date").agg(
        F.count("*").alias("that_day"),
        F.sum(F.log("miles_redeemed")).alias("size_that_day"),
    )
    return (
        join_as_of(
            daily_df,
            activity_df,
            "member_id",
            "txn_date",
            "active_on",
            "active_on",
            daily=True,
        )
        .withColumn("day_number", F.unix_date("txn_date"))
        .withColumns(
            {
                "active_days": F.count("*").over(member_window),
                "in_all": F.sum("that_day").over(member_window),
                "size_in_all": F.sum("size_that_day").over(member_window),
                "pause": F.greatest(F.datediff("txn_date", last_active_date), F.lit(0)),
            }
        )
        .withColumn(
            "dormant_days",
            F.max("pause").over(date_window.rangeBetween(1 - _BURST_WINDOW_DAYS, 0)),
        )
        .drop("active_on")
    )


def _bin_signal(column: str) -> Column:
    """Return a signal's log-scale bin. Values up to 1, normal for every signal, map to bin 0."""
    log2_value = F.log2(F.greatest(column, F.lit(1)))
    return F.least(F.floor(log2_value * _BINS_PER_DOUBLING), F.lit(_MAX_BIN)).cast(
        "int"
    )
