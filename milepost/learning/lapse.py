"""Predict which recently active members will lapse (stop redeeming)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.learning.odds import OddsModel
from milepost.storage.scratch import materialize

_CANDIDATE_DAYS = 180
_RECENT_DAYS = 90
_LAPSE_DAYS = 90


def build_lapse_candidates(
    clean_redemptions_df: DataFrame, *as_of_dates: date
) -> DataFrame:
    """Build features and labels for members who redeemed in the 180 days before each as-of date.

    Only the `lapsed` label uses transactions on or after the as-of date.
    """
    days_ago = F.datediff("day", "txn_date")
    return (
        clean_redemptions_df.withColumn("day", F.explode(F.lit(list(as_of_dates))))
        .groupBy("day", "member_id")
        .agg(
            F.count_if(days_ago.between(1, _RECENT_DAYS)).alias("recent_transactions"),
            F.count_if(days_ago.between(1, _CANDIDATE_DAYS)).alias("transactions"),
            F.min(F.when(days_ago >= 1, days_ago)).alias("idle_days"),
            (F.count_if(days_ago.between(1 - _LAPSE_DAYS, 0)) == 0).alias("lapsed"),
        )
        .where(F.col("transactions") > 0)
    )


def build_lapse_model(model_folder: str) -> OddsModel:
    """Define a model with base rates by recent activity, adjusted for frequency and recency."""

    def bin_log2(count: Column) -> Column:
        return F.round(F.log2(count + 1) * 2) / 2

    recent_count = F.col("recent_transactions")
    features = {
        "earlier_doublings": bin_log2(F.col("transactions") - recent_count),
        "recent_doublings": bin_log2(recent_count),
        "idle_weeks": F.floor(F.col("idle_days") / 7),
    }
    return OddsModel(model_folder, F.least(recent_count, F.lit(5)), features)


def predict_lapses(
    clean_redemptions_df: DataFrame,
    training_date: date,
    scoring_date: date,
    model_folder: str,
) -> DataFrame:
    """Train on lapses after `training_date` and score candidates as of a later `scoring_date`."""
    if (scoring_date - training_date).days < _LAPSE_DAYS:
        raise ValueError(
            f"Lapses after {training_date} are not yet known on {scoring_date}."
        )
    candidates_df = materialize(
        build_lapse_candidates(clean_redemptions_df, training_date, scoring_date)
    )
    model = build_lapse_model(model_folder)
    model.train(candidates_df.where(F.col("day") == training_date), F.col("lapsed"))
    scored_df = model.score(
        candidates_df.where(F.col("day") == scoring_date), "lapse_probability"
    )
    return scored_df.select(
        "member_id", "recent_transactions", "lapsed", "lapse_probability"
    )
