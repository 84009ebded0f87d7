"""Predict redemption cancellations and estimate how many pending miles will be spent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.learning.odds import OddsModel
from milepost.storage.scratch import materialize

_INPUT_COLUMNS = (
    "partner",
    "miles_redeemed",
    "member_tier_code",
    "member_country",
    "member_age",
)
# Amounts outside this range are placeholders such as 9999999 and do not reflect the award size.
_PLAUSIBLE_MILES_RANGE = (100, 1_000_000)
_TYPICAL_MILES = 10_000


def build_cancellation_model(model_folder: str) -> OddsModel:
    """Define a model with per-partner base rates, adjusted for miles, tier, country and age."""
    miles = F.col("miles_redeemed")
    is_plausible = miles.between(*_PLAUSIBLE_MILES_RANGE)
    log2_miles_ratio = F.round(F.log2(miles / _TYPICAL_MILES) * 2) / 2
    features = {
        "miles_doublings": F.when(is_plausible, log2_miles_ratio).otherwise(0),
        "implausible_miles": ~is_plausible,
        "age_decades": F.floor(F.least("member_age", F.lit(100)) / 10),
        **{
            f"tier_{tier}": F.col("member_tier_code") == tier
            for tier in codes.TIER_CODES
        },
        **{
            f"in_{country}": F.col("member_country") == country
            for country in codes.COUNTRY_CODES
        },
    }
    return OddsModel(model_folder, F.col("partner"), features)


def train_cancellation_model(redemptions_df: DataFrame, model_folder: str) -> OddsModel:
    """Fit the model on settled (non-pending) redemptions and save it."""
    status = F.col("redemption_status")
    model = build_cancellation_model(model_folder)
    model.train(
        redemptions_df.where(status != codes.PENDING), status == codes.CANCELLED
    )
    return model


def predict_cancellations(
    fact_df: DataFrame, cutoff_date: date, model_folder: str
) -> DataFrame:
    """Train on settled redemptions dated before `cutoff_date` and score all on or after it."""
    redemptions_df = materialize(
        fact_df.select("txn_id", "txn_date", "redemption_status", *_INPUT_COLUMNS)
    )
    is_before_cutoff = F.col("txn_date") < cutoff_date
    model = train_cancellation_model(
        redemptions_df.where(is_before_cutoff), model_folder
    )
    scored_df = model.score(
        redemptions_df.where(~is_before_cutoff), "cancel_probability"
    )
    return scored_df.select("txn_id", "redemption_status", "cancel_probability")


def estimate_pending_spend(fact_df: DataFrame, model_folder: str) -> DataFrame:
    """Estimate the pending miles that will be spent per partner, training on all settled rows.

    `spread_miles` is the standard deviation of that spend, assuming independent cancellations.
    """
    redemptions_df = materialize(fact_df.select("redemption_status", *_INPUT_COLUMNS))
    pending_df = redemptions_df.where(F.col("redemption_status") == codes.PENDING)
    scored_df = train_cancellation_model(redemptions_df, model_folder).score(
        pending_df, "cancel_probability"
    )
    miles = F.col("miles_redeemed")
    cancel_prob = F.col("cancel_probability")
    return scored_df.groupBy("partner").agg(
        F.count("*").alias("pending_transactions"),
        F.sum(miles).alias("pending_miles"),
        F.sum((1 - cancel_prob) * miles).alias("expected_miles"),
        F.sqrt(F.sum(cancel_prob * (1 - cancel_prob) * miles**2)).alias("spread_miles"),
    )
