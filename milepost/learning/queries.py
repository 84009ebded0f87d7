"""Query entry points that run each model on a folder of input tables.

Each query trains a model, saves it and scores with the saved model. Pass a new `model_folder` to
keep the model; otherwise it is written to the session's checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.inputs import LAST_QUARTER_START, DEFAULT_RUN_SETTINGS, Inputs
from milepost.learning import anomalies, cancellation, lapse, segments
from milepost.plans.members import valid_records
from milepost.settings import RunSettings
from milepost.storage import tables
from milepost.storage.scratch import scratch_path


def predict_redemption_cancellation(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    first_day: date = LAST_QUARTER_START,
    model_folder: str = "",
) -> DataFrame:
    """Predict the cancellation probability of each redemption on or after `first_day`."""
    fact_df = Inputs(spark, folder, settings).read(tables.REDEMPTION_FACT)
    return cancellation.predict_cancellations(
        fact_df, first_day, model_folder or scratch_path(spark)
    )


def expected_pending_miles(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    model_folder: str = "",
) -> DataFrame:
    """Estimate how many pending miles will be spent per partner, net of cancellations."""
    fact_df = Inputs(spark, folder, settings).read(tables.REDEMPTION_FACT)
    return cancellation.estimate_pending_spend(
        fact_df, model_folder or scratch_path(spark)
    )


def predict_redemption_lapse(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    training_day: date = date(2024, 7, 1),
    day: date = LAST_QUARTER_START,
    model_folder: str = "",
) -> DataFrame:
    """Predict each recently active member's probability of not redeeming in the next 90 days."""
    clean_df = Inputs(spark, folder, settings).read(tables.STG_REDEMPTIONS)
    return lapse.predict_lapses(
        clean_df, training_day, day, model_folder or scratch_path(spark)
    )


def segment_members(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    model_folder: str = "",
) -> DataFrame:
    """Cluster members with completed redemptions into five segments."""
    clean_df = Inputs(spark, folder, settings).read(tables.STG_REDEMPTIONS)
    return segments.segment(
        clean_df, settings.run_date, model_folder or scratch_path(spark)
    )


def score_unusual_redemptions(
    spark: SparkSession,
    folder: str,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    model_folder: str = "",
) -> DataFrame:
    """Compute an anomaly score for each transaction relative to its member's baseline."""
    inputs = Inputs(spark, folder, settings)
    fact_df = inputs.read(tables.REDEMPTION_FACT)
    member_records_df = valid_records(inputs.assessed_members)
    return anomalies.score_redemptions(
        fact_df, member_records_df, model_folder or scratch_path(spark)
    )
