"""Segment members by the recency, frequency and total miles (RFM) of completed redemptions."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost import codes
from milepost.operators.frames import create_literal_df
from milepost.storage.scratch import materialize

# Log-transform so that a pooled account with millions of redemptions does not get its own cluster.
_FEATURE_EXPRESSIONS = ("ln(transactions)", "ln(total_miles)", "ln(1 + recency_days)")
_MILES_FEATURE_INDEX = 1
_SEED = 2025
# Floating-point error can give a constant feature a tiny non-zero standard deviation.
_MIN_STDDEV = 1e-9


def aggregate_member_activity(
    clean_redemptions_df: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate completed redemptions per member, omitting members with none."""
    recency_days = F.datediff(F.lit(run_date), F.max("txn_date"))
    return (
        clean_redemptions_df.where(F.col("status") == codes.COMPLETED)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("miles_redeemed").alias("total_miles"),
            F.greatest(recency_days, F.lit(0)).alias("recency_days"),
        )
    )


def train_segments(
    activity_df: DataFrame, model_folder: str, num_segments: int = 5
) -> None:
    """Fit k-means on standardised features and save the scaling parameters and centroids.

    Segments are numbered in ascending order of centroid miles.
    """
    means, stddevs = activity_df.agg(
        F.array(*(F.zeroifnull(F.avg(F.expr(expr))) for expr in _FEATURE_EXPRESSIONS)),
        F.array(
            *(F.zeroifnull(F.stddev_pop(F.expr(expr))) for expr in _FEATURE_EXPRESSIONS)
        ),
    ).first()
    scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
    centroids = [[0.0] * len(_FEATURE_EXPRESSIONS)]
    if any(scales):
        features_df = activity_df.select(
            array_to_vector(F.array(*_standardize_features(means, scales))).alias(
                "features"
            )
        )
        model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=0.01).fit(
            features_df
        )
        centroids = sorted(
            (c.tolist() for c in model.clusterCenters()),
            key=lambda c: c[_MILES_FEATURE_INDEX],
        )
    create_literal_df(
        activity_df.sparkSession,
        [(means, scales, centroids)],
        "means array<double>, scales array<double>, centres array<array<double>>",
    ).write.parquet(model_folder)


def assign_segments(activity_df: DataFrame, model_folder: str) -> DataFrame:
    """Add a `segment` column with the index of the nearest saved centroid."""
    means, scales, centroids = activity_df.sparkSession.read.parquet(
        model_folder
    ).first()
    features = _standardize_features(means, scales)
    distances = F.array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return activity_df.withColumn("segment", nearest_index.cast("int"))


def segment(
    clean_redemptions_df: DataFrame, run_date: date, model_folder: str
) -> DataFrame:
    """Train the model and assign a segment to every member with completed redemptions."""
    activity_df = materialize(aggregate_member_activity(clean_redemptions_df, run_date))
    train_segments(activity_df, model_folder)
    return assign_segments(activity_df, model_folder)


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.expr(expr) - mean) * scale
        for expr, mean, scale in zip(_FEATURE_EXPRESSIONS, means, scales)
    ]
