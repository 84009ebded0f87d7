"""Binary classification using logistic regression with per-group log-odds offsets.

Each group's offset is initialised from its smoothed positive rate. Backfitting then alternates
between fitting the feature weights and updating the offsets for what the features now explain. L2
regularisation shrinks the weights towards zero, so with few examples predictions stay close to the
group rates. Offsets are stored in a table rather than as coefficients, to support any cardinality.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.frames import create_literal_df
from milepost.operators.skew import lookup
from milepost.storage.scratch import cached, materialize

# Prior scale for the change in log odds per standard deviation of a feature.
_PRIOR_EFFECT_SCALE = 0.1
# Number of alternating updates of the feature weights and group offsets.
_BACKFIT_ITERATIONS = 2
# Clip log odds to this magnitude so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class OddsModel:
    """A binary classifier, defined by its inputs and the folder holding its fitted parameters.

    Attributes:
        group: Grouping key for the base rates; null is treated as its own group.
        features: Numeric features by name. They should have low cardinality, because examples
            with identical inputs are aggregated before the regression is fitted.
    """

    folder: str
    group: Column
    features: dict[str, Column]

    def train(self, training_df: DataFrame, label: Column) -> None:
        """Fit the model and save it as two small Parquet tables for portability."""
        counts_df = materialize(
            training_df.groupBy(*self._inputs()).agg(
                F.count("*").alias("examples"), F.count_if(label).alias("positives")
            )
        )
        overall_log_odds, num_examples, has_both_classes, *variance_flags = (
            counts_df.agg(
                _smoothed_log_odds(),
                F.sum("examples"),
                F.sum("positives").between(1, F.sum("examples") - 1),
                *(F.min(name) < F.max(name) for name in self.features),
            ).first()
        )
        varying_features = [
            name
            for name, has_variance in zip(self.features, variance_flags)
            if has_variance
        ]

        group_odds_df = counts_df.groupBy("group").agg(
            _smoothed_log_odds().alias("base_log_odds")
        )
        intercept, weights = 0.0, {}
        for _ in range(
            _BACKFIT_ITERATIONS if has_both_classes and varying_features else 0
        ):
            with cached(lookup(counts_df, group_odds_df, "group")) as joined_df:
                intercept, weights = _fit_feature_weights(
                    joined_df, varying_features, num_examples
                )
                group_odds_df = materialize(
                    _update_group_odds(joined_df, _linear_predictor(intercept, weights))
                )

        group_odds_df.write.parquet(f"{self.folder}/groups")
        create_literal_df(
            training_df.sparkSession,
            [(overall_log_odds, intercept, weights)],
            "overall_log_odds double, intercept double, weights map<string, double>",
        ).write.parquet(f"{self.folder}/coefficients")

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's predicted probability. Unseen groups use the overall base rate."""
        reader = df.sparkSession.read
        overall_log_odds, intercept, weights = reader.parquet(
            f"{self.folder}/coefficients"
        ).first()
        group_odds_df = reader.parquet(f"{self.folder}/groups")
        log_odds = F.coalesce(
            "base_log_odds", F.lit(overall_log_odds)
        ) + _linear_predictor(intercept, weights)
        joined_df = lookup(
            df.select("*", *self._inputs()), group_odds_df, "group", "left"
        )
        return joined_df.select(*df.columns, _sigmoid(log_odds).alias(output_col))

    def _inputs(self) -> list[Column]:
        group = F.struct(self.group.alias("value")).alias("group")
        return [
            group,
            *(
                column.cast("double").alias(name)
                for name, column in self.features.items()
            ),
        ]


def _fit_feature_weights(
    counts_df: DataFrame, features: list[str], num_examples: int
) -> tuple[float, dict[str, float]]:
    """Fit the intercept and feature weights, using the group log odds as a fixed offset."""
    training_df = counts_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        (F.col("positives") / F.col("examples")).alias("label"),
        "examples",
        "base_log_odds",
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="examples",
        offsetCol="base_log_odds",
        regParam=1 / (_PRIOR_EFFECT_SCALE**2 * num_examples),
        tol=1e-3,
    ).fit(training_df)
    return model.intercept, dict(zip(features, map(float, model.coefficients)))


def _update_group_odds(counts_df: DataFrame, feature_effect: Column) -> DataFrame:
    """Update each group's log odds by one Newton step towards its observed positive count.

    A group's rate already reflects its feature mix, which `feature_effect` would double-count.
    """
    base_log_odds = F.col("base_log_odds")
    num_examples = F.col("examples")
    predicted_prob = _sigmoid(base_log_odds + feature_effect)
    base_prob = _sigmoid(base_log_odds)
    gradient = (
        F.sum(F.col("positives") - num_examples * predicted_prob) + 1 - 2 * base_prob
    )
    curvature = F.sum(
        num_examples * predicted_prob * (1 - predicted_prob)
    ) + 2 * base_prob * (1 - base_prob)
    steps_df = counts_df.groupBy("group", base_log_odds).agg(
        _clip(gradient / curvature, 1.0).alias("step")
    )
    return steps_df.select(
        "group", (base_log_odds + F.col("step")).alias("base_log_odds")
    )


def _smoothed_log_odds() -> Column:
    """Return an aggregate expression for the log odds with Laplace (add-one) smoothing."""
    num_positives, num_examples = (
        F.zeroifnull(F.sum(name)) for name in ("positives", "examples")
    )
    return F.log((num_positives + 1) / (num_examples - num_positives + 1))


def _linear_predictor(intercept: float, weights: Mapping[str, float]) -> Column:
    return sum(
        (F.col(name) * weight for name, weight in weights.items()), F.lit(intercept)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-_clip(log_odds, _MAX_LOG_ODDS)))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(value, F.lit(limit)))
