"""Fitted models, including the preprocessing state needed to predict survival probabilities.

Scoring only adds columns. It needs no shuffle and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, when

from gangway.functions.columns import all_not_null
from gangway.models.trees import Trees
from gangway.operators.features import prepare_model_input
from gangway.operators.imputation import FillValues
from gangway.operators.scaling import Scaler

FOREST = "RandomForest"
BOOSTING = "GradientBoosting"
LOGISTIC = "LogisticRegression"

# Supported model types, in tie-breaking order.
MODEL_NAMES = (FOREST, BOOSTING, LOGISTIC)

DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class Classifier:
    """The fitted parameters of one of the ``MODEL_NAMES``.

    A forest averages its ``trees``, whose leaves hold survival rates. The other models start from the ``intercept``
    in log-odds: boosting adds its ``trees`` times the ``learning_rate``, and the logistic model adds the features
    weighted by the ``coefficients``.
    """

    name: str
    intercept: float = 0.0
    learning_rate: float = 0.0
    coefficients: Sequence[float] = ()
    trees: Trees | None = None

    def __post_init__(self) -> None:
        if self.name not in MODEL_NAMES:
            raise ValueError(
                f"unknown kind of model {self.name!r}; expected one of {MODEL_NAMES}"
            )

    def probability(self, inputs: Mapping[str, Column]) -> Column:
        """Return the probability of class 1, given the scaled features keyed by name and in model order."""
        if self.name == FOREST:
            return self.trees.leaf_sum(inputs) / len(self.trees)
        if self.name == BOOSTING:
            raw_score = self.learning_rate * self.trees.leaf_sum(inputs)
        else:
            raw_score = sum(
                value * weight
                for value, weight in zip(
                    inputs.values(), self.coefficients, strict=True
                )
            )
        return 1 / (1 + exp(-(self.intercept + raw_score)))


@dataclass(frozen=True)
class Model:
    """A classifier with the scaler, feature names and fill values from its training data."""

    classifier: Classifier
    scaler: Scaler
    fills: FillValues = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The model type."""
        return self.classifier.name

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the model's input columns."""
        return self.scaler.features

    def probability(self) -> Column:
        """Return the survival probability for a row of unscaled features, or null if any feature is null."""
        return when(
            all_not_null(self.features),
            self.classifier.probability(self.scaler.scaled()),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` columns to a DataFrame of unscaled features."""
        if missing_features := [
            feature for feature in self.features if feature not in df.columns
        ]:
            raise ValueError(
                f"{self.name} needs the features {missing_features}, which the rows lack"
            )
        scored_df = df.withColumn("probability", self.probability())
        return scored_df.withColumn("predicted", predicted_class(col("probability")))

    def score_passengers(self, passengers_df: DataFrame) -> DataFrame:
        """Score raw passengers. Nulls are imputed with the model's fill values, so rows are scored independently."""
        return self.score(prepare_model_input(passengers_df, self.fills))


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds the decision threshold, 0 if it does not, and null if it is null."""
    return (probability > DECISION_THRESHOLD).cast("int")


def score_with_models(
    models: Sequence[Model], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score with all models in a single scan, returning one row per model and input row, including ``keep_cols``."""
    wide_df = df.select(
        *keep_cols, *(model.probability().alias(model.name) for model in models)
    )
    scored_df = wide_df.unpivot(
        list(keep_cols), [model.name for model in models], "model_name", "probability"
    )
    return scored_df.select(
        "model_name",
        *keep_cols,
        "probability",
        predicted_class(col("probability")).alias("predicted"),
    )
