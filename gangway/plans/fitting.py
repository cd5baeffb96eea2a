"""Jobs that fit, cross-validate and inspect individual candidate models on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gangway.models.candidates import CANDIDATES, Boosting, Candidate, Forest, Logistic
from gangway.models.importance import model_importances
from gangway.models.model import Model
from gangway.models.store import load_model, save_model
from gangway.models.training import Comparison, Trainer, training_rows
from gangway.operators.features import fit_fills
from gangway.operators.requests import verdict
from gangway.operators.splitting import NUM_FOLDS
from gangway.passengers import KEY, LABEL
from gangway.plans.preparation import labelled_features
from gangway.plans.scoring import score_valid_requests
from gangway.runtime import run_concurrently, create_small_dataframe
from gangway.sources.tables import read_table, store_table
from gangway.storage import new_scratch_path


def fit_model(passengers: DataFrame, candidate: Candidate) -> Model:
    """Fit a candidate model on all valid rows of a raw, labelled passenger dataset."""
    fill_values = fit_fills(passengers)
    with training_rows(passengers, fill_values) as train_rows:
        return Trainer(train_rows, fill_values).fit(candidate)


def cross_validate(
    passengers: DataFrame, candidates: Sequence[Candidate], folds: int = NUM_FOLDS
) -> Comparison:
    """Cross-validate candidate models on the same stratified folds of a raw, labelled passenger dataset."""
    fill_values = fit_fills(passengers)
    with training_rows(passengers, fill_values) as train_rows:
        return Trainer(train_rows, fill_values, folds).compare(candidates)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and score the valid test rows."""
    return _predict_test_rows(spark, data_dir, Forest())


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and score the valid test rows."""
    return _predict_test_rows(spark, data_dir, Boosting())


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return its intercept and coefficients for the scaled features.

    The result is empty unless both label classes are present, because there is no optimum otherwise.
    """
    passengers = _read_train(spark, data_dir)
    fill_values, coefficients = fit_fills(passengers), {}
    with training_rows(passengers, fill_values) as train_rows:
        trainer = Trainer(train_rows, fill_values)
        if trainer.has_both_labels:
            model = trainer.fit(Logistic())
            classifier = model.classifier
            coefficients = {
                "intercept": classifier.intercept,
                **dict(zip(model.features, classifier.coefficients)),
            }
    coefficient_rows = [
        (term, index, value) for index, (term, value) in enumerate(coefficients.items())
    ]
    return create_small_dataframe(
        spark, coefficient_rows, "term string, term_no int, coefficient double"
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's per-fold accuracy from five-fold cross-validation."""
    return cross_validate(_read_train(spark, data_dir), [Logistic()]).fold_scores.drop(
        "model_name"
    )


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy of the three candidate models, with the best one flagged."""
    leaderboard = cross_validate(_read_train(spark, data_dir), CANDIDATES).leaderboard
    return leaderboard.select(
        "model_name", "train_rows", "cv_scores", "mean_cv", "std_cv", "is_best"
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and rank the features by importance."""
    model = fit_model(_read_train(spark, data_dir), Forest())
    return model_importances(spark, model).drop("model_name")


def boosting_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and rank the features by their share of the total split gain."""
    model = fit_model(_read_train(spark, data_dir), Boosting())
    return model_importances(spark, model).drop("model_name")


def save_reload_and_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression, save it to ``model``, reload it and write its predictions for unlabeled passengers."""
    out_dir = out_dir or new_scratch_path(spark, "logistic")
    save_model(
        spark, fit_model(_read_train(spark, data_dir), Logistic()), f"{out_dir}/model"
    )
    predictions = load_model(spark, f"{out_dir}/model").score_passengers(
        read_table(spark, data_dir, "passengers_unlabeled")
    )
    return store_table(
        predictions.select(KEY, "probability", "predicted"), f"{out_dir}/predictions"
    )


def fit_save_and_score_requests(
    passengers: DataFrame, requests: DataFrame, model_dir: str
) -> DataFrame:
    """Fit a logistic regression on the available features, save it, and score requests with the reloaded model.

    Requests always include every feature. The model selects those it was trained on by their saved names, and
    ``feature_count`` reports how many it uses.
    """
    spark = passengers.sparkSession
    save_model(spark, fit_model(passengers, Logistic()), model_dir)
    model = load_model(spark, model_dir)
    feature_count = lit(len(model.features)).alias("feature_count")
    return score_valid_requests(model, requests).select(
        "request_id", feature_count, "probability", verdict()
    )


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers_train")


def _predict_test_rows(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    model, test_rows = run_concurrently(
        spark,
        [
            partial(fit_model, _read_train(spark, data_dir), candidate),
            partial(labelled_features, read_table(spark, data_dir, "passengers_test")),
        ],
    )
    return model.score(test_rows).select(KEY, LABEL, "probability", "predicted")
