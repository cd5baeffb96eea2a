"""Jobs that score passengers and form requests with the models in the ``saved_*`` tables, without training."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gangway.models.importance import compute_feature_importances, top_features
from gangway.models.model import FOREST, MODEL_NAMES, Model, score_with_models
from gangway.models.store import read_model, read_models, read_scaler
from gangway.operators import metrics, requests
from gangway.operators.features import fit_fills
from gangway.passengers import FEATURES, KEY, LABEL
from gangway.plans.preparation import labelled_features
from gangway.runtime import run_concurrently, create_small_dataframe
from gangway.sources.reports import store_reports
from gangway.sources.tables import read_table, store_table
from gangway.storage import checkpointed, output_path


def build_responses(model: Model, requests_df: DataFrame) -> DataFrame:
    """Return one response per batch or streaming request: a verdict with percentages, or the invalid field."""
    return requests.format_responses(model.score(requests.encode_requests(requests_df)))


def score_valid_requests(model: Model, requests_df: DataFrame) -> DataFrame:
    """Return the deduplicated valid requests with their features, ``probability`` and ``predicted``."""
    return model.score(
        requests.encode_requests(requests_df).filter(requests.is_valid())
    )


def load_model_with_fill_values(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Load a saved model and attach fill values fitted on the training set, so it can score raw passengers."""
    model, fill_values = run_concurrently(
        spark,
        [
            partial(read_model, spark, data_dir, name),
            partial(fit_fills, read_table(spark, data_dir, "passengers_train")),
        ],
    )
    return replace(model, fills=fill_values)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's model features, or its first invalid field."""
    requests_df = read_table(spark, data_dir, "score_requests")
    return requests.encode_requests(requests_df).select(
        "request_id", "error_field", *FEATURES
    )


def score_requests_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all requests with the saved random forest, write the responses, and return the stored table."""
    responses_df = build_responses(
        read_model(spark, data_dir, FOREST),
        read_table(spark, data_dir, "score_requests"),
    )
    return store_table(responses_df, output_path(spark, out_dir, "answers"))


def outcome_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest's probability of each outcome per valid request, in long format."""
    forest = read_model(spark, data_dir, FOREST)
    return requests.explode_outcome_probabilities(
        score_valid_requests(forest, read_table(spark, data_dir, "score_requests"))
    )


def score_unlabeled_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score unlabeled passengers with the saved random forest, write the predictions, and return the stored table."""
    forest = load_model_with_fill_values(spark, data_dir, FOREST)
    scored_df = forest.score_passengers(
        read_table(spark, data_dir, "passengers_unlabeled")
    )
    return store_table(
        scored_df.select(KEY, "probability", "predicted"),
        output_path(spark, out_dir, "predictions"),
    )


def saved_model_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's probability and predicted class for each valid test passenger."""
    return _score_test_rows(spark, data_dir, keep=KEY)


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved model on the test set, write one JSON report per model, and return the main metrics."""
    # Null placeholder predictions do not affect the metrics, but give each model a report even if no test row is valid.
    placeholders_df = create_small_dataframe(
        spark, zip(MODEL_NAMES), "model_name string"
    )
    predictions_df = _score_test_rows(spark, data_dir, keep=LABEL).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    evaluation_df = checkpointed(metrics.evaluate(predictions_df, ["model_name"]))
    store_reports(evaluation_df, output_path(spark, out_dir, "reports"))
    test_row_count = metrics.evaluated_row_count().alias("test_rows")
    return evaluation_df.select(
        "model_name",
        test_row_count,
        *metrics.CONFUSION_CELLS,
        *metrics.MEASURES,
        "roc_auc",
    )


def saved_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most important features of each saved tree model."""
    features = read_scaler(spark, data_dir).features
    return top_features(
        compute_feature_importances(
            read_table(spark, data_dir, "saved_tree_nodes"), features
        )
    ).drop("feature_no")


def _score_test_rows(spark: SparkSession, data_dir: str, keep: str) -> DataFrame:
    models, test_df = run_concurrently(
        spark,
        [
            partial(read_models, spark, data_dir),
            partial(labelled_features, read_table(spark, data_dir, "passengers_test")),
        ],
    )
    return score_with_models(models, test_df, [keep])
