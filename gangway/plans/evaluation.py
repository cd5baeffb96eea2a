"""Evaluation metrics for the predictions logged by earlier training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gangway.models.model import MODEL_NAMES
from gangway.operators import metrics, roc
from gangway.operators.leaderboard import fold_accuracies, leaderboard, mark_best
from gangway.sources.reports import store_reports
from gangway.sources.tables import read_table
from gangway.storage import output_path

_RUN_KEYS = ("run_id", "model_name")


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fold accuracies and their mean and standard deviation for each run and candidate model."""
    return leaderboard(
        fold_accuracies(
            read_table(spark, data_dir, "fold_predictions"), _RUN_KEYS, "case_id"
        ),
        _RUN_KEYS,
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest mean accuracy in each run, along with the number of candidates."""
    leaderboard_df = mark_best(cv_leaderboard(spark, data_dir), ["run_id"], MODEL_NAMES)
    return leaderboard_df.filter("is_best").select(*_RUN_KEYS, "mean_cv", "candidates")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each run."""
    return metrics.confusion_metrics(
        _read_holdout_predictions(spark, data_dir), _RUN_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return roc.roc_auc(_read_holdout_predictions(spark, data_dir), _RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each model across all its runs, to within 0.001."""
    return roc.approximate_roc_auc(
        _read_holdout_predictions(spark, data_dir), ["model_name"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each run, per class and averaged."""
    return metrics.classification_report(
        _read_holdout_predictions(spark, data_dir), _RUN_KEYS
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by sex and passenger class, to identify segments where a model underperforms."""
    return metrics.segment_metrics(
        _read_holdout_predictions(spark, data_dir), [*_RUN_KEYS, "sex", "pclass"]
    )


def metrics_report_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's full nested report as JSON, then read it back and return the key metrics."""
    evaluation = metrics.evaluate(
        _read_holdout_predictions(spark, data_dir), _RUN_KEYS
    ).filter(metrics.evaluated_row_count() > 0)
    stored_reports = store_reports(
        evaluation, output_path(spark, out_dir, "reports"), keys=["run_id"]
    )
    report = col("classification_report")
    f1_columns = zip(
        ("f1_class_0", "f1_class_1", "f1_macro", "f1_weighted"), metrics.REPORT_ENTRIES
    )
    return stored_reports.select(
        "run_id",
        col("model").alias("model_name"),
        *metrics.MEASURES,
        "roc_auc",
        *(report[entry]["f1-score"].alias(column) for column, entry in f1_columns),
        report["weighted avg"]["support"].alias("support"),
    )


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_predictions")
