"""Binary classification metrics, computed per group for any number of groups.

The input has the true label in ``survived``, the predicted class in ``predicted`` and the score in ``probability``.
Class 1 is the positive class. Each metric ignores rows missing its required inputs. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from gangway.functions.columns import all_not_null
from gangway.functions.numbers import is_binary, ratio_or_zero, round_fraction
from gangway.operators.roc import roc_auc
from gangway.passengers import LABEL

DECIMALS = 4

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
MEASURES = ("accuracy", "precision", "recall", "f1_score")
REPORT_ENTRIES = ("0", "1", "macro avg", "weighted avg")
REPORT_MEASURES = ("precision", "recall", "f1-score")


def is_evaluable() -> Column:
    """Return whether a row's label and prediction are both 0 or 1."""
    return is_binary(col(LABEL)) & is_binary(col("predicted"))


def confusion_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and rounded accuracy, precision, recall and F1 per group. Supports streaming input."""
    counts = (
        count_if(condition).alias(cell)
        for cell, condition in _confusion_matrix_conditions().items()
    )
    return _add_classification_metrics(
        predictions.filter(is_evaluable()).groupBy(*by).agg(*counts)
    )


def evaluate(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`confusion_metrics` and ``roc_auc`` in a single pass, including groups with no evaluable rows."""
    counts = roc_auc(
        predictions, by, DECIMALS, also_count=_confusion_matrix_conditions()
    )
    return _add_classification_metrics(counts).select(
        *by, *CONFUSION_CELLS, *MEASURES, "roc_auc"
    )


def segment_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count, observed and predicted survival rates, accuracy and ROC AUC per segment."""
    tp, fp, fn, _ = map(col, CONFUSION_CELLS)
    return evaluate(predictions.filter(is_evaluable() & all_not_null(by)), by).select(
        *by,
        evaluated_row_count().alias("passengers"),
        round_fraction(tp + fn, evaluated_row_count(), DECIMALS).alias("survival_rate"),
        round_fraction(tp + fp, evaluated_row_count(), DECIMALS).alias(
            "predicted_rate"
        ),
        "accuracy",
        "roc_auc",
    )


def evaluated_row_count() -> Column:
    """Return the number of evaluated rows as the sum of the confusion counts."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return tp + fp + fn + tn


def class_report() -> Column:
    """Build an unrounded classification report struct from a row of confusion counts.

    The struct holds ``accuracy`` and, for each of ``REPORT_ENTRIES``, the ``REPORT_MEASURES`` and ``support``. A class
    absent from both the labels and the predictions has a null entry and is excluded from the averages.
    """
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    total = evaluated_row_count()
    correct_counts = (tn, tp)
    actual_counts = (tn + fp, tp + fn)
    predicted_counts = (tn + fn, tp + fp)
    class_present = [
        actual + predicted > 0
        for actual, predicted in zip(actual_counts, predicted_counts)
    ]
    class_metrics = [
        (
            ratio_or_zero(correct, predicted),
            ratio_or_zero(correct, actual),
            ratio_or_zero(2 * correct, predicted + actual),
        )
        for correct, actual, predicted in zip(
            correct_counts, actual_counts, predicted_counts
        )
    ]

    def build_entry(values: Sequence[Column], support: Column) -> Column:
        return struct(
            *(
                value.alias(name)
                for value, name in zip(
                    [*values, support], [*REPORT_MEASURES, "support"]
                )
            )
        )

    def build_average_entry(weight_0: Column, weight_1: Column) -> Column:
        weighted_sums = [
            metric_0 * weight_0 + metric_1 * weight_1
            for metric_0, metric_1 in zip(*class_metrics)
        ]
        return build_entry(
            [
                ratio_or_zero(weighted_sum, weight_0 + weight_1)
                for weighted_sum in weighted_sums
            ],
            total,
        )

    return struct(
        when(class_present[0], build_entry(class_metrics[0], actual_counts[0])).alias(
            "0"
        ),
        when(class_present[1], build_entry(class_metrics[1], actual_counts[1])).alias(
            "1"
        ),
        ratio_or_zero(tp + tn, total).alias("accuracy"),
        build_average_entry(*(present.cast("int") for present in class_present)).alias(
            "macro avg"
        ),
        build_average_entry(*actual_counts).alias("weighted avg"),
    )


def classification_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return :func:`class_report` in long format: one row per group and ``entry``, each with the group's accuracy."""
    reports = confusion_metrics(predictions, by).select(
        *by, class_report().alias("report")
    )
    report = col("report")
    entry_metrics = col("measures")
    entries = create_map(
        *(item for name in REPORT_ENTRIES for item in (lit(name), report[name]))
    )
    return (
        reports.select(
            *by,
            report["accuracy"].alias("accuracy"),
            explode(entries).alias("entry", "measures"),
        )
        .filter(entry_metrics.isNotNull())
        .select(*by, "entry", "measures.*", "accuracy")
        .withColumnRenamed("f1-score", "f1_score")
    )


def _confusion_matrix_conditions() -> Mapping[str, Column]:
    return {
        cell: (col(LABEL) == label) & (col("predicted") == predicted)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    }


def _add_classification_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    fractions = {
        "accuracy": (tp + tn, evaluated_row_count()),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return counts.withColumns(
        {
            name: coalesce(round_fraction(*fraction, DECIMALS), lit(0.0))
            for name, fraction in fractions.items()
        }
    )
