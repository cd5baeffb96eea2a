"""Tests for evaluation metrics against worked examples and reference implementations."""

import json
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from gangway.models.model import MODEL_NAMES
from gangway.operators import metrics, roc
from gangway.operators.leaderboard import mark_best
from gangway.plans import evaluation
from gangway.runtime import create_small_dataframe
from gangway.sources.reports import store_reports
from tests.support import pairwise_auc, collect_sorted_tuples

SCHEMA = "model_name string, survived int, predicted int, probability double"
GROUP_KEYS = ["model_name"]


def make_prediction_rows(model_name, tp=0, fp=0, fn=0, tn=0):
    outcomes = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    return [(model_name, label, predicted, 0.5) for label, predicted in outcomes]


def test_metrics_match_worked_example(spark):
    predictions_df = create_small_dataframe(
        spark, make_prediction_rows("m", tp=49, fp=15, fn=20, tn=95), SCHEMA
    )
    assert collect_sorted_tuples(metrics.evaluate(predictions_df, GROUP_KEYS)) == [
        ("m", 49, 15, 20, 95, 0.8045, 0.7656, 0.7101, 0.7368, 0.5)
    ]
    report = metrics.classification_report(predictions_df, GROUP_KEYS).collect()
    assert {row.entry: (round(row.f1_score, 4), row.support) for row in report} == {
        "0": (0.8444, 110),
        "1": (0.7368, 69),
        "macro avg": (0.7906, 179),
        "weighted avg": (0.8030, 179),
    }


def test_undefined_metrics_are_zero_and_undefined_auc_is_null(spark):
    metrics_df = metrics.evaluate(
        create_small_dataframe(spark, make_prediction_rows("m", tn=3), SCHEMA),
        GROUP_KEYS,
    )
    assert collect_sorted_tuples(metrics_df.select(*metrics.MEASURES, "roc_auc")) == [
        (1.0, 0.0, 0.0, 0.0, None)
    ]


def test_reports_keep_null_auc_omit_absent_classes_and_overwrite_previous_output(
    spark, tmp_path
):
    for model_name in ("old", "new"):
        store_reports(
            metrics.evaluate(
                create_small_dataframe(
                    spark, make_prediction_rows(model_name, tn=3), SCHEMA
                ),
                GROUP_KEYS,
            ),
            str(tmp_path),
        )
    (line,) = (
        line
        for path in tmp_path.glob("*.json")
        for line in path.read_text().splitlines()
    )
    perfect_scores = {"precision": 1.0, "recall": 1.0, "f1-score": 1.0, "support": 3}
    assert json.loads(line) == {
        "model": "new",
        "accuracy": 1.0,
        "precision": 0.0,
        "recall": 0.0,
        "f1_score": 0.0,
        "roc_auc": None,
        "classification_report": {
            "0": perfect_scores,
            "accuracy": 1.0,
            "macro avg": perfect_scores,
            "weighted avg": perfect_scores,
        },
    }


def test_exact_and_approx_auc_match_pairwise_auc(spark, many_slices):
    rng = random.Random(7)
    scorers = {
        "distinct": lambda label: rng.betavariate(2 + label, 2),
        "tied": lambda label: round(rng.betavariate(2 + label, 2), 1),
        "clustered": lambda label: 0.5 + 1e-9 * rng.gauss(label, 1),
        "inverted": lambda label: rng.betavariate(2, 2 + 3 * label),
    }
    labels = [int(rng.random() < 0.4) for _ in range(6000)]
    scores = {
        name: [scorer(label) for label in labels] for name, scorer in scorers.items()
    }
    predictions_df = create_small_dataframe(
        spark,
        [(name, y, 0, p) for name in scores for y, p in zip(labels, scores[name])],
        SCHEMA,
    )
    expected = {name: pairwise_auc(labels, scores[name]) for name in scores}
    for operator, tolerance in (
        (roc.roc_auc, 0.00005),
        (roc.approximate_roc_auc, 0.001),
    ):
        auc_by_model = dict(
            collect_sorted_tuples(
                operator(predictions_df, GROUP_KEYS).select("model_name", "roc_auc")
            )
        )
        assert auc_by_model == pytest.approx(expected, abs=tolerance)


def test_approx_auc_matches_pairwise_auc_on_holdout_predictions(spark, data_dir):
    predictions_pdf = pd.read_parquet(f"{data_dir}/holdout_predictions.parquet")
    valid_pdf = predictions_pdf[
        predictions_pdf["survived"].isin([0, 1])
        & predictions_pdf["probability"].between(0, 1)
    ]
    results = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row.model_name for row in results) == sorted(
        predictions_pdf["model_name"].unique()
    )
    for row in results:
        model_pdf = valid_pdf[valid_pdf["model_name"] == row.model_name]
        assert (row.positives, row.negatives) == (
            (model_pdf["survived"] == 1).sum(),
            (model_pdf["survived"] == 0).sum(),
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(model_pdf["survived"], model_pdf["probability"]), abs=0.001
        )


@pytest.mark.parametrize("operator", [roc.roc_auc, roc.approximate_roc_auc])
def test_groups_without_both_classes_are_kept_with_null_auc(spark, operator):
    rows = [
        ("unlabelled", None, 1, 0.2),
        ("unscored", 1, 1, None),
        ("unscored", 0, 1, 0.1),
        ("one class", 1, 1, 0.9),
    ]
    assert collect_sorted_tuples(
        operator(create_small_dataframe(spark, rows, SCHEMA), GROUP_KEYS)
    ) == [
        ("one class", 1, 0, None),
        ("unlabelled", 0, 0, None),
        ("unscored", 0, 1, None),
    ]


def test_mark_best_breaks_ties_by_model_preference_then_name(spark):
    rows = [
        (1, "LogisticRegression", 0.8 + 1e-13),
        (1, "GradientBoosting", 0.8),
        (1, "RandomForest", 0.7),
        (2, "b", 0.8),
        (2, "a", 0.8),
        (3, "A", 0.8),
        (3, "LogisticRegression", 0.8),
        (4, "a", 0.8 + 1e-9),
        (4, "RandomForest", 0.8),
    ]
    leaderboard_df = mark_best(
        create_small_dataframe(
            spark, rows, "run int, model_name string, mean_cv double"
        ),
        ["run"],
        MODEL_NAMES,
    )
    best_models = collect_sorted_tuples(
        leaderboard_df.where(col("is_best")).select("run", "model_name", "candidates")
    )
    assert best_models == [
        (1, "GradientBoosting", 3),
        (2, "a", 2),
        (3, "LogisticRegression", 2),
        (4, "a", 2),
    ]
