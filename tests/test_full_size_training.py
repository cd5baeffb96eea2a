"""Tests for the training entry points with full 200-tree ensembles. Each test takes a minute or two."""

import math

import numpy as np
import pytest

from gangway.plans import fitting, training
from gangway.plans.preparation_sql import TEST_FEATURES, TRAIN_FEATURES
from gangway.plans.scoring_sql import REQUEST_FEATURES
from tests.support import run_sql


def sex_baseline_accuracy(pdf):
    return (pdf["sex"] == pdf["survived"]).mean()


def get_best_model(summary):
    (best,) = (row for row in summary if row.is_best)
    assert len(summary) == 3
    assert best.mean_cv == max(row.mean_cv for row in summary)
    return best


def test_compare_candidates(spark, medium_dir):
    train_pdf = run_sql(medium_dir, TRAIN_FEATURES).to_pandas()
    leaderboard = fitting.compare_candidates(spark, medium_dir).collect()
    assert get_best_model(leaderboard).train_rows == len(train_pdf)
    for row in leaderboard:
        assert (row.mean_cv, row.std_cv) == pytest.approx(
            (np.mean(row.cv_scores), np.std(row.cv_scores))
        )
        assert len(row.cv_scores) == 5
        assert row.mean_cv >= sex_baseline_accuracy(train_pdf) + 0.01


def test_train_select_evaluate(spark, medium_dir):
    test_pdf = run_sql(medium_dir, TEST_FEATURES).to_pandas()
    best = get_best_model(training.train_select_evaluate(spark, medium_dir).collect())
    assert (best.test_rows, best.test_survivors) == (
        len(test_pdf),
        test_pdf["survived"].sum(),
    )
    assert best.accuracy > sex_baseline_accuracy(test_pdf)
    assert best.roc_auc >= 0.79


def test_train_without_test_labels(spark, medium_dir):
    train_pdf = run_sql(medium_dir, TRAIN_FEATURES).to_pandas()
    best = get_best_model(
        training.train_without_test_labels(spark, medium_dir).collect()
    )
    assert (best.test_rows, best.train_rows + best.test_rows) == (
        math.ceil(len(train_pdf) / 5),
        len(train_pdf),
    )
    assert best.accuracy > sex_baseline_accuracy(train_pdf)
    assert best.roc_auc >= 0.79


def test_load_or_train_and_score(spark, medium_dir):
    requests_pdf = run_sql(
        medium_dir, f"FROM ({REQUEST_FEATURES}) WHERE error_field IS NULL"
    ).to_pandas()
    responses_pdf = training.load_or_train_and_score(spark, medium_dir).toPandas()
    assert responses_pdf.groupby(["attempt", "trained"]).size().to_dict() == {
        (1, True): len(requests_pdf),
        (2, False): len(requests_pdf),
    }
    assert responses_pdf["model_name"].nunique() == 1
    assert (responses_pdf.groupby("request_id")["probability"].nunique() == 1).all()
    responses_pdf = responses_pdf.merge(requests_pdf, on="request_id")
    mean_by_sex, mean_by_class = (
        responses_pdf.groupby(column)["probability"].mean()
        for column in ("sex", "pclass")
    )
    assert mean_by_sex[1] >= mean_by_sex[0] + 0.2
    assert mean_by_class[1] > mean_by_class[3]
