"""Tests for gradient boosting on large datasets, where all fits share data passes, using MLlib as the reference."""

import numpy as np
import pytest
from pyspark import RDD

from gangway.models import candidates
from gangway.models.candidates import Boosting
from gangway.models.training import Trainer
from tests.support import assert_same_rows


@pytest.fixture
def long_list(spark):
    feature_exprs = (
        "pmod(hash(id), 3) AS pclass",
        "pmod(hash(id, 1), 40) AS age",
        "pmod(hash(id, 2), 30) AS fare",
    )
    label_expr = "int(pmod(hash(id, 3), 160) < age * pclass + 2 * fare) AS survived"
    return spark.range(60_000).selectExpr(
        "id AS passenger_id", *feature_exprs, "1 AS sex", label_expr
    )


def test_shared_pass_boosting_matches_mllib_trees_and_scores(long_list, monkeypatch):
    monkeypatch.setattr("gangway.models.boosting.BLOCK_CELLS", 1000)
    trainer = Trainer(long_list, fills={}, folds=2)
    shared_result = trainer.compare([Boosting(stages=12)], refit=True)
    monkeypatch.setattr(candidates, "MAX_SHORT_LIST", 60_000)
    mllib_result = trainer.compare([Boosting(stages=12)], refit=True)
    assert_same_rows(shared_result.fold_scores, mllib_result.fold_scores)
    nodes, expected = (
        result.best_model.classifier.trees.nodes
        for result in (shared_result, mllib_result)
    )
    float_columns = ["node_value", "impurity"]
    assert nodes.drop_columns(float_columns) == expected.drop_columns(float_columns)
    for column in float_columns:
        np.testing.assert_allclose(nodes[column], expected[column], atol=1e-9)


def test_data_passes_do_not_scale_with_fold_count(spark, long_list):
    def count_spark_jobs(stages):
        trainer = Trainer(long_list, fills={}, folds=5)
        previous_job_id = max(tracker.getJobIdsForGroup())
        trainer.compare([Boosting(stages, depth=4)], refit=True)
        return max(tracker.getJobIdsForGroup()) - previous_job_id

    tracker = spark.sparkContext.statusTracker()
    # Eight extra boosting stages add 32 tree levels to each of the six fits (five folds plus the refit).
    assert count_spark_jobs(9) - count_spark_jobs(1) < 2 * 32


@pytest.mark.parametrize("label", [0, 1])
def test_large_single_class_dataset_predicts_that_class_for_all_rows(spark, label):
    df = spark.range(60_000).selectExpr(
        "id AS passenger_id", "id % 7 AS age", f"{label} AS survived"
    )
    model = Trainer(df, fills={}).fit(Boosting(stages=3))
    assert len(model.classifier.trees.nodes) == 3
    assert model.score(df).filter("predicted = survived").count() == 60_000


def test_sum_of_squares_is_computed_once_per_tree_and_yields_all_node_variances(
    long_list, monkeypatch
):
    def reduce_spy(rdd, func, original_reduce=RDD.reduce):
        histograms.append(original_reduce(rdd, func))
        return histograms[-1]

    histograms = []
    monkeypatch.setattr(RDD, "reduce", reduce_spy)
    nodes = (
        Trainer(long_list, fills={})
        .fit(Boosting(stages=1, depth=8, learning_rate=2))
        .classifier.trees.nodes
    )
    assert [histogram.shape[-1] for histogram in histograms] == [2] * 7 + [3]
    assert nodes["node_no"].to_numpy().max() >= 2**8
    # First-stage targets are -1 or 1, and at this learning rate each node's value is the mean of its targets.
    np.testing.assert_allclose(
        nodes["impurity"], 1 - nodes["node_value"].to_numpy() ** 2, atol=1e-12
    )
