"""Tests for the training entry points on the large-dataset code path, using small ensembles."""

from functools import partial

import pytest
from pyspark.ml import Estimator

from gangway.models import candidates
from gangway.models.candidates import Boosting, Forest, Logistic
from gangway.passengers import FEATURES
from gangway.plans import fitting, training
from gangway.sources.splits import PassengerReadResult, PassengerSource

NUM_ROWS = 3_000
SMALL_CANDIDATES = [Forest(trees=20, depth=2), Boosting(stages=2, depth=2), Logistic()]


@pytest.fixture
def passengers(spark, monkeypatch):
    """Return synthetic passengers, force the large-dataset code path and fail the test on any MLlib fit."""
    monkeypatch.setattr(candidates, "MAX_SHORT_LIST", 100)
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda *_: pytest.fail("a long list was fitted like a short one"),
    )
    return spark.range(0, NUM_ROWS, 1, 2).selectExpr(
        "id AS passenger_id",
        "pmod(hash(id), 3) + 1 AS pclass",
        "if(pmod(hash(id, 1), 2) = 0, 'male', 'female') AS sex",
        "if(sex = 'male', 'Doe, Mr. A', 'Doe, Mrs. B') AS full_name",
        "double(pmod(hash(id, 2), 60) + 18) AS age",
        "pmod(hash(id, 3), 3) AS sibsp",
        "pmod(hash(id, 4), 2) AS parch",
        "double(pmod(hash(id, 5), 90)) AS fare",
        "'S' AS embarked",
        "int(pmod(hash(id, 6), 10) < if(sex = 'male', 1, 9)) AS survived",
    )


def test_forest_ranks_feature_importances_on_large_dataset(spark, passengers, tmp_path):
    passengers.write.parquet(str(tmp_path / "passengers_train.parquet"))
    ranking = (
        fitting.forest_importances(spark, str(tmp_path)).orderBy("place").collect()
    )
    importances = {row.feature: row.importance for row in ranking}
    assert (set(importances), sum(importances.values())) == (
        set(FEATURES),
        pytest.approx(1),
    )
    assert importances["sex"] + importances["title"] > 0.8
    assert min(importances.values()) == importances["embarked"] == 0


def test_all_candidates_use_same_folds_on_large_dataset(passengers):
    scores = fitting.cross_validate(
        passengers, SMALL_CANDIDATES, folds=2
    ).fold_scores.collect()
    assert [(score.fit_rows, score.held_out_rows) for score in scores] == [
        (NUM_ROWS // 2, NUM_ROWS // 2)
    ] * 6
    assert len({(score.fold, score.held_out_survivors) for score in scores}) == 2
    assert [score.accuracy for score in scores] == pytest.approx([0.9] * 6, abs=0.03)


def test_training_without_test_labels_excludes_holdout_on_large_dataset(
    spark, passengers, tmp_path
):
    (best,) = training.run_training(
        passengers, None, str(tmp_path), SMALL_CANDIDATES[1:2], folds=2
    ).collect()
    assert (best.train_rows, best.test_rows, best.accuracy) == (
        2_400,
        600,
        pytest.approx(0.9, abs=0.04),
    )
    nodes_df = spark.read.parquet(str(tmp_path / "model" / "saved_tree_nodes.parquet"))
    assert [root.sample_count for root in nodes_df.filter("node_no = 1").collect()] == [
        2_400,
        2_400,
    ]


def test_load_or_train_saves_and_reuses_model_on_large_dataset(
    spark, passengers, tmp_path
):
    source = PassengerSource(
        "sample", lambda _: PassengerReadResult(passengers.drop("passenger_id"))
    )
    train_fn = partial(
        training.train_on_splits, spark, [source], candidates=SMALL_CANDIDATES[2:]
    )
    (first_model, trained), (second_model, retrained) = (
        training.load_or_train(spark, str(tmp_path), train_fn) for _ in range(2)
    )
    assert (trained, retrained, second_model.classifier) == (
        True,
        False,
        first_model.classifier,
    )
    assert (
        second_model.score_passengers(passengers).filter("predicted = survived").count()
        > 0.87 * NUM_ROWS
    )
