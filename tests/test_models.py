"""Tests for classifiers: reference solutions, holdout accuracy and save/load round trips."""

from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gangway.models.candidates import CANDIDATES, Boosting, Forest, Logistic
from gangway.models.examples import bin_thresholds, row_examples
from gangway.models.importance import model_importances, top_features
from gangway.models.model import FOREST, Model
from gangway.models.store import has_model, load_model, read_model, save_model
from gangway.models.training import Trainer
from gangway.models.trees import Trees
from gangway.operators.features import derive_features, encode_categories
from gangway.passengers import FEATURES
from gangway.plans import fitting, preparation_sql, scoring_sql
from gangway.plans.preparation import labelled_features
from gangway.runtime import create_small_dataframe
from gangway.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    fit_reference_logistic,
    predict_reference_probabilities,
    pairwise_auc,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)

SMALL_CANDIDATES = [Forest(trees=5), Boosting(stages=3), Logistic()]
parametrize_candidates = pytest.mark.parametrize(
    "candidate", SMALL_CANDIDATES, ids=lambda candidate: candidate.name
)


def query_to_pandas(data_dir, sql, sort_key="passenger_id"):
    return run_sql(data_dir, sql).to_pandas().sort_values(sort_key, ignore_index=True)


def test_logistic_coefficients_match_reference_solution(spark, small_dir):
    train = query_to_pandas(
        small_dir, f"FROM ({preparation_sql.SCALED_FEATURES}) WHERE side = 'train'"
    )
    terms = (
        fitting.train_logistic_regression(spark, small_dir).orderBy("term_no").collect()
    )
    assert [(row.term_no, row.term) for row in terms] == list(
        enumerate(["intercept", *FEATURES])
    )
    expected = fit_reference_logistic(train[list(FEATURES)], train["survived"])
    np.testing.assert_allclose([row.coefficient for row in terms], expected, atol=1e-6)


def test_logistic_coefficients_are_empty_without_both_classes(
    spark, small_dir, empty_dir, tmp_path
):
    survivors_df = read_table(spark, small_dir, "passengers_train").where(
        "survived = 1"
    )
    survivors_df.write.parquet(str(tmp_path / "passengers_train.parquet"))
    assert fitting.train_logistic_regression(spark, str(tmp_path)).isEmpty()
    assert fitting.train_logistic_regression(spark, empty_dir).isEmpty()


def test_logistic_cross_validation_matches_reference_fits(spark, small_dir):
    train = query_to_pandas(
        small_dir, f"FROM ({preparation_sql.SCALED_FEATURES}) WHERE side = 'train'"
    )
    inputs = train[list(FEATURES)].to_numpy()
    labels = train["survived"].to_numpy()
    is_first_class = labels == labels[0]
    round_robin = np.arange(len(labels)) % 5
    folds = np.empty(len(labels))
    folds[is_first_class], folds[~is_first_class] = np.sort(
        round_robin[: is_first_class.sum()]
    ), np.sort(round_robin[is_first_class.sum() :])

    expected = []
    for fold in range(5):
        is_holdout = folds == fold
        coefficients = fit_reference_logistic(inputs[~is_holdout], labels[~is_holdout])
        accuracy = (
            (coefficients[0] + inputs[is_holdout] @ coefficients[1:] > 0)
            == labels[is_holdout]
        ).mean()
        expected.append(
            (
                fold,
                (~is_holdout).sum(),
                is_holdout.sum(),
                labels[is_holdout].sum(),
                accuracy,
            )
        )
    assert (
        collect_sorted_tuples(fitting.cross_validate_logistic(spark, small_dir))
        == expected
    )


def test_reloaded_logistic_model_matches_reference_probabilities(spark, small_dir):
    train = query_to_pandas(small_dir, preparation_sql.TRAIN_FEATURES)
    unlabeled = query_to_pandas(small_dir, preparation_sql.UNLABELED_FEATURES)
    predictions = (
        fitting.save_reload_and_predict(spark, small_dir)
        .orderBy("passenger_id")
        .toPandas()
    )
    assert not unlabeled["scorable"].all()
    assert predictions["predicted"].notna().tolist() == unlabeled["scorable"].tolist()
    np.testing.assert_allclose(
        predictions["probability"],
        predict_reference_probabilities(train, unlabeled, FEATURES),
        atol=1e-6,
    )


def test_model_without_title_selects_request_features_by_name(
    spark, small_dir, tmp_path
):
    no_name_df = read_table(spark, small_dir, "passengers_train").drop("full_name")
    predictions = fitting.fit_save_and_score_requests(
        no_name_df, read_table(spark, small_dir, "score_requests"), str(tmp_path)
    )
    predictions = predictions.orderBy("request_id").toPandas()
    valid_requests = query_to_pandas(
        small_dir,
        f"FROM ({scoring_sql.REQUEST_FEATURES}) WHERE error_field IS NULL",
        "request_id",
    )
    feature_subset = [feature for feature in FEATURES if feature != "title"]
    expected = predict_reference_probabilities(
        query_to_pandas(small_dir, preparation_sql.TRAIN_FEATURES),
        valid_requests,
        feature_subset,
    )
    assert set(predictions["feature_count"]) == {10}
    np.testing.assert_allclose(predictions["probability"], expected, atol=1e-6)


@pytest.mark.parametrize(
    "job", [fitting.train_random_forest, fitting.train_gradient_boosting]
)
def test_tree_models_outperform_sex_and_class_baseline(spark, medium_dir, job):
    train = query_to_pandas(medium_dir, preparation_sql.TRAIN_FEATURES)
    test = query_to_pandas(medium_dir, preparation_sql.TEST_FEATURES)
    rates = train.groupby(["sex", "pclass"])["survived"].mean().rename("rate")
    baseline = test.join(rates, on=["sex", "pclass"])["rate"].fillna(
        train["survived"].mean()
    )
    scored = job(spark, medium_dir).orderBy("passenger_id").toPandas()
    assert scored["passenger_id"].tolist() == test["passenger_id"].tolist()
    assert scored["probability"].between(0, 1).all()
    assert (scored["predicted"] == (scored["probability"] > 0.5)).all()
    assert (
        pairwise_auc(test["survived"], scored["probability"])
        >= pairwise_auc(test["survived"], baseline) + 0.02
    )


def test_forest_importances_rank_predictive_features_higher(spark, small_dir):
    ranking = fitting.forest_importances(spark, small_dir).orderBy("place").collect()
    importances = {row.feature: row.importance for row in ranking}
    assert {(row.feature_no, row.feature) for row in ranking} == set(
        enumerate(FEATURES, start=1)
    )
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["sex"] + importances["title"] >= 0.3
    assert importances["embarked"] < min(
        importances["pclass"], importances["age"], importances["fare"]
    )


def test_boosting_importances_rank_predictive_features_higher(spark, small_dir):
    ranking = fitting.boosting_importances(spark, small_dir).orderBy("place").collect()
    importances = {row.feature: row.importance for row in ranking}
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert (len(importances), sum(importances.values())) == (
        len(FEATURES),
        pytest.approx(1),
    )
    assert min(importances["age"], importances["fare"]) > max(
        importances["sibsp"], importances["parch"], importances["embarked"]
    )
    assert (
        importances["is_alone"] < 0.02
        and importances["sex"] + importances["title"] >= 0.08
    )


def test_default_ensembles_use_expected_hyperparameters(spark, small_dir, monkeypatch):
    monkeypatch.setattr(Estimator, "fit", lambda estimator, _: estimator)
    trainer = Trainer(
        labelled_features(read_table(spark, small_dir, "passengers_train")), fills={}
    )
    forest, boosting = (
        candidate.fit(trainer.examples(Logistic())) for candidate in CANDIDATES[:2]
    )
    assert (
        forest.getNumTrees(),
        forest.getMaxDepth(),
        forest.getFeatureSubsetStrategy(),
    ) == (200, 6, "3")
    assert (forest.getBootstrap(), forest.getImpurity(), forest.getSeed()) == (
        True,
        "gini",
        42,
    )
    assert (boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getStepSize()) == (
        200,
        4,
        0.1,
    )


def test_forest_bootstrap_samples_duplicate_rows_independently(spark):
    row_count = 200_000
    df = spark.range(row_count).selectExpr(
        "id AS passenger_id", "id % 3 AS pclass", "int(id % 2) AS survived"
    )
    nodes = Trainer(df, fills={}).fit(Forest(trees=100, depth=1)).classifier.trees.nodes
    root_values = nodes.filter(pc.field("node_no") == 1)["node_value"].to_numpy()
    # Sampling blocks of b duplicate rows would inflate this standard deviation by a factor of sqrt(b).
    assert (len(root_values), root_values.std()) == (
        100,
        pytest.approx(0.5 / row_count**0.5, rel=0.25),
    )


def test_default_bins_find_threshold_missed_by_coarser_bins(spark):
    df = spark.range(6400).selectExpr(
        "id AS passenger_id", "id % 64 AS age", "int(age > 20) AS survived"
    )
    trainer = Trainer(df, fills={})
    models = map(
        trainer.fit, [Forest(3, bins=32), Forest(3), Boosting(2, bins=32), Boosting(2)]
    )
    assert [
        model.score(df).where("predicted <> survived").count() for model in models
    ] == [100, 0, 100, 0]


def test_aggregated_fold_weights_match_row_counts(spark):
    df = spark.range(1003).selectExpr(
        "id AS passenger_id", "id % 7 AS age", "int(id % 3 = 0) AS survived"
    )
    trainer = Trainer(df, fills={}, folds=5)
    for aggregated, row_level in zip(
        trainer.examples(Boosting()).split(2), trainer.examples(Forest()).split(2)
    ):
        assert_same_rows(
            aggregated.rows.drop("key"), row_level.merged().rows.drop("key")
        )
        assert aggregated.passengers == row_level.passengers == row_level.rows.count()


def test_top_features_breaks_ties_by_feature_order(spark):
    rows = [("m", "c", 3, 0.25), ("m", "b", 2, 0.25), ("m", "d", 4, 0.5)]
    importances_df = create_small_dataframe(
        spark,
        rows,
        "model_name string, feature string, feature_no int, importance double",
    )
    assert collect_sorted_tuples(
        top_features(importances_df, 2).select("place", "feature")
    ) == [(1, "d"), (2, "b")]


@parametrize_candidates
def test_model_is_reproducible_and_round_trips_through_storage(
    spark, awkward_dir, tmp_path, candidate
):
    train_df, unlabeled_df = (
        read_table(spark, awkward_dir, f"passengers_{split}")
        for split in ("train", "unlabeled")
    )
    model = fitting.fit_model(train_df, candidate)
    scored_df = model.score_passengers(unlabeled_df)
    assert "Exchange" not in physical_plan(scored_df)
    assert_same_rows(
        fitting.fit_model(train_df.repartition(5), candidate).score_passengers(
            unlabeled_df
        ),
        scored_df,
        tolerance=1e-5,
    )

    save_model(spark, replace(model, fills={"age": -1.0}), str(tmp_path))
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.name, loaded.scaler, loaded.fills) == (
        model.name,
        model.scaler,
        model.fills,
    )
    assert_same_rows(loaded.score_passengers(unlabeled_df), scored_df, tolerance=0)
    assert model_importances(spark, loaded).count() == (
        len(FEATURES) if candidate.bins else 0
    )


@parametrize_candidates
@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(
    spark, usable_passengers, candidate, label
):
    passengers_df = usable_passengers(30).withColumn("survived", lit(label))
    scored_df = fitting.fit_model(passengers_df, candidate).score_passengers(
        passengers_df
    )
    assert collect_sorted_tuples(scored_df.select("predicted").distinct()) == [(label,)]


def test_cross_validation_includes_rows_with_null_keys(spark, usable_passengers):
    passengers_df = usable_passengers(100).withColumn(
        "passenger_id", when(col("age") > 30, F.hash("age"))
    )
    scores_df = fitting.cross_validate(
        passengers_df, [Logistic(max_iterations=2)], folds=2
    ).fold_scores
    assert collect_sorted_tuples(
        scores_df.select("fold", "fit_rows", "held_out_rows")
    ) == [(0, 50, 50), (1, 50, 50)]


def test_training_without_usable_rows_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="usable rows"):
        fitting.fit_model(read_table(spark, empty_dir, "passengers_train"), Forest())


def test_bin_thresholds_isolate_rare_categories_and_use_numeric_quantiles(
    spark, many_slices
):
    df = spark.range(1000).select(
        (col("id") == 0).cast("double").alias("rare"), col("id").cast("double")
    )
    expected = {"rare": [0.500001], "id": [249.500001, 499.500001, 749.500001]}
    assert bin_thresholds(df, ["rare", "id"], bins=4) == expected


def test_duplicate_rows_increase_weights_but_not_aggregated_row_count(spark):
    def build_aggregated_examples(copies):
        df = spark.range(1000 * copies).selectExpr(
            "id AS passenger_id", "id % 1000 AS age"
        )
        return Trainer(
            df.selectExpr("*", "int(age > 400) AS survived"), fills={}
        ).examples(Boosting(bins=32))

    baseline = build_aggregated_examples(1)
    duplicated = build_aggregated_examples(50)
    assert baseline.rows.count() == duplicated.rows.count() == 33
    assert (baseline.passengers, duplicated.passengers) == (1000, 50_000)


def test_loading_missing_model_raises(spark, tmp_path):
    assert not has_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


@parametrize_candidates
def test_exported_model_matches_mllib_predictions(spark, small_dir, candidate):
    df = labelled_features(read_table(spark, small_dir, "passengers_train"))
    trainer = Trainer(df, fills={})
    examples = trainer.examples(candidate)
    mllib_model = candidate.fit(examples)
    model = Model(candidate.export(mllib_model, examples), trainer.scaler)

    mllib_predictions = mllib_model.transform(examples.vectors()).collect()
    expected = sorted(
        row.probability[1] for row in mllib_predictions for _ in range(row.weight)
    )
    np.testing.assert_allclose(
        sorted(row.probability for row in model.score(df).collect()),
        expected,
        rtol=1e-10,
    )
    if candidate.bins:
        importances = [
            row.importance
            for row in model_importances(spark, model).orderBy("feature_no").collect()
        ]
        np.testing.assert_allclose(
            importances, mllib_model.featureImportances.toArray(), atol=1e-10
        )


def test_boosting_on_aggregated_examples_matches_row_level_fit(spark, small_dir):
    df = labelled_features(read_table(spark, small_dir, "passengers_train"))
    trainer = Trainer(
        df.select("passenger_id", "survived", "pclass", "sex", "sibsp", "embarked"),
        fills={},
    )
    scaler = trainer.scaler
    boosting = Boosting(stages=4, depth=2)
    row_level = row_examples(df, scaler)
    aggregated = trainer.examples(boosting)
    assert aggregated.rows.count() < 300

    reference_df = (
        GBTClassifier(maxIter=4, maxDepth=2)
        .fit(row_level.vectors())
        .transform(row_level.vectors())
    )
    scored_df = Model(
        boosting.export(boosting.fit(aggregated), aggregated), scaler
    ).score(df)
    expected = sorted(row.probability[1] for row in reference_df.collect())
    np.testing.assert_allclose(
        sorted(row.probability for row in scored_df.collect()), expected, rtol=1e-10
    )


def test_corrupt_or_missing_saved_model_raises(spark, small_dir):
    with pytest.raises(LookupError, match="NeuralNet"):
        read_model(spark, small_dir, "NeuralNet")
    forest = read_model(spark, small_dir, FOREST)
    truncated_classifier = replace(
        forest.classifier, trees=Trees(forest.classifier.trees.nodes.slice(0, 2))
    )
    with pytest.raises(ValueError, match="lacks a child"):
        Model(truncated_classifier, forest.scaler).probability()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_bitmask_scoring_matches_tree_traversal(spark, request, monkeypatch, folder):
    data_dir = request.getfixturevalue(folder)
    forest = read_model(spark, data_dir, FOREST)
    shallow_trees = Trees(
        forest.classifier.trees.nodes.filter(pc.field("tree_no") != 5)
    )
    assert max(shallow_trees.nodes["node_no"].to_pylist()) < 128
    model = Model(replace(forest.classifier, trees=shallow_trees), forest.scaler)
    df = encode_categories(
        derive_features(read_table(spark, data_dir, "passengers_train"))
    )
    bitmask_scores_df = model.score(df)
    monkeypatch.setattr("gangway.models.trees.MAX_MASK_BYTES", 0)
    assert_same_rows(model.score(df), bitmask_scores_df, tolerance=0)


def test_saved_tree_scores_are_independent_of_batch_size(
    spark, small_dir, usable_passengers, set_conf
):
    forest = read_model(spark, small_dir, FOREST)
    passengers_df = usable_passengers(200)
    expected = collect_sorted_tuples(forest.score_passengers(passengers_df))
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert collect_sorted_tuples(forest.score_passengers(passengers_df)) == expected
    with pytest.raises(ValueError, match="title"):
        forest.score_passengers(passengers_df.drop("full_name"))
