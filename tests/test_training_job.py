"""End-to-end tests for the training job. Ensembles are kept small because the focus is the steps around model fitting."""

import json
import math
from functools import partial

import pytest

from gangway.models.candidates import Boosting, Forest, Logistic
from gangway.models.store import load_model
from gangway.operators.requests import Form
from gangway.operators.scaling import Scaler
from gangway.plans import preparation_sql
from gangway.plans.preparation import labelled_features
from gangway.plans.training import (
    score_form,
    holdout_without_test_labels,
    load_or_train,
    run_training,
    train_on_splits,
)
from gangway.sources.tables import read_table
from tests.support import (
    snapshot_file_metadata,
    pairwise_auc,
    run_sql,
    collect_sorted_tuples,
)


def read_json_records(directory):
    return [
        json.loads(line)
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_best_candidate_is_saved_evaluated_and_reported(spark, small_dir, tmp_path):
    train_df, test_df = (
        read_table(spark, small_dir, f"passengers_{split}")
        for split in ("train", "test")
    )
    candidates = [Boosting(stages=1, depth=1), Forest(trees=20), Logistic(penalty=1e6)]
    summary = run_training(train_df, test_df, str(tmp_path), candidates).collect()
    (best,) = (row for row in summary if row.is_best)
    assert (best.model_name, best.mean_cv) == (
        "RandomForest",
        max(row.mean_cv for row in summary),
    )
    assert [row.accuracy for row in summary if not row.is_best] == [None, None]

    feature_queries = {
        "train": preparation_sql.TRAIN_FEATURES,
        "test": preparation_sql.TEST_FEATURES,
    }
    for split, passengers_df in (("train", train_df), ("test", test_df)):
        quarantined_count = spark.read.parquet(
            str(tmp_path / "quarantine" / split)
        ).count()
        assert (
            best[f"{split}_rows"]
            == len(run_sql(small_dir, feature_queries[split]))
            == passengers_df.count() - quarantined_count
        )
    processed_df = spark.read.csv(str(tmp_path / "processed"), header=True)
    assert processed_df.count() == len(
        run_sql(small_dir, preparation_sql.PROCESSED_TABLE)
    )

    scored_pdf = (
        load_model(spark, str(tmp_path / "model"))
        .score(labelled_features(test_df))
        .toPandas()
    )
    assert (best.test_survivors, best.tp + best.fp) == (
        scored_pdf["survived"].sum(),
        scored_pdf["predicted"].sum(),
    )
    assert best.accuracy == pytest.approx(
        (scored_pdf["survived"] == scored_pdf["predicted"]).mean(), abs=5e-5
    )
    assert best.roc_auc == pytest.approx(
        pairwise_auc(scored_pdf["survived"], scored_pdf["probability"]), abs=5e-5
    )

    (report,) = read_json_records(tmp_path / "reports" / "metrics")
    assert (report["model"], report["roc_auc"]) == (best.model_name, best.roc_auc)
    assert report["classification_report"]["1"]["support"] == best.test_survivors
    importances = read_json_records(tmp_path / "reports" / "importances")
    assert sum(record["importance"] for record in importances) == pytest.approx(1)
    assert [
        len(record["cv_scores"])
        for record in read_json_records(tmp_path / "reports" / "leaderboard")
    ] == [5, 5, 5]


def test_missing_test_labels_trigger_20_percent_holdout_excluded_from_scaler_fit(
    spark, small_dir, tmp_path
):
    train_df, test_df = (
        read_table(spark, small_dir, f"passengers_{split}")
        for split in ("train", "unlabeled")
    )
    (best,) = run_training(
        train_df, test_df, str(tmp_path), [Logistic()], folds=2
    ).collect()
    labels = run_sql(small_dir, preparation_sql.TRAIN_FEATURES)["survived"].to_pylist()
    assert (best.test_rows, best.train_rows + best.test_rows) == (
        math.ceil(len(labels) / 5),
        len(labels),
    )
    assert abs(best.test_survivors - best.test_rows * sum(labels) / len(labels)) <= 0.5
    scaler = load_model(spark, str(tmp_path / "model")).scaler
    assert scaler.row_count == best.train_rows
    assert read_json_records(tmp_path / "reports" / "importances") == []

    splits_df = holdout_without_test_labels(spark, small_dir)
    assert dict(collect_sorted_tuples(splits_df.groupBy("side").count())) == {
        "train": best.train_rows,
        "test": best.test_rows,
    }
    train_features_df = labelled_features(train_df).join(
        splits_df.where("side = 'train'"), "passenger_id", "semi"
    )
    assert scaler.centers == pytest.approx(
        Scaler.fit(train_features_df, scaler.features).centers, rel=1e-12
    )


def test_invalid_holdout_is_rejected_before_training(spark, small_dir, tmp_path):
    train_df = read_table(spark, small_dir, "passengers_train")
    with pytest.raises(ValueError, match="title"):
        run_training(train_df, train_df.drop("full_name"), str(tmp_path), candidates=[])
    with pytest.raises(ValueError, match="evaluate"):
        run_training(
            train_df, train_df.where("survived = 9"), str(tmp_path), candidates=[]
        )


def test_trains_only_when_saved_model_is_missing_or_incomplete(
    spark, tmp_path, sample_source
):
    def run_load_or_train():
        train_fn = partial(
            train_on_splits,
            spark,
            [sample_source(200)],
            candidates=[Forest(trees=2, depth=2)],
        )
        return load_or_train(spark, str(tmp_path), train_fn)

    first_model, was_trained = run_load_or_train()
    assert was_trained
    metadata_before = snapshot_file_metadata(tmp_path)
    split_metadata_before = snapshot_file_metadata(tmp_path / "splits")
    second_model, was_trained = run_load_or_train()
    assert not was_trained
    assert second_model.scaler == first_model.scaler
    assert snapshot_file_metadata(tmp_path) == metadata_before

    for part_file in (tmp_path / "model" / "saved_scaler.parquet").glob("*.parquet"):
        part_file.unlink()
    _, was_trained = run_load_or_train()
    assert was_trained
    assert snapshot_file_metadata(tmp_path / "splits") == split_metadata_before


def test_score_form_trains_on_first_call_then_reuses_saved_model(
    spark, tmp_path, usable_passengers
):
    train_fn = partial(
        run_training, usable_passengers(800), None, candidates=[Logistic()], folds=2
    )
    first = score_form(spark, Form(), str(tmp_path), train_fn).first()
    metadata_before = snapshot_file_metadata(tmp_path)
    other_form = Form(1, "Female", 35, 1, 1, 100, "Cherbourg (C)", "Mrs")
    second, third = (
        score_form(spark, form, str(tmp_path), train_fn).first()
        for form in (other_form, Form())
    )
    assert (first.trained, second.trained, third.trained) == (True, False, False)
    assert (first.verdict, second.verdict, third.probability) == (
        "DID NOT SURVIVE",
        "SURVIVED",
        first.probability,
    )
    assert (second.family_size, second.fare_per_person) == (3, 100 / 3)
    assert snapshot_file_metadata(tmp_path) == metadata_before


@pytest.mark.parametrize(
    "change",
    [{"age": 81}, {"age": 1.5}, {"sex": "male"}, {"fare": math.nan}, {"parch": None}],
)
def test_invalid_form_is_rejected_before_training(spark, tmp_path, change):
    with pytest.raises(ValueError, match=f"^{next(iter(change))} must be"):
        score_form(
            spark,
            Form(**change),
            str(tmp_path),
            lambda _: pytest.fail("training was started"),
        )
