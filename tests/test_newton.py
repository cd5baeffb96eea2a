"""Compare logistic fits on large datasets, where all folds share scans, with reference solutions."""

import numpy as np
import pytest
from pyspark.ml import Estimator

from gangway.models.candidates import Logistic
from gangway.models.training import Trainer
from tests.support import fit_reference_logistic


def test_large_dataset_folds_are_fitted_jointly_and_match_reference(spark, monkeypatch):
    features = (
        "pmod(hash(id), 70) AS age",
        "pmod(hash(id, 1), 5) AS sibsp",
        "sibsp + 1 AS family_size",
    )
    survived = "int(pmod(hash(id, 2), 120) < age + 9 * sibsp) AS survived"
    trainer = Trainer(
        spark.range(60_000).selectExpr("id AS passenger_id", *features, survived),
        fills={},
        folds=5,
    )
    monkeypatch.setattr(
        Estimator, "fit", lambda *_: pytest.fail("a fold was fitted on its own")
    )
    comparison = trainer.compare([Logistic()], refit=True)

    examples = trainer.examples(Logistic()).rows.toPandas()
    inputs = examples[list(trainer.scaler.features)].to_numpy()
    labels = examples["label"].to_numpy()
    classifier = comparison.best_model.classifier
    np.testing.assert_allclose(
        [classifier.intercept, *classifier.coefficients],
        fit_reference_logistic(inputs, labels),
        atol=1e-8,
    )
    for score in comparison.fold_scores.collect():
        is_holdout = examples[f"weight_{score.fold}"].to_numpy() == 1
        coefficients = fit_reference_logistic(inputs[~is_holdout], labels[~is_holdout])
        assert (
            score.accuracy
            == (
                (coefficients[0] + inputs[is_holdout] @ coefficients[1:] > 0)
                == labels[is_holdout]
            ).mean()
        )


@pytest.mark.parametrize("survived", ["0", "1", "int(id % 7 > 2)"])
def test_fits_large_single_class_or_separable_dataset(spark, survived):
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id AS passenger_id", "id % 7 AS age", f"{survived} AS survived"
    )
    scores_df = Trainer(df, fills={}, folds=2).compare([Logistic()]).fold_scores
    assert [score.accuracy for score in scores_df.collect()] == [1, 1]
