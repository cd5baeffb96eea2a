"""End-to-end training pipeline, from raw passenger data to the saved best model and its reports.

A run writes these directories:

``quarantine/train``, ``quarantine/test``
    Invalid rows with their rejection reasons (Parquet).
``processed``
    The processed, unscaled training table (CSV).
``model``
    The best model with its scaler, feature names and fill values.
``reports/metrics``, ``reports/importances``, ``reports/leaderboard``
    The best model's holdout metrics, its most important features, and every candidate's fold accuracies (JSON).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gangway.models.candidates import CANDIDATES, Candidate
from gangway.models.importance import model_importances
from gangway.models.model import Model
from gangway.models.store import has_model, load_model, save_model
from gangway.models.training import Trainer, training_rows
from gangway.operators import features, metrics
from gangway.operators.layout import union_tables
from gangway.operators.requests import (
    Form,
    validate_form,
    encode_requests,
    verdict,
    format_responses,
)
from gangway.operators.splitting import NUM_FOLDS, stratified_split
from gangway.passengers import KEY, LABEL
from gangway.plans.ingestion import get_passenger_sources
from gangway.plans.preparation import labelled_features
from gangway.plans.scoring import score_valid_requests
from gangway.runtime import run_concurrently, create_small_dataframe
from gangway.sources.csv_files import write_csv
from gangway.sources.reports import store_reports
from gangway.sources.splits import SPLIT_NAMES, PassengerSource, load_splits
from gangway.sources.tables import FORM_SCHEMA, read_table, store_table
from gangway.storage import checkpointed, new_scratch_path, scratch_table

logger = logging.getLogger(__name__)


def choose_holdout(
    rows: DataFrame, test: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout feature DataFrames.

    The raw ``test`` set is used as the holdout if it has labels. Otherwise a stratified 20% of ``rows`` is held out.
    """
    if _has_labels(test):
        holdout_df = labelled_features(test)
        if missing_features := sorted(
            set(features.feature_names(rows)) - set(holdout_df.columns)
        ):
            raise ValueError(
                f"the test list does not yield the features {missing_features}"
            )
        return rows, holdout_df
    split_df = stratified_split(rows)
    return split_df.filter(col("side") == "train"), split_df.filter(
        col("side") == "test"
    )


def run_training(
    train: DataFrame,
    test: DataFrame | None,
    out_dir: str,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate the candidates on a raw training set, then evaluate and save the best model.

    Returns one row per candidate with its cross-validated accuracy. The best model's row also has its holdout metrics.
    """
    spark = train.sparkSession
    fill_values = features.fit_fills(train)
    inputs = {"train": train, "test": test} if _has_labels(test) else {"train": train}
    write_tasks = [
        partial(
            write_csv,
            features.build_processed_table(train, fill_values),
            f"{out_dir}/processed",
        )
    ]
    for split, raw_df in inputs.items():
        write_tasks.append(
            partial(
                store_table,
                features.find_invalid_rows(raw_df),
                f"{out_dir}/quarantine/{split}",
            )
        )

    with training_rows(train, fill_values) as features_df:
        (features_df, holdout_df), *_ = run_concurrently(
            spark, [partial(choose_holdout, features_df, test), *write_tasks]
        )
        if holdout_df.isEmpty():
            raise ValueError("there are no usable rows to evaluate on")
        comparison = Trainer(features_df, fill_values, folds).compare(
            candidates, refit=True
        )
        best_model = comparison.best_model
        scored_df = best_model.score(holdout_df).withColumn(
            "model_name", lit(best_model.name)
        )
        evaluation_df = checkpointed(metrics.evaluate(scored_df, ["model_name"]))

    importances_df = model_importances(spark, best_model)
    run_concurrently(
        spark,
        [
            partial(store_reports, evaluation_df, f"{out_dir}/reports/metrics"),
            partial(
                importances_df.write.mode("overwrite").json,
                f"{out_dir}/reports/importances",
            ),
            partial(
                comparison.leaderboard.write.mode("overwrite").json,
                f"{out_dir}/reports/leaderboard",
            ),
        ],
    )
    # Save the model last, because later runs treat its presence as a completion marker.
    save_model(spark, best_model, f"{out_dir}/model")
    return _build_training_summary(comparison.leaderboard, evaluation_df)


def train_on_splits(
    spark: SparkSession,
    sources: Sequence[PassengerSource],
    out_dir: str,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Run the training job on the stored ``splits``, building them from the sources if they do not exist."""
    splits = load_splits(spark, f"{out_dir}/splits", sources)
    # Training scans its input several times, so materialize it to avoid reparsing the CSV.
    with scratch_table(splits.train) as train, scratch_table(splits.test) as test:
        return run_training(train, test, out_dir, candidates)


def load_or_train(
    spark: SparkSession, out_dir: str, train: Callable[[str], object]
) -> tuple[Model, bool]:
    """Return the model under ``out_dir`` and whether ``train(out_dir)`` had to be called to create it."""
    needs_training = not has_model(spark, f"{out_dir}/model")
    if needs_training:
        train(out_dir)
    return load_model(spark, f"{out_dir}/model"), needs_training


def score_form(
    spark: SparkSession, form: Form, out_dir: str, train: Callable[[str], object]
) -> DataFrame:
    """Score one form with the model that :func:`load_or_train` returns for ``out_dir``.

    Returns one row, with ``trained`` set if this call trained the model. Invalid input raises before any training.
    """
    validate_form(form)
    model, trained = load_or_train(spark, out_dir, train)
    scored_df = model.score(
        encode_requests(
            create_small_dataframe(spark, [form], FORM_SCHEMA), keep_redeliveries=True
        )
    )
    extra_columns = (
        lit(trained).alias("trained"),
        lit(model.name).alias("model_name"),
        "family_size",
        "fare_per_person",
    )
    return format_responses(scored_df, extra_columns)


def train_select_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the training job on the training set, with the test set as the holdout."""
    train, test = (
        read_table(spark, data_dir, name)
        for name in ("passengers_train", "passengers_test")
    )
    return run_training(train, test, out_dir or new_scratch_path(spark, "training"))


def train_without_test_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the training job with an unlabeled test set, so the holdout is taken from the training set."""
    train, test = (
        read_table(spark, data_dir, name)
        for name in ("passengers_train", "passengers_unlabeled")
    )
    return run_training(train, test, out_dir or new_scratch_path(spark, "training"))


def holdout_without_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid training row's split (``side``) in :func:`train_without_test_labels`, without training."""
    train, test = (
        read_table(spark, data_dir, name)
        for name in ("passengers_train", "passengers_unlabeled")
    )
    splits = choose_holdout(labelled_features(train), test)
    return union_tables(
        {split: df.select(KEY, LABEL) for split, df in zip(SPLIT_NAMES, splits)}, "side"
    )


def launch_scoring(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score the valid requests with the model under ``out_dir``, training it first if it does not exist."""
    model, trained = load_or_train(
        spark, out_dir, partial(train_on_splits, spark, get_passenger_sources(data_dir))
    )
    return score_valid_requests(
        model, read_table(spark, data_dir, "score_requests")
    ).select(
        "request_id",
        lit(trained).alias("trained"),
        lit(model.name).alias("model_name"),
        "probability",
        verdict(),
    )


def load_or_train_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run scoring twice on the same directory, a cold start then a warm start, numbering the runs in ``attempt``."""
    out_dir = out_dir or new_scratch_path(spark, "service")
    cold_start_df, warm_start_df = (
        launch_scoring(spark, data_dir, out_dir).select(
            lit(attempt).alias("attempt"), "*"
        )
        for attempt in (1, 2)
    )
    return cold_start_df.unionByName(warm_start_df)


def _has_labels(test: DataFrame | None) -> bool:
    return test is not None and LABEL in test.columns


def _build_training_summary(
    leaderboard_df: DataFrame, evaluation_df: DataFrame
) -> DataFrame:
    result = evaluation_df.first()
    logger.info("best model: %s", result.asDict())
    counts = {
        "test_rows": result.tp + result.fp + result.fn + result.tn,
        "test_survivors": result.tp + result.fn,
    }
    return leaderboard_df.select(
        "model_name",
        "mean_cv",
        "std_cv",
        "is_best",
        "train_rows",
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        *(
            when(col("is_best"), lit(result[name]).cast(data_type)).alias(name)
            for name, data_type in evaluation_df.drop("model_name").dtypes
        ),
    )
