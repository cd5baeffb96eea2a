"""Tests for the number of times each job scans its input."""

import pytest

from gangway.models.candidates import Boosting, Forest, Logistic
from gangway.models.training import Trainer
from gangway.operators.imputation import medians
from gangway.operators.profiling import describe
from gangway.plans import exploration
from gangway.sources.tables import read_table


@pytest.fixture
def counting(spark):
    """Provide a function that returns an instrumented DataFrame and a callable reporting its scan count."""

    def track_scans(df):
        rows_read = spark.sparkContext.accumulator(0)
        row_count = df.count()

        def count_batch_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return (
            df.mapInArrow(count_batch_rows, df.schema),
            lambda: rows_read.value / row_count,
        )

    return track_scans


@pytest.fixture
def numbers(spark):
    return spark.range(50_000).selectExpr(
        "id AS passenger_id", "sqrt(id) AS age", "-id AS fare", "id % 2 AS survived"
    )


def test_approximate_statistics_take_one_scan(counting, numbers):
    df, get_scan_count = counting(numbers)
    describe(df, ["age", "fare"], approximate=True).collect()
    assert get_scan_count() == 1
    medians(df, ["age", "fare"], approximate=True)
    assert get_scan_count() == 2


def test_trainer_computes_scaler_labels_and_row_count_in_one_scan(counting, numbers):
    df, get_scan_count = counting(numbers)
    trainer = Trainer(df, fills={})
    assert (trainer.has_both_labels, trainer.scaler.row_count, get_scan_count()) == (
        True,
        50_000,
        1,
    )


def test_tree_models_share_aggregation_scan_on_large_dataset(counting, numbers):
    df, get_scan_count = counting(numbers)
    trainer = Trainer(df, fills={})
    aggregated_count = trainer.examples(Forest()).rows.count()
    scans_before = get_scan_count()
    assert (trainer.examples(Boosting()).rows.count(), get_scan_count()) == (
        aggregated_count,
        scans_before,
    )


def test_logistic_folds_are_scored_in_one_scan_on_large_dataset(counting, numbers):
    df, get_scan_count = counting(numbers)
    trainer = Trainer(df, fills={}, folds=5)
    scans_before = get_scan_count()
    scores = trainer.compare(
        [Logistic(max_iterations=1)], refit=True
    ).fold_scores.collect()
    assert [(score.fit_rows, score.held_out_rows) for score in scores] == [
        (40_000, 10_000)
    ] * 5
    # One scan runs the single iteration for all fits, and a second scores them.
    assert get_scan_count() - scans_before == 2


def test_report_uses_fewer_scans_than_running_sections_separately(
    spark, small_dir, counting, monkeypatch
):
    df, get_scan_count = counting(read_table(spark, small_dir, "passengers_train"))
    monkeypatch.setattr(exploration, "read_table", lambda *_: df)
    exploration.exploration_report(spark, small_dir).collect()
    report_scans = get_scan_count()
    for section in exploration.REPORT_SECTIONS:
        section(spark, small_dir).collect()
    assert report_scans + 3 <= get_scan_count() - report_scans
