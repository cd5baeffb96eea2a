"""Tests for holdout splits, cross-validation folds and surrogate keys."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullifzero, spark_partition_id

from gangway.operators.keys import keyed_table
from gangway.operators.splitting import (
    allocate_holdout_counts,
    assign_stratified_folds,
    stratified_split,
)
from gangway.plans import preparation
from gangway.plans.ingestion_sql import SPLIT_SIZES
from gangway.runtime import create_small_dataframe
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)


def create_labelled_df(spark, labels):
    return create_small_dataframe(
        spark, enumerate(labels), "passenger_id bigint, survived int"
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ((549, 342), (110, 69)),
        ((1, 1), (1, 0)),
        ((1, 2), (0, 1)),
        ((0, 6), (0, 2)),
        ((0, 0), (0, 0)),
        ((15, 0), (3, 0)),
    ],
)
def test_holdout_counts_use_largest_remainder_method(sizes, quotas):
    assert allocate_holdout_counts(dict(zip("01", sizes)), 0.2) == dict(
        zip("01", quotas)
    )


def test_split_job_produces_exact_sizes(spark, data_dir):
    sizes_df = (
        preparation.stratified_split(spark, data_dir)
        .groupBy("side", "survived")
        .count()
    )
    expected_sql = f"WITH population AS (FROM passengers_train) FROM ({SPLIT_SIZES}) WHERE passengers > 0"
    assert collect_sorted_tuples(sizes_df) == collect_sorted_tuples(
        run_sql(data_dir, expected_sql)
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = create_labelled_df(spark, [0, 1, 0, None, 9] * 200)
    split_df = stratified_split(df)
    assert "Exchange" not in physical_plan(split_df)
    assert_same_rows(stratified_split(df.repartition(7)), split_df)
    assert collect_sorted_tuples(stratified_split(df, seed=1)) != collect_sorted_tuples(
        split_df
    )


def test_holdout_is_uniformly_distributed_across_keys(spark):
    split_df = stratified_split(create_labelled_df(spark, [0, 1] * 10_000))
    holdout_keys = np.array(
        [key for key, _, split in collect_sorted_tuples(split_df) if split == "test"]
    )
    for bucket_ids in (holdout_keys // 2000, holdout_keys % 10):
        assert np.abs(np.bincount(bucket_ids) - 400).max() < 70


def test_single_row_is_assigned_to_holdout(spark):
    assert collect_sorted_tuples(stratified_split(create_labelled_df(spark, [1]))) == [
        (0, 1, "test")
    ]


def test_split_raises_on_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique key"):
        stratified_split(
            create_labelled_df(spark, [0] * 10).withColumn("passenger_id", lit(1))
        )


@pytest.mark.parametrize(
    ("labels", "folds"),
    [
        ([1, 0, 0], [0, 1, 2]),
        ([0] * 7, [0, 0, 1, 1, 2, 3, 4]),
        ([1, 0, 1, 0, 1, 0, 0], [0, 0, 1, 1, 2, 3, 4]),
    ],
)
def test_folds_are_contiguous_per_class_and_sized_round_robin(spark, labels, folds):
    assigned_df = assign_stratified_folds(
        create_labelled_df(spark, labels).repartition(3)
    )
    assert [row.fold for row in assigned_df.orderBy("passenger_id").collect()] == folds


def test_fold_assignment_raises_on_null_keys(spark):
    with pytest.raises(SparkRuntimeException, match="every row"):
        assign_stratified_folds(
            create_labelled_df(spark, [0, 1] * 5).withColumn(
                "passenger_id", nullifzero("passenger_id")
            )
        )


def test_surrogate_keys_are_unique_and_deterministic_and_handle_skew(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1)] * 5003 + [(None, 1), (1, None), (None, None), (None, None)],
        "a int, `b.c` int",
    )
    with keyed_table(df, "key", copies_per_task=100) as rebalanced_df, keyed_table(
        df.repartition(5), "key"
    ) as baseline_df:
        assert_same_rows(rebalanced_df.drop("key"), df)
        assert_same_rows(rebalanced_df, baseline_df)
        assert rebalanced_df.select("key").distinct().count() == 5007
        if spark.sparkContext.defaultParallelism > 1:
            assert (
                max(
                    size
                    for _, size in collect_sorted_tuples(
                        rebalanced_df.groupBy(spark_partition_id()).count()
                    )
                )
                < 4000
            )


def test_surrogate_keys_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(7).cast("bigint"))
    with keyed_table(
        spark.range(600).selectExpr("id % 200 AS value"), "key"
    ) as keyed_df:
        assert keyed_df.select("key").distinct().count() == 600
