"""Tests for shared storage and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from gangway.runtime import run_concurrently, collect_as_arrow
from gangway.storage import (
    exists,
    new_scratch_path,
    scratch_table,
    ensure_checkpoint_dir,
)


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, chosen=[], getCheckpointDir=lambda: None)
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert [ensure_checkpoint_dir(session)] == session.sparkContext.chosen


def test_uses_configured_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("yarn")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert (
        [ensure_checkpoint_dir(session)]
        == session.sparkContext.chosen
        == ["hdfs:///shared"]
    )


def test_scratch_table_cleans_up_only_its_own_files(spark):
    sibling_path = new_scratch_path(spark, "kept")
    spark.range(2).write.parquet(sibling_path)
    with pytest.raises(ZeroDivisionError), scratch_table(spark.range(3)) as scratch_df:
        files = scratch_df.inputFiles()
        assert scratch_df.count() == 3
        raise ZeroDivisionError
    assert files and not any(exists(spark, file) for file in files)
    assert spark.read.parquet(sibling_path).count() == 2


def test_collect_as_arrow_raises_above_max_rows(spark):
    assert collect_as_arrow(spark.range(3), "numbers", max_rows=3).num_rows == 3
    with pytest.raises(ValueError, match="numbers"):
        collect_as_arrow(spark.range(4), "numbers", max_rows=3)


def test_concurrent_actions_preserve_result_order_and_scheduler_pool(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.scheduler.pool", "reports")
    try:
        tasks = [
            spark.range(5).count,
            lambda: context.getLocalProperty("spark.scheduler.pool"),
        ]
        assert run_concurrently(spark, tasks) == [5, "reports"]
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)


def test_concurrent_action_error_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])
