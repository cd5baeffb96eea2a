"""Tests for random forest training on a large dataset that is pre-aggregated into cells."""

import numpy as np
import pyarrow.compute as pc
import pytest

from gangway.models.candidates import Forest
from gangway.models.training import Trainer
from tests.support import collect_sorted_tuples

NUM_ROWS = 60_000


@pytest.fixture
def long_list(spark):
    label_expr = "int(age < 3 OR (sex = 1 AND age < 7)) AS survived"
    return spark.range(NUM_ROWS).selectExpr(
        "id AS passenger_id", "id % 2 AS sex", "id % 15 AS age", label_expr
    )


def test_aggregated_data_is_bootstrapped_at_row_level(long_list):
    trainer = Trainer(long_list, fills={})
    assert trainer.examples(Forest()).rows.count() == 30
    nodes = trainer.fit(Forest()).classifier.trees.nodes
    roots = nodes.filter(pc.field("node_no") == 1)
    sample_counts = roots["sample_count"].to_numpy()
    # A tree whose only candidate feature is sex predicts the same class in both branches, so it is pruned to its root.
    assert (len(sample_counts), set(roots["feature"].to_pylist())) == (
        200,
        {"sex", "age", None},
    )
    assert (sample_counts.mean(), sample_counts.std()) == (
        pytest.approx(NUM_ROWS, rel=0.002),
        pytest.approx(NUM_ROWS**0.5, rel=0.2),
    )

    nodes_by_key = {
        (node["tree_no"], node["node_no"]): node for node in nodes.to_pylist()
    }
    assert max(node_no for _, node_no in nodes_by_key) < 2**7
    for (tree_no, node_no), node in nodes_by_key.items():
        if node["feature"]:
            assert node["sample_count"] == sum(
                nodes_by_key[tree_no, 2 * node_no + side]["sample_count"]
                for side in (0, 1)
            )


def test_trees_on_aggregated_data_choose_best_splits_up_to_max_depth(spark):
    train_df = spark.range(NUM_ROWS).selectExpr(
        "id AS passenger_id", "id % 20 AS age", "int(age IN (2, 3, 4, 9)) AS survived"
    )
    trainer = Trainer(train_df, fills={})
    for depth, expected in ((2, [2, 3, 4]), (4, [2, 3, 4, 9])):
        survivors_df = (
            trainer.fit(Forest(trees=5, depth=depth))
            .score(train_df)
            .filter("predicted = 1")
        )
        assert (
            np.ravel(
                collect_sorted_tuples(survivors_df.select("age").distinct())
            ).tolist()
            == expected
        )


def test_forest_on_aggregated_data_is_independent_of_partitioning_and_batch_size(
    long_list, set_conf, monkeypatch
):
    monkeypatch.setattr(Forest, "rows_per_task", 8)
    baseline_nodes = (
        Trainer(long_list, fills={}).fit(Forest(trees=10)).classifier.trees.nodes
    )
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    repartitioned_nodes = (
        Trainer(long_list.repartition(5), fills={})
        .fit(Forest(trees=10))
        .classifier.trees.nodes
    )
    assert baseline_nodes.drop_columns("threshold") == repartitioned_nodes.drop_columns(
        "threshold"
    )


def test_forest_is_independent_of_block_grouping_and_routing(long_list, monkeypatch):
    monkeypatch.setattr(Forest, "rows_per_task", 1)
    aggregated_examples = Trainer(long_list, fills={}).examples(Forest())
    baseline_nodes = Forest(trees=10).fit(aggregated_examples).trees.nodes
    monkeypatch.setattr("gangway.models.bagging.BLOCKS_AT_ONCE", 1)
    monkeypatch.setattr("gangway.models.routing.MAX_COMPARED_NODES", 0)
    assert Forest(trees=10).fit(aggregated_examples).trees.nodes == baseline_nodes
