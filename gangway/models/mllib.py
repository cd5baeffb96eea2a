"""Export the fitted trees of an MLlib ensemble."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.util import MLWritable

from gangway.models.examples import Examples
from gangway.models.trees import NODE_SCHEMA, Trees
from gangway.runtime import create_arrow_table, collect_as_arrow
from gangway.storage import scratch_folder

# Maps a tree index and a node's statistics to the node's value, sample count and impurity. The
# impurity that MLlib itself records is -1 in leaves that could not be split.
NodeReader = Callable[[int, list[float]], tuple[float, int, float]]


def export_trees(
    ensemble: MLWritable, examples: Examples, read_node: NodeReader
) -> Trees:
    """Extract an ensemble's trees, converting split thresholds from bin numbers to scaled values.

    MLlib does not expose its nodes to Python, but it saves them as Parquet, each parent before its children.
    """
    spark = examples.rows.sparkSession
    with scratch_folder(spark) as temp_dir:
        ensemble.write().session(spark).save(f"{temp_dir}/model")
        saved_nodes = collect_as_arrow(
            spark.read.parquet(f"{temp_dir}/model/data").select("treeID", "nodeData.*"),
            "the fitted trees",
        )

    nodes, node_numbers = [], {}
    for node in saved_nodes.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ).to_pylist():
        tree_id, split = node["treeID"], node["split"]
        node_no = node_numbers.get((tree_id, node["id"]), 1)
        feature = None
        threshold = None
        if node["leftChild"] >= 0:
            (
                node_numbers[tree_id, node["leftChild"]],
                node_numbers[tree_id, node["rightChild"]],
            ) = (2 * node_no, 2 * node_no + 1)
            feature = examples.features[split["featureIndex"]]
            threshold = examples.upper_edge(
                feature, math.floor(split["leftCategoriesOrThreshold"][0])
            )
        # Skip trees trained on an empty bootstrap sample, which can occur with very few rows.
        if any(node["impurityStats"]):
            nodes.append(
                (
                    tree_id + 1,
                    node_no,
                    feature,
                    threshold,
                    *read_node(tree_id, node["impurityStats"]),
                )
            )
    return Trees(create_arrow_table(nodes, NODE_SCHEMA))
