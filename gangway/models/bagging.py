"""Random forest training on weighted cells (groups of identical rows), with row-level bootstrap sampling.

Bootstrapping gives each row a Poisson(1) count per tree, so a cell of w identical rows gets a Poisson(w) count.
Sampling that count directly is equivalent to sampling the rows, but the cost scales with the number of cells. MLlib's
forest does not support such counts: it would sample each cell as a single unit. This implementation grows all trees
together, with one aggregation per level, and follows MLlib's rules for splitting, stopping and pruning.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from gangway.models.examples import Examples
from gangway.models.routing import make_level_splitter
from gangway.models.trees import NODE_SCHEMA, Trees
from gangway.runtime import create_arrow_table, collect_as_arrow

# Number of cell blocks a task holds in memory at a time. It emits one set of histogram counts per group of blocks.
BLOCKS_AT_ONCE = 8

_COUNT_COLUMNS = ("tree", "node", "feature", "bin", "died", "survived")


@dataclass
class _Node:
    """A node's bootstrap class counts. At a split, rows whose ``feature`` bin is at most ``last_bin`` go left."""

    died: int = 0
    survived: int = 0
    feature: int | None = None
    last_bin: int | None = None


# Nodes keyed by node id, numbered as in Trees, with parents ordered before their children.
_Tree = dict[int, _Node]


def grow_forest(
    cells: Examples, trees: int, max_depth: int, features_per_split: int, seed: int
) -> Trees:
    """Fit a forest on binned, pre-partitioned cells using Gini impurity. Only splits are collected to the driver."""
    rng = np.random.default_rng(seed % 2**64)
    n_features = len(cells.features)
    n_bins = max(map(len, cells.thresholds.values())) + 2
    forest: list[_Tree] = [{1: _Node()} for _ in range(trees)]
    frontier = [(tree_id, 1) for tree_id in range(trees)]
    with _bootstrap_samples(cells, trees, seed) as samples:
        while frontier:
            feature_subsets = {
                node_key: rng.permutation(n_features)[:features_per_split]
                for node_key in sorted(frontier)
            }
            splits = collect_as_arrow(
                _find_best_splits(
                    _compute_histograms(samples, n_bins, forest, feature_subsets)
                ),
                "the best splits",
            ).to_pylist()
            frontier = [
                (split["tree"], child)
                for split in splits
                for child in _split(forest[split["tree"]], split, max_depth)
            ]
    return _as_trees([_prune_tree(tree) for tree in forest], cells.features)


def _split(tree: _Tree, best_split: dict, max_depth: int) -> list[int]:
    """Set a node's class counts and apply ``best_split`` if gain and depth allow. Return the children to split next."""
    node_id = best_split["node"]
    node = tree[node_id] = _Node(best_split["died"], best_split["survived"])
    if best_split["gain"] <= 0 or node_id >= 2**max_depth:
        return []
    node.feature, node.last_bin = best_split["feature"], best_split["bin"]
    left = tree[2 * node_id] = _Node(
        best_split["died_left"], best_split["survived_left"]
    )
    tree[2 * node_id + 1] = _Node(node.died - left.died, node.survived - left.survived)
    impure_children = (
        child
        for child in (2 * node_id, 2 * node_id + 1)
        if tree[child].died and tree[child].survived
    )
    return [child for child in impure_children if child < 2**max_depth]


@contextmanager
def _bootstrap_samples(cells: Examples, trees: int, seed: int) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with one ``block`` of bins, labels and per-tree bootstrap counts per input partition.

    Sampling costs more than counting, so it runs once for all levels. Each count takes one byte, and the few that
    overflow are stored separately. Counts depend only on the seed, tree and data layout, so a lost block is recomputed
    identically.
    """
    features = list(cells.features)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return
        table = pa.Table.from_batches(non_empty_batches)
        feature_bins = np.array([table[name].to_numpy() for name in features])
        weights = table["weight"].to_numpy()
        labels = table["label"].to_numpy()
        partition_id = table["task"][0].as_py()
        samples = []
        for tree_id in range(trees):
            sample_counts = np.random.default_rng(
                [tree_id, partition_id, seed % 2**64]
            ).poisson(weights)
            samples.append(
                (
                    np.minimum(sample_counts, 255).astype(np.uint8),
                    sample_counts[sample_counts >= 255],
                )
            )
        block = (
            feature_bins.astype(np.min_scalar_type(feature_bins.max())),
            labels,
            samples,
        )
        yield pa.record_batch([[pickle.dumps(block)]], names=["block"])

    rows = cells.rows.select(
        *features,
        col("label").cast("int"),
        "weight",
        spark_partition_id().alias("task"),
    )
    blocks = rows.mapInArrow(sample_partition, "block binary").persist()
    try:
        # Every task emits counts for all frontier nodes, so coalesce to run each level in a single wave of tasks.
        yield blocks.coalesce(
            max(
                min(blocks.count(), rows.sparkSession.sparkContext.defaultParallelism),
                1,
            )
        )
    finally:
        blocks.unpersist()


def _compute_histograms(
    samples: DataFrame,
    n_bins: int,
    forest: Sequence[_Tree],
    feature_subsets: dict[tuple[int, int], np.ndarray],
) -> DataFrame:
    """Compute each task's partial class counts per tree, node, feature and bin, for the given ``feature_subsets``.

    The closure captures only plain values, so executors do not need this package installed.
    """
    column_names = list(_COUNT_COLUMNS)
    blocks_per_group = BLOCKS_AT_ONCE
    routes = {}
    for tree_id, tree in enumerate(forest):
        if node_ids := [
            node_id for node_id in tree if (tree_id, node_id) in feature_subsets
        ]:
            candidate_features = np.array(
                [feature_subsets[tree_id, node_id] for node_id in node_ids]
            ).T
            routes[tree_id] = (
                np.array(node_ids),
                candidate_features,
                _build_routing_steps(tree, node_ids),
            )

    def compute_block_histograms(
        tree_id: int,
        feature_bins: np.ndarray,
        labels: np.ndarray,
        tree_samples: Sequence[tuple],
    ) -> np.ndarray:
        (node_ids, candidate_features, steps), (capped_counts, overflow_counts) = (
            routes[tree_id],
            tree_samples[tree_id],
        )
        sample_counts = capped_counts.astype(float)
        node_index = np.zeros(len(capped_counts), np.uint8)
        sample_counts[capped_counts == 255] = overflow_counts
        for goes_right, child_indices in steps:
            node_index = child_indices.take(
                node_index + node_index + goes_right(feature_bins, node_index)
            )
        node_index, row_index = node_index.astype(np.intp), np.arange(len(node_index))
        base_slots = (2 * node_index + labels) * n_bins
        counts = []
        for feature in candidate_features:
            slots = base_slots + feature_bins.take(
                (feature * len(node_index)).take(node_index, mode="clip") + row_index
            )
            counts.append(
                np.bincount(
                    slots, sample_counts, 2 * n_bins * (len(node_ids) + 1)
                ).reshape(-1, 2, n_bins)[:-1]
            )
        return np.array(counts)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            pickle.loads(block.as_buffer())
            for batch in batches
            for block in batch["block"]
        )
        while block_group := list(islice(blocks, blocks_per_group)):
            tree_results = []
            for tree_id, (node_ids, candidate_features, _) in routes.items():
                counts = sum(
                    compute_block_histograms(tree_id, *block) for block in block_group
                )
                candidate_index, node_index, bin_index = np.nonzero(counts.any(axis=2))
                class_counts = counts[candidate_index, node_index, :, bin_index].T
                tree_results.append(
                    [
                        np.full(len(node_index), tree_id),
                        node_ids[node_index],
                        candidate_features[candidate_index, node_index],
                        bin_index,
                        *class_counts,
                    ]
                )
            yield pa.record_batch(
                [
                    np.concatenate(chunks).astype(np.int64)
                    for chunks in zip(*tree_results)
                ],
                names=column_names,
            )

    return samples.mapInArrow(
        aggregate_partition, ", ".join(f"{name} bigint" for name in column_names)
    )


def _build_routing_steps(
    tree: _Tree, targets: Sequence[int]
) -> list[tuple[Callable, np.ndarray]]:
    """Return a (splitter, child indices) pair per level that routes cells from the root to same-depth ``targets``.

    Each level has one extra sentinel index for cells that do not reach any target node.
    """
    steps = []
    while targets[0] > 1:
        index_by_node = {node_id: index for index, node_id in enumerate(targets)}
        targets = sorted({node_id // 2 for node_id in targets})
        splits = [
            *((tree[node_id].feature, tree[node_id].last_bin) for node_id in targets),
            (0, 0),
        ]
        child_indices = [
            index_by_node.get(2 * node_id + side, len(index_by_node))
            for node_id in [*targets, 0]
            for side in (0, 1)
        ]
        # The dtype must be wide enough for the next step to double an index without overflow.
        steps.append(
            (
                make_level_splitter(*np.array(splits).T),
                np.array(child_indices, np.min_scalar_type(2 * len(index_by_node) + 1)),
            )
        )
    return steps[::-1]


def _find_best_splits(counts: DataFrame) -> DataFrame:
    """Return each node's class counts and highest-``gain`` split, breaking ties by lowest feature, then lowest bin."""
    histograms = (
        counts.repartition("tree")
        .groupBy("tree", "node", "feature", "bin")
        .sum("died", "survived")
    )
    feature_window = Window.partitionBy("tree", "node", "feature")
    windows = {
        "": feature_window,
        "_left": feature_window.orderBy("bin").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    class_counts = {
        name + suffix: F.sum(f"sum({name})").over(windows[suffix])
        for name in ("died", "survived")
        for suffix in windows
    }

    def count_samples(suffix: str) -> Column:
        return (col(f"died{suffix}") + col(f"survived{suffix}")).cast("double")

    n_left = count_samples("_left")
    n_right = count_samples("") - count_samples("_left")
    rate_diff = (
        col("survived_left") / n_left
        - (col("survived") - col("survived_left")) / n_right
    )
    # Gini impurity decrease, in a form that is exactly 0 when both children have the same survival rate.
    gain = when(
        n_right > 0,
        2
        * n_left
        * n_right
        / (count_samples("") * count_samples(""))
        * rate_diff
        * rate_diff,
    ).otherwise(0.0)
    splits = histograms.withColumns(class_counts).select(
        "tree", "node", "feature", "bin", *class_counts, gain.alias("gain")
    )
    rank_window = Window.partitionBy("tree", "node").orderBy(
        desc("gain"), "feature", "bin"
    )
    return splits.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )


def _prune_tree(tree: _Tree) -> _Tree:
    """Return a copy of the tree, collapsing each subtree whose leaves all predict the same class."""
    pruned = dict(tree)
    for node_id, node in reversed(tree.items()):
        if node.feature is not None:
            left = pruned[2 * node_id]
            right = pruned[2 * node_id + 1]
            same_prediction = (left.survived > left.died) == (
                right.survived > right.died
            )
            if same_prediction and left.feature is None and right.feature is None:
                del pruned[2 * node_id], pruned[2 * node_id + 1]
                pruned[node_id] = _Node(node.died, node.survived)
    return pruned


def _as_trees(forest: Sequence[_Tree], features: Sequence[str]) -> Trees:
    nodes = []
    for tree_id, tree in enumerate(forest, start=1):
        for node_id, node in tree.items():
            # A bootstrap sample of very few rows can be empty; its tree is omitted so it does not affect predictions.
            if n_samples := node.died + node.survived:
                split = (
                    (None, None)
                    if node.feature is None
                    else (features[node.feature], float(node.last_bin))
                )
                survival_rate = node.survived / n_samples
                nodes.append(
                    (
                        tree_id,
                        node_id,
                        *split,
                        survival_rate,
                        n_samples,
                        2 * survival_rate * (1 - survival_rate),
                    )
                )
    return Trees(create_arrow_table(nodes, NODE_SCHEMA))
