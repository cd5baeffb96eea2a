"""Score DataFrame rows with stored decision trees.

Hundreds of trees are too large for one SQL expression, and joining rows to nodes level by level would multiply the
row count by the number of trees. Instead, the trees are sent to the executors as flat arrays, and a vectorized Arrow
UDF scores blocks of rows against all trees. Its closure captures only arrays, so executors do not need this package.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

NODE_SCHEMA = (
    "tree_no bigint, node_no bigint, feature string, threshold double, "
    "node_value double, sample_count bigint, impurity double"
)

# Block size (rows x trees), small enough for the working arrays to fit in the CPU cache.
CELLS_PER_BLOCK = 2**15

# A tree of this depth has 64 root-to-leaf paths, one per bit of a uint64 mask.
MASK_DEPTH = 6
MAX_MASK_BYTES = 32 * 2**20

# Maps a block of scaled feature vectors to the leaf value for each row and tree.
_LeafValues = Callable[[np.ndarray], np.ndarray]


class _TreeArrays(NamedTuple):
    """Flattened trees: the root indices and four arrays with one entry per node.

    A left child is stored immediately before its sibling. A leaf has a NaN threshold, which always compares false,
    and is its own right child, so further traversal steps stay on the leaf.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    right_child: np.ndarray
    value: np.ndarray


class Trees:
    """A tree ensemble built from a ``nodes`` table that matches ``NODE_SCHEMA``.

    The root of each tree is node 1. Node k branches to node 2k if the scaled ``feature`` is at most ``threshold``,
    and to node 2k + 1 otherwise. A leaf has a null feature and outputs its ``node_value``.
    """

    def __init__(self, nodes: pa.Table) -> None:
        self.nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        node_numbers = self.nodes["node_no"].to_numpy()
        self._roots = np.flatnonzero(node_numbers == 1)
        self._depth = int(node_numbers.max()).bit_length() - 1

    def __len__(self) -> int:
        return len(self._roots)

    def leaf_sum(self, inputs: Mapping[str, Column]) -> Column:
        """Sum each row's leaf values across all trees. ``inputs`` maps feature names to scaled columns."""
        arrays = self._arrays(list(inputs))
        mask_bytes = (
            8
            * len(self)
            * self.nodes.group_by(["feature", "threshold"]).aggregate([]).num_rows
        )
        use_bitmask = self._depth <= MASK_DEPTH and mask_bytes <= MAX_MASK_BYTES
        scorer = (
            _make_bitmask_scorer(arrays)
            if use_bitmask
            else _make_traversal_scorer(arrays, self._depth)
        )
        num_features = len(inputs)
        block_size = max(CELLS_PER_BLOCK // len(self), 1)

        def sum_leaf_values(vectors: pa.Array) -> pa.Array:
            rows = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_features)
            )
            sums = np.empty(len(rows))
            for start in range(0, len(rows), block_size):
                sums[start : start + block_size] = scorer(
                    rows[start : start + block_size]
                ).sum(axis=1)
            return pa.array(sums)

        return arrow_udf(sum_leaf_values, "double")(array(*inputs.values()))

    def _arrays(self, features: Sequence[str]) -> _TreeArrays:
        node_keys = zip(
            self.nodes["tree_no"].to_pylist(), self.nodes["node_no"].to_pylist()
        )
        node_index = {key: index for index, key in enumerate(node_keys)}
        feature_index = np.zeros(len(node_index), np.intp)
        right_child = np.arange(len(node_index))
        for ((tree, node), index), feature in zip(
            node_index.items(), self.nodes["feature"].to_pylist(), strict=True
        ):
            if feature is not None:
                if (
                    feature not in features
                    or not {(tree, 2 * node), (tree, 2 * node + 1)} <= node_index.keys()
                ):
                    raise ValueError(
                        f"node {node} of tree {tree} lacks a child or splits on an unknown feature"
                    )
                feature_index[index], right_child[index] = (
                    features.index(feature),
                    node_index[tree, 2 * node + 1],
                )
        threshold = np.where(
            self.nodes["feature"].is_null().to_numpy(),
            np.nan,
            self.nodes["threshold"].to_numpy(),
        )
        return _TreeArrays(
            self._roots,
            feature_index,
            threshold,
            right_child,
            self.nodes["node_value"].to_numpy(),
        )


def _make_traversal_scorer(arrays: _TreeArrays, depth: int) -> _LeafValues:
    """Build a vectorized scorer that traverses all trees level by level. Supports trees of any size."""
    roots, feature, threshold, right_child, value = arrays

    def score_block(rows: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, rows.size, rows.shape[1])[:, None]
        nodes = np.broadcast_to(roots, (len(rows), len(roots)))
        for _ in range(depth):
            nodes = right_child.take(nodes) - (
                rows.take(row_offsets + feature.take(nodes)) <= threshold.take(nodes)
            )
        return value.take(nodes)

    return score_block


def _make_bitmask_scorer(arrays: _TreeArrays) -> _LeafValues:
    """Build a bitmask scorer for shallow trees, based on QuickScorer (Lucchese et al., 2015).

    It returns the same leaves as traversal and is about three times as fast. A value above a node's threshold
    eliminates the paths through its left child. Each feature has a lookup table of eliminated paths per tree, indexed
    by the number of thresholds exceeded. A row follows the leftmost remaining path, which is the lowest unset bit.
    """
    roots, feature, threshold, right_child, value = arrays
    level = roots[:, None]
    internal_levels = []
    left_masks = []
    for depth in range(MASK_DEPTH):
        paths_per_child = 32 >> depth
        internal_levels.append(level)
        left_masks += [
            (2**paths_per_child - 1) << offset
            for offset in range(0, 64, 2 * paths_per_child)
        ]
        right = right_child[level]
        level = np.stack([right - (right != level), right], axis=2).reshape(
            len(roots), -1
        )
    internal_nodes = np.hstack(internal_levels)
    left_masks = np.array(left_masks, np.uint64)
    leaf_values = value[level]
    tree_offsets = 64 * np.arange(len(roots))

    lookup_tables = []
    for feature_index in np.unique(feature[internal_nodes]):
        tree_indices, node_positions = np.nonzero(
            feature[internal_nodes] == feature_index
        )
        node_thresholds = threshold[internal_nodes[tree_indices, node_positions]]
        split_points = np.unique(node_thresholds[~np.isnan(node_thresholds)])
        first_bin_above = np.where(
            np.isnan(node_thresholds), 0, split_points.searchsorted(node_thresholds) + 1
        )
        masks = np.zeros((len(split_points) + 1, len(roots)), np.uint64)
        np.bitwise_or.at(
            masks, (first_bin_above, tree_indices), left_masks[node_positions]
        )
        lookup_tables.append(
            (feature_index, split_points, np.bitwise_or.accumulate(masks))
        )

    def score_block(rows: np.ndarray) -> np.ndarray:
        eliminated = np.zeros((len(rows), len(tree_offsets)), np.uint64)
        for feature_index, split_points, masks in lookup_tables:
            eliminated |= masks[split_points.searchsorted(rows[:, feature_index])]
        return leaf_values.take(
            tree_offsets + np.bitwise_count(eliminated & ~(eliminated + 1))
        )

    return score_block
