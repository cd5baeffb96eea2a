"""Gradient boosting on weighted cells (aggregated rows), for several weight columns at once.

Boosting needs one pass over the data for each level of each tree. MLlib repeats those passes for every fit, whereas
here all folds and the final fit share them. Tasks aggregate their cached blocks of cells into histograms, whose size
depends only on the bins. Targets, splits and leaf values match MLlib's ``GBTClassifier``.

Task closures capture only plain values, so this package does not need to be installed on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column

from gangway.models.examples import Examples
from gangway.models.routing import make_level_splitter
from gangway.models.trees import NODE_SCHEMA, Trees
from gangway.runtime import create_arrow_table
from gangway.storage import ensure_checkpoint_dir

BLOCK_CELLS = 2**15
MAX_JOINT_BINS = 2**10
STAGES_PER_CHECKPOINT = 10

# Histograms allocate space for every possible node of a level, which is only practical for shallow trees.
MAX_DEPTH = 8

# Gains within this relative tolerance are tied, so that rounding errors do not decide between equivalent splits.
_TIE_TOLERANCE = 1e-9

# Columnar block of cells: 0-based bins, joint bins per bundle, labels (-1 or 1), and per-fit weights and margins.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_boosted_trees(
    cells: Examples,
    weights: Sequence[Column],
    stages: int,
    depth: int,
    learning_rate: float,
) -> list[Trees]:
    """Fit one ensemble per weight column on bin numbers. Leaf values sum to log-odds divided by the learning rate."""
    bin_counts = [len(cells.thresholds[name]) + 1 for name in cells.features]
    bundles = _bundle_features(bin_counts)
    nodes = [[] for _ in weights]
    cached_rdds = [
        _build_blocks(cells, weights, bin_counts, bundles).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
    ]
    try:
        for stage in range(1, stages + 1):
            blocks = cached_rdds[-1]
            feature, last_bin, moments = _grow_trees(
                blocks, len(weights), depth, bin_counts, bundles, is_first=stage == 1
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The margin is half the log-odds, and the first tree is not scaled by the learning rate.
            steps = (
                moments[..., 1]
                / np.maximum(moments[..., 0], 1)
                * (1 if stage == 1 else learning_rate)
            )
            for fit, node_no in np.argwhere(moments[..., 0]).tolist():
                count, total, sum_squares = moments[fit, node_no]
                split = None, None
                if node_no < 2 ** depth and moments[fit, 2 * node_no, 0]:
                    split = (
                        cells.features[feature[fit, node_no]],
                        last_bin[fit, node_no] + 1.0,
                    )
                value, variance = (
                    2 * steps[fit, node_no] / learning_rate,
                    sum_squares / count - (total / count) ** 2,
                )
                nodes[fit].append(
                    (stage, node_no, *split, value, round(count), max(variance, 0.0))
                )
            for node_no in range(2, steps.shape[1]):
                steps[:, node_no] = np.where(
                    moments[:, node_no, 0], steps[:, node_no], steps[:, node_no // 2]
                )
            updated_blocks = blocks.map(
                _make_margin_updater(
                    _make_router(feature, last_bin, depth), steps[:, 2**depth :]
                )
            )
            cached_rdds.append(
                updated_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
            if stage % STAGES_PER_CHECKPOINT == 0:
                ensure_checkpoint_dir(cells.rows.sparkSession)
                updated_blocks.checkpoint()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return [Trees(create_arrow_table(fit_nodes, NODE_SCHEMA)) for fit_nodes in nodes]


def _bundle_features(bin_counts: Sequence[int]) -> list[list[int]]:
    """Group features into bundles with few enough bin combinations to share one joint histogram."""
    bundles = []
    for feature in sorted(
        range(len(bin_counts)), key=lambda feature: -bin_counts[feature]
    ):
        eligible = (
            group
            for group in bundles
            if math.prod(bin_counts[i] for i in [*group, feature]) <= MAX_JOINT_BINS
        )
        if bundle := next(eligible, None):
            bundle.append(feature)
        else:
            bundles.append([feature])
    return bundles


def _build_blocks(
    cells: Examples,
    weights: Sequence[Column],
    bin_counts: Sequence[int],
    bundles: list[list[int]],
) -> RDD[_Block]:
    num_features = len(bin_counts)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[_Block]:
        while block := [tuple(row) for row in islice(rows, BLOCK_CELLS)]:
            columns = np.array(block, np.int64).T.copy()
            columns[:num_features] -= 1
            joint_bins = np.array(
                [
                    np.ravel_multi_index(columns[bundle], np.take(bin_counts, bundle))
                    for bundle in bundles
                ]
            )
            joint_bins = joint_bins.astype(np.min_scalar_type(joint_bins.max()))
            bins = columns[:num_features].astype(np.min_scalar_type(max(bin_counts)))
            block_weights = columns[num_features + 1 :]
            block_weights = block_weights.astype(
                np.min_scalar_type(block_weights.max())
            )
            yield bins, joint_bins, (2 * columns[num_features] - 1).astype(
                np.int8
            ), block_weights, np.zeros(block_weights.shape)

    # Boosting makes many short passes, so each should run as a single wave of tasks.
    num_partitions = min(
        cells.rows.sparkSession.sparkContext.defaultParallelism,
        2 * cells.rows.rdd.getNumPartitions(),
    )
    return (
        cells.rows.repartition(num_partitions)
        .select(*cells.features, "label", *weights)
        .rdd.mapPartitions(pack_partition)
    )


def _grow_trees(
    blocks: RDD[_Block],
    num_fits: int,
    depth: int,
    bin_counts: Sequence[int],
    bundles: list[list[int]],
    is_first: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree per fit and return the split feature, last left bin and target moments, indexed by node number.

    Moments are the weight, sum and sum of squares. A leaf routes all cells to a left child whose moments are zero.
    Splits do not depend on the sum of squares, so it is computed only at the last level and rolled up to the root.
    """
    shape = num_fits, 2 ** (depth + 1)
    feature = np.zeros(shape, np.intp)
    last_bin = np.full(shape, max(bin_counts))
    moments = np.zeros((*shape, 3))
    splits = [
        (column, bin_no)
        for column, num_bins in enumerate(bin_counts)
        for bin_no in range(num_bins)
    ]
    for level in range(max(depth, 1)):
        num_moments = 3 if level >= depth - 1 else 2
        aggregate = _make_left_moments_aggregator(
            _make_router(feature, last_bin, level),
            level,
            num_moments,
            bin_counts,
            bundles,
            is_first,
        )
        left = blocks.mapPartitions(aggregate).reduce(np.add)
        totals = left[:, :, -1:]
        right = totals - left
        if level == 0:
            moments[:, 1, :num_moments] = totals[:, 0, 0]
        mean_diffs = left[..., 1] / np.maximum(left[..., 0], 1) - right[
            ..., 1
        ] / np.maximum(right[..., 0], 1)
        gains = (
            left[..., 0]
            * right[..., 0]
            * (mean_diffs / np.maximum(totals[..., 0], 1)) ** 2
        )
        best_split = (
            gains >= gains.max(axis=2, keepdims=True) * (1 - _TIE_TOLERANCE)
        ).argmax(axis=2)
        for fit, position in np.argwhere(
            (gains.max(axis=2) > np.finfo(float).eps) & (level < depth)
        ):
            node_no = 2**level + position
            best_index = (fit, position, best_split[fit, position])
            feature[fit, node_no], last_bin[fit, node_no] = splits[
                best_split[fit, position]
            ]
            moments[fit, 2 * node_no : 2 * node_no + 2, :num_moments] = (
                left[best_index],
                right[best_index],
            )
    moments[:, 2**level : 2 ** (level + 1), 2] = totals[:, :, 0, 2]
    for node_no in reversed(range(1, 2**level)):
        moments[:, node_no, 2] = (
            moments[:, 2 * node_no, 2] + moments[:, 2 * node_no + 1, 2]
        )
    return feature, last_bin, moments


def _make_router(
    feature: np.ndarray, last_bin: np.ndarray, level: int
) -> Callable[[np.ndarray, int], np.ndarray]:
    """Build a function that maps a block's bins and a fit index to each cell's node position within ``level``."""
    level_slices = [slice(2**i, 2 ** (i + 1)) for i in range(level)]
    splitters = [
        [make_level_splitter(columns[nodes], cutoffs[nodes]) for nodes in level_slices]
        for columns, cutoffs in zip(feature, last_bin)
    ]

    def route(bins: np.ndarray, fit: int) -> np.ndarray:
        positions = np.zeros(bins.shape[1], np.min_scalar_type(2**level - 1))
        for goes_right in splitters[fit]:
            positions += positions + goes_right(bins, positions)
        return positions

    return route


def _make_left_moments_aggregator(
    route: Callable,
    level: int,
    num_moments: int,
    bin_counts: Sequence[int],
    bundles: list[list[int]],
    is_first: bool,
) -> Callable[[Iterator[_Block]], Iterator[np.ndarray]]:
    """Build a function that sums a partition's first ``num_moments`` left-child moments by fit, node and split."""
    num_nodes = 2**level
    shapes = [[bin_counts[feature] for feature in bundle] for bundle in bundles]
    stride = max(map(math.prod, shapes))

    def aggregate_partition(blocks: Iterator[_Block]) -> Iterator[np.ndarray]:
        histograms = []
        for bins, joint_bins, signs, weights, margins in blocks:
            histograms = histograms or [
                np.zeros((len(weights), num_moments, num_nodes * stride))
                for _ in shapes
            ]
            signs, indices = signs.astype(float), np.empty(len(signs), np.intp)
            signs_x2, signs_x4 = 2 * signs, 4 * signs
            for fit, weight in enumerate(weights):
                targets = (
                    signs
                    if is_first
                    else signs_x4 / (1 + np.exp(signs_x2 * margins[fit]))
                )
                moment_terms = [weight.astype(float)]
                for _ in range(1, num_moments):
                    moment_terms.append(moment_terms[-1] * targets)
                node_offsets = (
                    route(bins, fit).astype(np.min_scalar_type(num_nodes * stride))
                    * stride
                )
                for histogram, bundle_bins in zip(histograms, joint_bins):
                    indices[:] = node_offsets + bundle_bins
                    for total, term in zip(histogram[fit], moment_terms):
                        np.add.at(total, indices, term)
        by_feature = {}
        for histogram, bundle, shape in zip(histograms, bundles, shapes):
            unpadded = histogram.reshape(
                len(histogram), num_moments, num_nodes, stride
            )[..., : math.prod(shape)]
            by_bins = (
                unpadded.transpose(3, 0, 2, 1)
                .copy()
                .reshape(*shape, -1, num_nodes, num_moments)
            )
            for axis, feature in enumerate(bundle):
                other_axes = tuple(
                    other for other in range(len(bundle)) if other != axis
                )
                by_feature[feature] = by_bins.sum(axis=other_axes).cumsum(axis=0)
        if by_feature:
            yield np.concatenate(
                [by_feature[feature] for feature in sorted(by_feature)]
            ).transpose(1, 2, 0, 3)

    return aggregate_partition


def _make_margin_updater(
    route: Callable, steps: np.ndarray
) -> Callable[[_Block], _Block]:
    """Build a function that updates a block by adding each cell's leaf step to its margin."""

    def update_margins(block: _Block) -> _Block:
        bins, *rest, margins = block
        return (
            bins,
            *rest,
            margins
            + [
                leaf_steps.take(route(bins, fit))
                for fit, leaf_steps in enumerate(steps)
            ],
        )

    return update_margins
