"""Route blocks of binned cells through a tree during training."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Up to about this many nodes per level, one vectorized byte comparison per node is faster than a lookup per cell.
MAX_COMPARED_NODES = 32


def make_level_splitter(
    feature: np.ndarray, last_bin: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that flags the cells routed right on a level whose nodes split ``feature`` after ``last_bin``.

    The function takes the bins (one row per feature) and each cell's node position within the level. It captures only
    plain values, so this package does not need to be installed on the executors.
    """
    splits = list(zip(feature.tolist(), last_bin.tolist()))

    def split_by_node(bins: np.ndarray, positions: np.ndarray) -> np.ndarray:
        right_mask = np.zeros(len(positions), bool)
        for position, (column, cutoff) in enumerate(splits):
            right_mask |= (positions == position) & (bins[column] > cutoff)
        return right_mask

    def split_by_cell(bins: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return bins[feature.take(positions), np.arange(len(positions))] > last_bin.take(
            positions
        )

    return split_by_node if len(splits) <= MAX_COMPARED_NODES else split_by_cell
