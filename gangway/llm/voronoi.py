"""Voronoi partitioning for a similarity join under Jaccard distance, over the sets held by a single task.

Let ``r`` be the maximum distance at which two sets match. If ``x`` matches ``y``, and ``p`` is the pivot nearest to
``y``, then by the triangle inequality ``p`` is at most ``2r`` further from ``x`` than the pivot nearest to ``x``.
Replicating each set to the cells within that window therefore guarantees that every matching pair shares a cell.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import flatten_bytes, counts_to_offsets, concat_ranges

PIVOTS = 8

# A split is only worth the replication cost if it leaves less than this fraction of the candidate pairs.
MAX_SPLIT_COST_RATIO = 0.75

_ROUNDING = 1e-9


class Distances(NamedTuple):
    """Jaccard distances and match flags per set (row) and pivot (column), plus the replication window ``2r``."""

    values: np.ndarray
    linked: np.ndarray
    window: float

    def cells(self) -> np.ndarray:
        """Return a mask of the Voronoi cells each set is assigned or replicated to.

        Two matching sets each fall within the other's window, so replicating only to earlier pivots is sufficient.
        """
        in_window = self.values <= self.values.min(axis=1, keepdims=True) + self.window
        return in_window & (
            np.arange(self.values.shape[1]) <= self.values.argmin(axis=1, keepdims=True)
        )


class ShingleSets:
    """Non-empty shingle sets, each a binary of distinct 64-bit hashes, matched at Jaccard ``similarity`` or higher."""

    def __init__(self, sets: pa.ChunkedArray, similarity: Fraction) -> None:
        data, offsets = flatten_bytes(sets.combine_chunks())
        unique_hashes, self._codes = np.unique(
            data.view(np.uint64), return_inverse=True
        )
        self._starts = offsets[:-1] // 8
        self._sizes = np.diff(offsets) // 8
        self._in_pivot = np.zeros(len(unique_hashes), bool)
        self._similarity = similarity

    def distances(self, members: np.ndarray, pivots: np.ndarray) -> Distances:
        """Compute Jaccard distances from ``members`` to ``pivots``. Matching uses exact integer arithmetic."""
        sizes = self._sizes[members]
        codes = self._codes[concat_ranges(self._starts[members], sizes)]
        starts = counts_to_offsets(sizes)[:-1]
        intersection_sizes = np.empty((len(members), len(pivots)), np.int64)
        for column, pivot in enumerate(pivots):
            pivot_codes = self._codes[self._starts[pivot] :][: self._sizes[pivot]]
            self._in_pivot[pivot_codes] = True
            intersection_sizes[:, column] = np.add.reduceat(
                self._in_pivot[codes], starts, dtype=np.int32
            )
            self._in_pivot[pivot_codes] = False
        union_sizes = sizes[:, None] + self._sizes[pivots] - intersection_sizes
        is_match = (
            intersection_sizes * self._similarity.denominator
            >= union_sizes * self._similarity.numerator
        )
        return Distances(
            1 - intersection_sizes / union_sizes,
            is_match,
            2 * float(1 - self._similarity) + _ROUNDING,
        )

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each set's connected component. Matches and equal labels both connect sets.

        A partition's pivots are compared with all its members and then dropped; the rest recurse into Voronoi cells.
        Partitions with a single component can be skipped, so pivots are chosen from the smallest components.
        """
        labels, partitions = labels.copy(), [np.arange(len(labels))]
        while partitions:
            members = partitions.pop()
            _, component_ids, component_sizes = np.unique(
                labels[members], return_inverse=True, return_counts=True
            )
            if len(component_sizes) < 2:
                continue
            members = members[np.argsort(component_sizes[component_ids], kind="stable")]
            pivots, non_pivots = np.split(
                members, [min(PIVOTS, len(members) - component_sizes.max())]
            )
            distances = self.distances(members, pivots)
            for is_match in distances.linked.T:
                matched_labels = labels[members[is_match]]
                if matched_labels.min() < matched_labels.max():
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()

            cells = distances.cells()[len(pivots) :]
            should_split = (
                np.square(cells.sum(axis=0)).sum()
                < MAX_SPLIT_COST_RATIO * len(non_pivots) ** 2
            )
            subpartitions = (
                [non_pivots[cell] for cell in cells.T] if should_split else [non_pivots]
            )
            partitions += [
                partition for partition in subpartitions if len(partition) > 1
            ]
        return labels
