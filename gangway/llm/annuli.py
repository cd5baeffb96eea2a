"""Pivot-distance index bounds and per-shard maximum inner product search for integer vectors.

An *annulus* contains vectors whose distance to their nearest pivot falls within a range. By the triangle inequality,
the gap between that range and a query's distance to the pivot is a lower bound on its distance to those vectors. Since
``q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2``, a lower bound on distance gives an upper bound on score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gangway.llm.arrays import parent_indices, concat_ranges

ANNULUS_ROWS = 256

# Sentinel score for an unfilled top-k slot.
EMPTY_SLOT = -np.iinfo(np.int64).max

_ROUNDING = 1e-6


def to_dense_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padding or truncating each to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    if squared_norms(matrix).max(initial=0) >= 2.0**62:
        raise ValueError(
            "a vector is so long that its inner products may not fit into 64 bits"
        )
    return matrix[:, :width]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=float).sum(axis=1)


def pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between vectors (rows) and pivots (columns)."""
    return np.sqrt(
        np.maximum(
            squared_norms(vectors)[:, None]
            - 2 * vectors @ pivots.T
            + squared_norms(pivots),
            0,
        )
    )


def choose_pivots(
    sample: np.ndarray, max_pivots: int, iterations: int = 8
) -> np.ndarray:
    """Return up to ``max_pivots`` k-means centroids of a pre-shuffled sample, or the origin if it is empty."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:max_pivots]
    ].astype(float)
    for _ in range(iterations):
        assignments = pivot_distances(pivots, sample).argmin(axis=1)
        pivots = np.stack(
            [
                sample[assignments == pivot].mean(axis=0)
                for pivot in np.unique(assignments)
            ]
        )
    return pivots


class Annuli(NamedTuple):
    """Per-annulus metadata: ``pivot`` index, ``inner`` and ``outer`` radii, and maximum squared ``norm``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def highest_scores(self, pivots: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query (row) and annulus (column)."""
        query_sq_norm = squared_norms(queries)[:, None]
        distance = pivot_distances(pivots, queries)[:, self.pivot]
        min_distance = np.maximum(
            np.maximum(distance - self.outer, self.inner - distance), 0
        )
        distance_bound = (query_sq_norm + self.norm - min_distance**2) / 2
        pivot_bound = (queries @ pivots.T)[:, self.pivot] + np.sqrt(
            query_sq_norm
        ) * self.outer
        return np.minimum(distance_bound, pivot_bound) + _ROUNDING * (
            query_sq_norm + self.norm + self.outer**2
        )


class Shard:
    """Index shard of (``id``, ``vector``, ``pivot``, ``distance``, ``norm``) rows, sorted by pivot and distance."""

    def __init__(self, rows: pa.Table, pivots: np.ndarray) -> None:
        self._pivots = pivots
        self._ids = rows["id"].to_numpy()
        self._vectors = to_dense_matrix(rows["vector"], pivots.shape[1])
        pivot, distance, norm = (
            rows[name].to_numpy() for name in ("pivot", "distance", "norm")
        )
        self._starts = np.flatnonzero(
            (np.arange(len(rows)) - pivot.searchsorted(pivot)) % ANNULUS_ROWS == 0
        )
        self._ends = np.append(self._starts[1:], len(rows))
        radii = distance[self._starts], distance[self._ends - 1]
        self._annuli = Annuli(
            pivot[self._starts], *radii, np.maximum.reduceat(norm, self._starts)
        )

    def improve(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's top-k ``scores`` and ``ids`` in place, and return the number of scores computed.

        Annuli are scanned in descending order of mean upper bound. Each query prunes those that cannot beat its k-th
        best result, and the search stops early once every query has pruned all remaining annuli.
        """
        bounds = self._annuli.highest_scores(self._pivots, queries)
        num_scored = 0
        scan_order = np.argsort(-bounds.mean(axis=0))
        remaining_bounds = np.maximum.accumulate(bounds[:, scan_order[::-1]], axis=1)[
            :, ::-1
        ]
        # Floating point is much faster, and exact as long as every sum stays below 2**53.
        dtype = (
            float
            if squared_norms(queries).max() * self._annuli.norm.max() < 2.0**104
            else np.int64
        )
        for step, annulus in enumerate(scan_order):
            if (remaining_bounds[:, step] < scores[:, -1]).all():
                break
            active = np.flatnonzero(bounds[:, annulus] >= scores[:, -1])
            start = self._starts[annulus]
            end = self._ends[annulus]
            rows = start + np.argsort(self._ids[start:end])
            new_scores = (
                queries[active].astype(dtype) @ self._vectors[rows].astype(dtype).T
            ).astype(np.int64)
            new_scores[query_ids[active, None] == self._ids[rows]] = EMPTY_SLOT
            num_scored += new_scores.size

            can_improve = new_scores.max(axis=1) >= scores[active, -1]
            active = active[can_improve]
            new_scores = new_scores[can_improve]
            local_topk = np.argsort(-new_scores, axis=1, kind="stable")[
                :, : scores.shape[1]
            ]
            all_scores = np.hstack(
                [scores[active], np.take_along_axis(new_scores, local_topk, axis=1)]
            )
            all_ids = np.hstack([ids[active], self._ids[rows][local_topk]])
            topk = np.lexsort((all_ids, -all_scores), axis=1)[:, : scores.shape[1]]
            scores[active], ids[active] = np.take_along_axis(
                all_scores, topk, 1
            ), np.take_along_axis(all_ids, topk, 1)
        return num_scored
