"""L2-regularized logistic regression for several weight columns at once, using Newton's method.

With few features, one scan computes the loss, gradient and Hessian of every fit, and the solver converges in a few
scans. Input rows are never cached or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from gangway.models.examples import Examples

# Small enough for the working arrays to fit in the CPU cache.
BLOCK_ROWS = 2**11


def solve_logistic(
    examples: Examples,
    weights: Sequence[Column],
    penalty: float,
    max_iterations: int,
    tolerance: float,
) -> list[list[float]]:
    """Return the fitted ``[intercept, *coefficients]`` for each weight column. The intercept is not regularized."""
    weight_cols = (weight.alias(f"_{fit}") for fit, weight in enumerate(weights))
    df = examples.rows.select("label", *examples.features, *weight_cols)
    ridge = np.array([0.0] + [penalty] * len(examples.features))
    solutions, steps = np.zeros((2, len(weights), len(ridge)))
    best_loss = np.full(len(weights), np.inf)
    unconverged = set(range(len(weights)))
    for _ in range(max_iterations):
        trial_solutions = solutions - steps
        sums = _compute_loss_and_derivatives(df, trial_solutions)
        for fit in sorted(unconverged):
            (loss,), gradient, hessian = np.split(sums[fit], [1, 1 + len(ridge)])
            loss = loss + ridge @ trial_solutions[fit] ** 2 / 2
            gradient = gradient + ridge * trial_solutions[fit]
            loss_tolerance = tolerance * max(loss, 1.0)
            if loss > best_loss[fit] + loss_tolerance:
                steps[fit] /= 2
                continue
            solutions[fit], best_loss[fit] = trial_solutions[fit], loss
            steps[fit] = np.linalg.lstsq(
                hessian.reshape(len(ridge), -1) + np.diag(ridge), gradient
            )[0]
            if gradient @ steps[fit] <= loss_tolerance:
                unconverged.remove(fit)
        if not unconverged:
            break
    return (solutions - steps).tolist()


def _compute_loss_and_derivatives(
    df: DataFrame, trial_solutions: np.ndarray
) -> np.ndarray:
    """Return the summed log loss, gradient and flattened Hessian at each trial solution, concatenated per fit."""
    num_fits, num_params = trial_solutions.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_fits, 1 + num_params + num_params**2))
        for block in (
            batch.slice(offset, BLOCK_ROWS)
            for batch in batches
            for offset in range(0, len(batch), BLOCK_ROWS)
        ):
            columns = np.array([column.to_numpy() for column in block.columns], float)
            labels = columns[0].copy()
            design = columns[:num_params]
            design[0] = 1
            for total, log_odds, weight in zip(
                sums, trial_solutions @ design, columns[num_params:]
            ):
                softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
                probability = np.exp(log_odds - softplus)
                total[0] += weight @ (softplus - labels * log_odds)
                total[1 : 1 + num_params] += design @ (weight * (probability - labels))
                total[1 + num_params :] += (
                    design * (weight * probability * (1 - probability)) @ design.T
                ).ravel()
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], names=["slot", "part"]
        )

    totals = (
        df.mapInArrow(aggregate_partition, "slot bigint, part double")
        .groupBy("slot")
        .sum("part")
        .collect()
    )
    return np.reshape([total for _, total in sorted(totals)], (num_fits, -1))
