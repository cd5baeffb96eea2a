"""A linear-chain conditional random field with two labels: bad (0) and good (1).

Sequences are processed in batches: their items are the rows of a single feature matrix, and ``lengths`` gives the
number of consecutive rows (at least one) in each sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gangway.llm.adam import minimise
from gangway.llm.arrays import counts_to_offsets

_MAX_LOG_ODDS = 30


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights + bias`` per good item and ``transitions[a, b]`` per label transition."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
        steps: int = 150,
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood minus ``l2_penalty`` times half the squared parameter norm.

        With no training data, all parameters are 0 and every marginal is 0.5.
        """
        model = cls(np.zeros(features.shape[1]), np.zeros(()), np.zeros((2, 2)))
        if not len(labels):
            return model
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.05)
        scaled = (features - mean) / std
        successor_indices = np.delete(
            np.arange(len(labels)), counts_to_offsets(lengths)[:-1]
        )
        observed_transitions = np.bincount(
            2 * labels[successor_indices - 1] + labels[successor_indices], minlength=4
        ).reshape(2, 2)
        parameters = [model.weights, model.bias, model.transitions]

        def compute_gradients() -> list[np.ndarray]:
            marginals, expected_transitions = model.posterior(scaled, lengths)
            error = marginals - labels
            loss_gradients = [
                error.astype(scaled.dtype) @ scaled,
                error.sum(),
                expected_transitions - observed_transitions,
            ]
            return [
                (gradient + l2_penalty * parameter) / len(labels)
                for gradient, parameter in zip(loss_gradients, parameters)
            ]

        minimise(parameters, compute_gradients, steps, rate=0.1)
        return cls(
            model.weights / std,
            model.bias - model.weights @ (mean / std),
            model.transitions,
        )

    def posterior(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return each item's probability of being good and the expected transition counts."""
        log_odds = features @ self.weights.astype(features.dtype) + self.bias
        emission = np.stack(
            [
                np.ones(len(features)),
                np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
            ]
        )
        # potentials[a, b, i] is the weight of item i having label b after label a. A sequence's first item ignores a.
        potentials = np.exp(self.transitions)[:, :, None] * emission
        starts = counts_to_offsets(lengths)[:-1]
        potentials[:, :, starts] = emission[:, starts]

        forward = _running_products(potentials, lengths.max()).sum(axis=0)
        suffix_products = _running_products(
            potentials.transpose(1, 0, 2)[:, :, ::-1], lengths.max()
        ).sum(axis=0)[:, ::-1]
        backward = np.append(suffix_products[:, 1:], np.ones((2, 1)), axis=1)

        label_scores = forward * backward
        transition_scores = np.delete(
            np.roll(forward, 1, axis=1)[:, None] * potentials * backward, starts, axis=2
        )
        return label_scores[1] / label_scores.sum(axis=0), (
            transition_scores / transition_scores.sum(axis=(0, 1))
        ).sum(axis=2)


def _running_products(matrices: np.ndarray, min_span: int) -> np.ndarray:
    """For each 2 x 2 matrix, return the product of the last ``min_span`` or more up to it, normalised to sum to 1.

    This is a prefix scan that doubles the span on each pass, so a million-item sequence takes twenty passes. Crossing
    into an earlier sequence only rescales a product, because the first matrix of a sequence has identical rows.
    """
    products, span = matrices.copy(), 1
    while span < min_span:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products
