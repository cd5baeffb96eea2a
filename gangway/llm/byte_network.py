"""Byte-level CNN classifier: embedding, multi-width convolution, max pooling and softmax."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gangway.llm.adam import minimise

FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

WINDOW_BYTES = 128
# Windows overlap so that the widest filter covers every byte n-gram once.
WINDOW_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1

# Token ID used to pad a window past the end of its text.
PADDING = 256

# Small enough for all filter activations to fit in the CPU cache.
_WINDOWS_PER_PASS = 16
_WINDOWS_PER_STEP = 64


class ByteNetwork:
    """A byte-level CNN with randomly initialised weights. Each input window is a row of ``WINDOW_BYTES`` tokens."""

    def __init__(self, classes: int, filters_per_width: int, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        # All filters share one weight matrix, with narrower filters masked to zero beyond their width.
        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        self._reach = (
            np.repeat(np.arange(max(FILTER_WIDTHS)), EMBEDDING_SIZE)[:, None] < widths
        )

        def init_weights(*shape: int) -> np.ndarray:
            return self._random.standard_normal(shape, np.float32)

        self.embedding = 0.5 * init_weights(PADDING + 1, EMBEDDING_SIZE)
        self.filters = 0.2 * init_weights(*self._reach.shape) * self._reach
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = 0.1 * init_weights(len(widths), classes)
        self.output_bias = np.zeros(classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as :meth:`gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimise cross-entropy on random mini-batches. Some windows are truncated to simulate short texts."""

        def compute_batch_gradients() -> list[np.ndarray]:
            batch = self._random.integers(len(windows), size=_WINDOWS_PER_STEP)
            lengths = self._random.integers(
                4, 2 * WINDOW_BYTES, size=(_WINDOWS_PER_STEP, 1)
            )
            return self.gradients(
                np.where(np.arange(WINDOW_BYTES) < lengths, windows[batch], PADDING),
                labels[batch],
            )

        minimise(self.parameters, compute_batch_gradients, steps, rate=0.02)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            pooled[batch] = self._convolve(windows[batch])[2].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the :attr:`parameters`."""
        tokens, inputs, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(activations, max_indices, axis=0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        grad_activations = np.zeros_like(activations)
        np.put_along_axis(grad_activations, max_indices, grad_hidden[None], axis=0)
        grad_activations = grad_activations.reshape(len(inputs), -1)
        grad_inputs = (grad_activations @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        grad_embedding = np.stack(
            [np.bincount(tokens.ravel(), col, PADDING + 1) for col in grad_inputs.T],
            axis=1,
        )
        grad_filters = inputs.T @ grad_activations * self._reach
        return [
            grad_embedding,
            grad_filters,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token n-grams, their embeddings, and the activations indexed by (position, window, filter)."""
        tokens = sliding_window_view(windows.T, max(FILTER_WIDTHS), axis=0).astype(
            np.intp, order="C"
        )
        inputs = self.embedding.take(tokens, axis=0).reshape(-1, len(self.filters))
        return (
            tokens,
            inputs,
            (inputs @ self.filters).reshape(WINDOW_STRIDE, len(windows), -1),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
