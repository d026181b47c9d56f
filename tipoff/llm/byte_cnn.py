"""A small convolutional network over bytes: filters of several widths, max pooling, softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
BATCH_WINDOWS = 64
PADDING_BYTE = ord(" ")

# Learning rate and decay rates for Adam (Kingma and Ba, 2015).
_STEP_SIZE = 0.02
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999


@dataclass
class ByteCnn:
    """Kernels of shape (width, 256, filters) and a linear layer over their pooled feature maps.

    Bytes are one-hot inputs, so a convolution reduces to a sum of table lookups.
    """

    kernels: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, rng: np.random.Generator) -> ByteCnn:
        """Create a randomly initialised network."""

        def sample(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        kernels = [sample(width, 256, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS]
        return cls(
            kernels,
            sample(len(kernels) * FILTERS_PER_WIDTH, n_classes),
            sample(n_classes),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable arrays, in the same order as ``gradients``."""
        return [*self.kernels, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of a byte matrix."""
        result = np.empty((len(windows), len(self.bias)))
        for start in range(0, len(windows), BATCH_WINDOWS):
            rows = slice(start, start + BATCH_WINDOWS)
            result[rows] = self._classify(_pool(self._responses(windows[rows])))
        return result

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``parameters``."""
        feature_maps = self._responses(windows)
        pooled = _pool(feature_maps)
        rows = np.arange(len(windows))
        error = self._classify(pooled)
        error[rows, labels] -= 1
        error /= len(windows)
        pooled_errors = np.hsplit(
            (error @ self.weights.T) * (pooled > 0), len(self.kernels)
        )
        kernel_gradients = []
        for kernel, feature_map, pooled_error in zip(
            self.kernels, feature_maps, pooled_errors
        ):
            gradient = np.zeros_like(kernel)
            max_positions = feature_map.argmax(axis=0)
            for offset, table in enumerate(gradient):
                input_bytes = windows[rows[:, None], max_positions + offset]
                np.add.at(
                    table, (input_bytes, np.arange(FILTERS_PER_WIDTH)), pooled_error
                )
            kernel_gradients.append(gradient)
        return [*kernel_gradients, pooled.T @ error, error.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (positions, windows, filters) per kernel."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            n_positions = len(by_position) - len(kernel) + 1
            total = kernel[0].take(by_position[:n_positions], axis=0)
            for offset in range(1, len(kernel)):
                total += kernel[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
            feature_maps.append(total)
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        # Unlike a BLAS product, this sum does not depend on which rows share a batch.
        logits = (pooled[:, :, None] * self.weights).sum(
            axis=1, dtype=np.float64
        ) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, n_classes: int, steps: int, seed: int
) -> ByteCnn:
    """Train a network with Adam, truncating about half of each batch to cover short texts."""
    rng = np.random.default_rng(seed)
    network = ByteCnn.random(n_classes, rng)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters]
    width = windows.shape[1]
    for step in range(1, steps + 1):
        rows = rng.integers(len(windows), size=BATCH_WINDOWS)
        lengths = (width ** rng.uniform(0.5, 1.5, (BATCH_WINDOWS, 1))).astype(int)
        batch = np.where(np.arange(width) < lengths, windows[rows], PADDING_BYTE)
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        learning_rate = _STEP_SIZE * bias_correction * (1 - (step - 1) / steps)
        gradients = network.gradients(batch, labels[rows])
        for parameter, gradient, (mean, mean_square) in zip(
            network.parameters, gradients, moments
        ):
            mean += (1 - _MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - _SQUARE_DECAY) * (gradient**2 - mean_square)
            parameter -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)
    return network


def _pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]).clip(
        min=0
    )
