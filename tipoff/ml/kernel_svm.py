"""A support vector classifier with an approximate RBF kernel and calibrated probabilities.

An exact kernel SVM compares all pairs of rows. Here each row is mapped to random Fourier
features, whose dot products approximate the kernel (Rahimi and Recht, 2007). A linear SVM is
fitted on those features and calibrated with Platt scaling (Platt, 1999). The mapped features are
many times larger than the input, so they are recomputed on each pass instead of cached.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.logistic import fit_logistic_coefficients
from tipoff.ml.moments import class_moments
from tipoff.ml.row_sets import all_rows
from tipoff.ml.stages import LogOdds, MatrixModel, Stage, param

# The hinge loss is smoothed over this distance on either side of the margin.
SMOOTHING = 0.1
# Convergence threshold on the estimated remaining decrease in mean loss.
LOSS_TOLERANCE = 1e-5
MAX_PASSES = 500
# Angles are processed in chunks of these sizes to keep them in the CPU cache.
ANGLES_PER_PRODUCT = 1 << 18
ANGLES_PER_STEP = 1 << 14

# Approximates cos(2 * pi * t) for |t| <= 0.5 as a polynomial in t**2, highest power first.
_COSINE_POLYNOMIAL = (
    Chebyshev.interpolate(
        lambda square: np.cos(math.tau * np.sqrt(square)), 10, [0, 0.25]
    )
    .convert(kind=Polynomial)
    .coef[::-1]
)


class FourierMap:
    """Random Fourier features whose dot products approximate ``exp(-gamma * squared distance)``."""

    def __init__(self, centre: np.ndarray, components: int, gamma: float, seed: int):
        # RandomState is stable across NumPy versions, so a saved model only needs to store the seed.
        rng = np.random.RandomState(seed % 2**32)
        self.centre = np.asarray(centre)
        self.scale = math.sqrt(2 * gamma)
        self.frequencies = rng.normal(size=(len(centre), components)).astype(np.float32)
        self.phases = rng.uniform(0, 2 * math.pi, components).astype(np.float32)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        mapped = ((features - self.centre) * self.scale).astype(
            np.float32
        ) @ self.frequencies
        mapped += self.phases
        np.cos(mapped, out=mapped)
        mapped *= math.sqrt(2 / len(self.phases))
        return mapped

    def margins(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute SVM margins in double precision. The last weight is the intercept."""
        augmented = np.column_stack(
            [(features - self.centre) * self.scale, np.ones(len(features))]
        )
        projection = np.vstack([self.frequencies, self.phases], dtype=float) / math.tau
        chunks = np.array_split(
            augmented, len(augmented) * len(self.phases) // ANGLES_PER_PRODUCT + 1
        )
        sums = np.concatenate(
            [_cos_in_place(chunk @ projection) @ weights[:-1] for chunk in chunks]
        )
        return math.sqrt(2 / len(self.phases)) * sums + weights[-1]


class KernelSVCModel(MatrixModel, HasSeed):
    """Scores rows by applying a sigmoid to their calibrated margins."""

    centre = param("centre", "mean of the training rows")
    gamma = param("gamma", "width parameter of the radial kernel")
    weights = param(
        "weights", "log odds per unit of each Fourier feature, then the intercept"
    )

    def _log_odds(self) -> LogOdds:
        weights = np.array(self["weights"])
        feature_map = FourierMap(
            self["centre"], len(weights) - 1, self["gamma"], self.getSeed()
        )
        return lambda features: feature_map.margins(features, weights)


class KernelSVC(Stage, HasSeed, Estimator):
    """Minimises ``C`` times the summed hinge loss plus half the squared norm of the weights.

    The kernel's gamma is 1 / (number of features x variance of all training values).
    """

    components = param("components", "number of random Fourier features")
    strength = param(
        "strength", "C, the weight of the summed hinge loss against the penalty"
    )
    defaults = {"components": 2_048, "strength": 1.0, "seed": 0}

    def _fit(self, dataset: DataFrame) -> KernelSVCModel:
        with CachedBlocks(dataset, self.getFeaturesCol(), self.getLabelCol()) as blocks:
            moments = class_moments(blocks, [all_rows])[0].overall
            variance = (
                np.diag(moments.scatter).mean() / moments.count + moments.mean.var()
            )
            gamma = float(1 / (blocks.width * variance)) if variance else 1.0
            feature_map = FourierMap(
                moments.mean, self["components"], gamma, self.getSeed()
            )
            svm_weights = _HingeProblem(blocks, feature_map).solve(self["strength"])
            weights = _calibrate_weights(blocks, feature_map, svm_weights)
        model = KernelSVCModel(
            centre=moments.mean.tolist(), gamma=gamma, weights=weights.tolist()
        )
        return self._copyValues(model)


class _HingeProblem:
    """L-BFGS solver that initialises the Hessian from the mapped features' second moments."""

    def __init__(self, blocks: CachedBlocks, feature_map: FourierMap):
        def compute_gram_matrix(block: Block) -> np.ndarray:
            mapped = np.pad(
                feature_map(block.features), ((0, 0), (0, 1)), constant_values=1
            )
            return mapped.T @ mapped

        self.blocks, self.mapping = blocks, feature_map
        self.moments = blocks.total(compute_gram_matrix) / np.float64(blocks.count)

    def solve(self, strength: float) -> np.ndarray:
        """Return the fitted SVM weights for one value of ``C``."""
        weights = np.zeros(len(self.moments))
        penalty = np.append(
            np.full(len(weights) - 1, 1 / (strength * self.blocks.count)), 0
        )
        # The diagonal jitter outweighs rounding error in the single-precision moments.
        # OpenBLAS can deadlock if a plain inverse is its first threaded call after a fork.
        inv_cholesky = np.linalg.inv(
            np.linalg.cholesky(self.moments / 2 + np.diag(penalty + 1e-6))
        )
        inv_hessian = inv_cholesky.T @ inv_cholesky
        loss, gradient = self._measure(weights, penalty)
        history: list[tuple[np.ndarray, np.ndarray]] = []
        step = -inv_hessian @ gradient
        for _ in range(MAX_PASSES):
            if -step @ gradient < 2 * LOSS_TOLERANCE:
                break
            new_loss, new_gradient = self._measure(weights + step, penalty)
            if new_loss > loss:
                step = step / 4
                continue
            if step @ (new_gradient - gradient) > 0:
                history.append((step, new_gradient - gradient))
            weights = weights + step
            loss = new_loss
            gradient = new_gradient
            step = -_apply_inverse_curvature(gradient, history, inv_hessian)
        return weights

    def _measure(
        self, weights: np.ndarray, penalty: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the regularised mean loss and its gradient in one pass."""
        feature_map = self.mapping
        weights_f32 = weights.astype(np.float32)

        def compute_loss_and_gradient(block: Block) -> tuple[float, np.ndarray]:
            mapped = feature_map(block.features)
            sign = 2.0 * block.labels - 1
            violation = 1 - sign * (mapped @ weights_f32[:-1] + weights_f32[-1])
            derivative = np.clip((violation + SMOOTHING) / (2 * SMOOTHING), 0, 1)
            gradient = np.append(
                (-sign * derivative).astype(np.float32) @ mapped, -sign @ derivative
            )
            return derivative @ (violation + SMOOTHING * (1 - derivative)), gradient

        loss, gradient = (
            total / self.blocks.count
            for total in self.blocks.total(compute_loss_and_gradient)
        )
        return loss + penalty @ weights**2 / 2, gradient + penalty * weights


def _cos_in_place(turns: np.ndarray) -> np.ndarray:
    """Overwrite angles, given in turns, with their cosines, accurate to within 1e-14.

    In double precision ``np.cos`` is not SIMD-vectorised, whereas addition and multiplication are.
    """
    values = turns.ravel()
    for start in range(0, len(values), ANGLES_PER_STEP):
        chunk = values[start : start + ANGLES_PER_STEP]
        chunk -= np.rint(chunk)
        squares = np.square(chunk)
        np.multiply(squares, _COSINE_POLYNOMIAL[0], out=chunk)
        for coefficient in _COSINE_POLYNOMIAL[1:-1]:
            chunk += coefficient
            chunk *= squares
        chunk += _COSINE_POLYNOMIAL[-1]
    return values.reshape(turns.shape)


def _apply_inverse_curvature(
    vector: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
    initial_inv_hessian: np.ndarray,
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over past steps and gradient changes (Nocedal, 1980)."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    vector = initial_inv_hessian @ vector
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector += (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
    return vector


def _calibrate_weights(
    blocks: CachedBlocks, feature_map: FourierMap, weights: np.ndarray
) -> np.ndarray:
    """Apply Platt scaling to ``weights`` so that margins become log odds."""

    def compute_margins(block: Block) -> Block:
        return block._replace(
            features=feature_map.margins(block.features, weights)[:, None]
        )

    with blocks.mapped(compute_margins) as margin_blocks:
        (calibrator,) = fit_logistic_coefficients(margin_blocks, [all_rows])
    intercept, log_odds_at_one = calibrator.log_odds(np.array([[0.0], [1.0]]))[0]
    return (log_odds_at_one - intercept) * weights + np.append(
        np.zeros(len(weights) - 1), intercept
    )
