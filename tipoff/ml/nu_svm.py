"""The nu support-vector classifier (Schölkopf et al., 2000) on a basis that grows with the data.

To leave only a fraction nu of noisy rows inside its margin, an SVM has to fit some of the noise,
which no fixed number of features can do on a large table. The RBF kernel is therefore exact
within small *groups* of nearby rows, and a Nyström approximation between them (Snelson and
Ghahramani, 2007). Given the shared weights, the intercept and the margin width, each group's
multipliers form a small independent subproblem. One pass solves all of them and yields a Newton
step for the shared parameters. Bounds are enforced by a log barrier that decays as the fit converges.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.arrays import literal_array
from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.clustering import (
    k_means,
    nearest_cell,
    occupied_cells,
    squared_distances,
)
from tipoff.ml.hashing import uniform
from tipoff.ml.parcels import (
    PACKED_RECORDS_SCHEMA,
    unpack_records,
    make_records,
    cogroup_with_model,
)
from tipoff.ml.shards import Shards
from tipoff.ml.stages import (
    HasIdCol,
    LabelError,
    Stage,
    TableModel,
    sigmoid_array,
    count_labels,
    param,
    require_labels,
    sigmoid,
)
from tipoff.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Every task holds all centroids, so their number is capped; large cells are split into groups.
MIN_CELLS, MAX_CELLS = 4, 4_096
# A row counts as on the margin if it is within this fraction of the margin width from it.
MARGIN_TOLERANCE = 1e-3
# The barrier weight decays from its initial value to a small fraction of the margin width.
FIRST_BARRIER = 1e-2
BARRIER_SHRINKAGE = 40
BARRIER_SHARE = 2e-6
LEAST_BARRIER = 1e-9
# Jitter added to the kernel diagonal to absorb rounding error in the Nyström approximation.
NUGGET = 1e-7
MAX_STEPS = 200
SCORED_ROWS_PER_TASK = 16_384


class GroupedKernel:
    """The kernel ``exp(-squared distance)``: exact within a group, landmark-based across groups."""

    def __init__(
        self, landmarks: np.ndarray, centroids: np.ndarray, cell_groups: np.ndarray
    ):
        self.landmarks = landmarks
        self.centroids = centroids
        self.cell_groups = cell_groups
        eigvals, eigvecs = np.linalg.eigh(_rbf_kernel(landmarks, landmarks))
        significant = eigvals > 1e-8 * eigvals[-1]
        self._whitening = (
            eigvecs[:, significant]
            / np.sqrt(eigvals[significant])
            @ eigvecs[:, significant].T
        )

    def group_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a group in its nearest cell, hashing its values to choose one."""
        cell_ids = nearest_cell(points, self.centroids)
        group_offsets = np.cumsum(self.cell_groups) - self.cell_groups
        hashes = uniform(*_float_bits(points).T)
        return group_offsets[cell_ids] + (hashes * self.cell_groups[cell_ids]).astype(
            np.int64
        )

    def shared(self, points: np.ndarray) -> np.ndarray:
        """Compute Nyström features, whose dot products give the kernel between groups."""
        return _rbf_kernel(points, self.landmarks) @ self._whitening

    def outputs(
        self, points: np.ndarray, weights: np.ndarray, support_vectors: np.ndarray
    ) -> np.ndarray:
        """Compute a group's decision values from shared ``weights`` and its ``support_vectors``."""
        shared_weights, local_term = weights[:-1], 0
        if len(support_vectors):
            shared_weights = shared_weights - support_vectors["weight"] @ self.shared(
                support_vectors["x"]
            )
            local_term = (
                _rbf_kernel(points, support_vectors["x"]) @ support_vectors["weight"]
            )
        return self.shared(points) @ shared_weights + weights[-1] + local_term


class NuSVCModel(TableModel):
    """Scores rows by a sigmoid of their margin. ``table`` holds each group's support vectors."""

    centre = param("centre", "mean of the training rows")
    gamma = param("gamma", "width parameter of the radial kernel")
    kernel = param(
        "kernel", "landmarks, centroids, and the number of groups in each cell"
    )
    weights = param("weights", "weight of each Nyström feature, then the intercept")
    calibration = param(
        "calibration", "log odds per unit of margin, and at a margin of 0"
    )
    insideShare = param(
        "insideShare", "share of the training rows strictly inside the margin"
    )
    onMarginShare = param("onMarginShare", "share of the training rows on the margin")

    def margins(self, dataset: DataFrame) -> DataFrame:
        """Return each row's ``id`` and ``margin``, which is 1 or -1 on the margin boundaries."""
        kernel = GroupedKernel(*map(np.array, self["kernel"]))
        weights = np.array(self["weights"])
        width = len(self["centre"])
        dtype = np.dtype([("id", "i8"), ("x", "f4", (width,))])

        def route(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            rows = make_records(dtype, id=block.keys, x=block.features)
            yield kernel.group_of(block.features), rows

        def score_group(
            _: int, packed_vectors: pa.Table, packed_rows: pa.Table
        ) -> dict[str, np.ndarray]:
            rows = unpack_records(packed_rows, dtype)
            vectors = unpack_records(packed_vectors, _support_vector_dtype(width))
            return {
                "id": rows["id"].copy(),
                "margin": kernel.outputs(rows["x"], weights, vectors),
            }

        points = _points(self.getFeaturesCol(), self["centre"], self["gamma"])
        with CachedBlocks(dataset, points, key=self["idCol"]) as blocks:
            return materialize(
                cogroup_with_model(
                    blocks,
                    self.table,
                    host_count=kernel.cell_groups.sum(),
                    route=route,
                    meet=score_group,
                    schema="id bigint, margin double",
                    visitors_per_task=SCORED_ROWS_PER_TASK,
                )
            )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slope, intercept = self["calibration"]
        probabilities_df = self.margins(dataset).select(
            "id", sigmoid(slope * F.col("margin") + intercept)
        )
        return self._join_probability(dataset, probabilities_df)


class NuSVC(Stage, HasIdCol, HasSeed, Estimator):
    """Minimises hinge loss plus half the squared weights, minus ``nu`` margin widths per row.

    At most a fraction ``nu`` of the rows then lies strictly inside the margin, and at least that
    fraction inside or on it. The kernel's gamma is 1 / (number of features x variance of all
    training values). If the kernel can barely separate the classes, no margin satisfies ``nu``;
    the narrowest margin is then used and a warning is logged.
    """

    nu = param("nu", "bound on the shares of rows inside, and inside or on, the margin")
    landmarks = param("landmarks", "number of Nyström features")
    rowsPerCell = param(
        "rowsPerCell", "number of training rows that a cell is meant to hold"
    )
    defaults = {"nu": 0.5, "landmarks": 128, "rowsPerCell": 128, "seed": 0}

    def _fit(self, dataset: DataFrame) -> NuSVCModel:
        nu = self["nu"]
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        require_labels(label_counts := count_labels(dataset, label_col))
        if nu * (count := sum(label_counts)) > 2 * min(label_counts):
            raise LabelError(f"nu = {nu} exceeds twice the share of the rarer label")
        summary = Summarizer.metrics("mean", "variance").summary(F.col(features_col))
        centre, variances = (
            vector.toArray() for vector in dataset.select(summary).first()[0]
        )
        variance = variances.mean() * (count - 1) / count + centre.var()
        gamma = float(1 / (len(centre) * variance)) if variance else 1.0

        # Collapse duplicates into one row weighted by their count, so every group fits in a task.
        points = _points(features_col, centre.tolist(), gamma).alias("x")
        distinct_df = materialize(dataset.groupBy(points, label_col).count())
        with CachedBlocks(
            distinct_df.withColumn("key", F.xxhash64("x")), F.col("x"), key="key"
        ) as blocks:
            kernel = self._kernel(blocks)
        with CachedBlocks(distinct_df, F.col("x"), label_col, "count") as blocks:
            groups = Shards(
                blocks, partial(_group_of, kernel), int(kernel.cell_groups.sum())
            )
        with groups:
            solution = _solve(groups, kernel, nu * count, count)
            with groups.carrying(solution.settle) as (fitted_groups, _):
                table = materialize(
                    fitted_groups.to_table(
                        partial(_stored, kernel), PACKED_RECORDS_SCHEMA
                    )
                )
                inside_share, on_margin_share = (
                    fitted_groups.total(_count_margin_rows) / count
                ).tolist()
                calibration = _fit_platt_scaling(fitted_groups, label_counts)
        if not inside_share - 0.01 <= nu <= inside_share + on_margin_share + 0.01:
            logger.warning(
                "No margin meets nu = %s: %.3f inside, %.3f on",
                nu,
                inside_share,
                on_margin_share,
            )
        model = NuSVCModel(
            table,
            centre=centre.tolist(),
            gamma=gamma,
            kernel=[
                x.tolist()
                for x in (kernel.landmarks, kernel.centroids, kernel.cell_groups)
            ],
            weights=(solution.point[:-1] / solution.unit).tolist(),
            calibration=calibration.tolist(),
            insideShare=inside_share,
            onMarginShare=on_margin_share,
        )
        return self._copyValues(model)

    def _kernel(self, blocks: CachedBlocks) -> GroupedKernel:
        rows_per_cell = self["rowsPerCell"]
        seed = self.getSeed()
        num_cells = min(
            max(math.ceil(blocks.count / rows_per_cell), MIN_CELLS), MAX_CELLS
        )
        centroids, cell_sizes = occupied_cells(blocks, num_cells, seed, slice(None))
        landmarks = k_means(blocks, self["landmarks"], seed, slice(None))
        return GroupedKernel(
            landmarks, centroids, -(-cell_sizes // (2 * rows_per_cell))
        )


class _SolverState(NamedTuple):
    """The iterate ``point`` (shared weights, intercept, margin width) and the ``barrier`` weight.

    Each input block is one group, whose keys hold the duplicate count of each row.
    """

    kernel: GroupedKernel
    point: np.ndarray
    barrier: float

    @property
    def unit(self) -> float:
        """The margin width, used to normalise the fitted model."""
        return max(self.point[-1], self.barrier)

    def derivatives(self, group: Block) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a group's contribution to the objective, gradient and Hessian at ``point``."""
        design, residual = self._problem(group)
        violations = -design @ self.point
        (alpha, upper_slack), dual_hessian = _solve_multipliers(
            residual, violations, group.keys, self.barrier
        )
        objective = alpha @ (violations - residual @ alpha / 2)
        objective += self.barrier * np.log(alpha * upper_slack).sum()
        return (
            objective,
            -alpha @ design,
            design.T @ np.linalg.solve(dual_hessian, design),
        )

    def settle(self, group: Block) -> Block:
        """Return the group with each row's dual coefficient and margin appended as features."""
        design, residual = self._problem(group)
        (alpha, _), _ = _solve_multipliers(
            residual, -design @ self.point, group.keys, self.barrier
        )
        dual_coefs = alpha * (2 * group.labels - 1) / self.unit
        points = group.features
        support_vectors = make_records(
            _support_vector_dtype(points.shape[1]), weight=dual_coefs, x=points
        )
        margins = self.kernel.outputs(
            points, self.point[:-1] / self.unit, support_vectors
        )
        return group._replace(features=np.column_stack([points, dual_coefs, margins]))

    def _problem(self, group: Block) -> tuple[np.ndarray, np.ndarray]:
        """Build the margin constraints' design matrix and the kernel approximation's residual."""
        signs = 2.0 * group.labels - 1
        shared_features = self.kernel.shared(group.features)
        design = np.column_stack(
            [signs[:, None] * shared_features, signs, -np.ones(len(signs))]
        )
        residual = (
            _rbf_kernel(group.features, group.features)
            - shared_features @ shared_features.T
        )
        return design, residual * np.outer(signs, signs) + NUGGET * np.eye(len(signs))


def _solve(
    groups: Shards, kernel: GroupedKernel, total_weight: float, count: int
) -> _SolverState:
    """Run damped Newton steps to find the solution whose multipliers sum to ``total_weight``."""
    penalty_mask = np.append(np.ones(len(kernel.landmarks)), [0, 0])
    point, step = np.zeros((2, len(penalty_mask)))
    point[-1], barrier, best_objective = 10 * FIRST_BARRIER, FIRST_BARRIER, np.inf
    for _ in range(MAX_STEPS):
        trial = point - step
        objective, gradient, hessian = groups.total(
            _SolverState(kernel, trial, barrier).derivatives
        )
        objective += penalty_mask @ trial**2 / 2 - total_weight * trial[-1]
        if objective > best_objective:
            step = step / 4
            continue
        point = trial
        best_objective = objective
        gradient = gradient + penalty_mask * trial
        gradient[-1] -= total_weight
        step = np.linalg.solve(hessian + np.diag(penalty_mask), gradient)
        if gradient @ step < 0.003 * count * barrier:
            if barrier <= max(BARRIER_SHARE * point[-1], LEAST_BARRIER):
                break
            barrier = barrier / BARRIER_SHRINKAGE
            best_objective = np.inf
    return _SolverState(kernel, point, barrier)


def _solve_multipliers(
    kernel: np.ndarray, violations: np.ndarray, bounds: np.ndarray, barrier: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``a K a / 2 - a violations`` subject to ``0 < a < bounds``, by a primal-dual method.

    Returns ``a`` stacked with ``bounds - a``, and the Hessian at ``a`` including the barrier term.
    """
    slack = np.array([bounds, bounds]) / 2
    signs = np.array([[1], [-1]])
    gradient = kernel @ slack[0] - violations
    duals = np.maximum(signs * gradient, 0) + np.abs(gradient).mean() + barrier
    step_size = 0.7
    for _ in range(MAX_STEPS):
        hessian = kernel + np.diag((duals / slack).sum(axis=0))
        complementarity = slack * duals
        if np.abs(complementarity / barrier - 1).max() < 1e-3:
            break
        target_gap = max(
            complementarity.mean() * max((1 - step_size) ** 2, 0.02), barrier
        )
        rhs = (
            violations - kernel @ slack[0] + target_gap * (1 / slack[0] - 1 / slack[1])
        )
        slack_step = signs * np.linalg.solve(hessian, rhs)
        dual_step = (target_gap - duals * slack_step) / slack - duals
        step_size = 0.995 / max(
            0.995, (-slack_step / slack).max(), (-dual_step / duals).max()
        )
        slack = slack + step_size * slack_step
        duals = duals + step_size * dual_step
    return slack, hessian


def _fit_platt_scaling(
    fitted_groups: Shards, label_counts: tuple[int, int]
) -> np.ndarray:
    """Fit a linear map from margins to log odds, using smoothed labels (Platt, 1999)."""
    targets = np.array([1 / (label_counts[0] + 2), 1 - 1 / (label_counts[1] + 2)])

    def compute_derivatives(
        coefs: np.ndarray, group: Block
    ) -> tuple[np.ndarray, np.ndarray]:
        design = np.array([group.features[:, -1], np.ones(len(group.keys))])
        probabilities = sigmoid_array(coefs @ design)
        weighted_design = design * group.keys
        gradient = weighted_design @ (probabilities - targets[group.labels])
        return (
            gradient,
            weighted_design * (probabilities * (1 - probabilities)) @ design.T,
        )

    coefs = np.zeros(2)
    for _ in range(MAX_STEPS):
        gradient, hessian = fitted_groups.total(partial(compute_derivatives, coefs))
        coefs = coefs - (step := np.linalg.lstsq(hessian, gradient)[0])
        if gradient @ step < 1e-8 * sum(label_counts):
            break
    return coefs


def _count_margin_rows(group: Block) -> np.ndarray:
    margin_excess = group.features[:, -1] * (2 * group.labels - 1) - 1
    return (
        np.array(
            [
                margin_excess < -MARGIN_TOLERANCE,
                np.abs(margin_excess) <= MARGIN_TOLERANCE,
            ]
        )
        @ group.keys
    )


def _stored(kernel: GroupedKernel, group: Block) -> tuple[int, bytes]:
    points = group.features[:, :-2]
    support_vectors = make_records(
        _support_vector_dtype(points.shape[1]), weight=group.features[:, -2], x=points
    )
    return int(np.bincount(kernel.group_of(points)).argmax()), support_vectors.tobytes()


def _group_of(kernel: GroupedKernel, block: Block) -> np.ndarray:
    return kernel.group_of(block.features)


def _points(features: str, centre: list[float], gamma: float) -> Column:
    """Centre and scale features for the kernel, rounding so low-order bits cannot change a group."""
    origin = literal_array(centre)
    scale = math.sqrt(gamma)
    scaled = F.transform(
        vector_to_array(features), lambda value, i: (value - origin[i]) * scale
    )
    return scaled.cast("array<float>").cast("array<double>")


def _support_vector_dtype(width: int) -> np.dtype:
    return np.dtype([("weight", "f8"), ("x", "f8", (width,))])


def _float_bits(points: np.ndarray) -> np.ndarray:
    return (points + 0.0).view(np.int64)


def _rbf_kernel(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.exp(-squared_distances(points, other_points))
