"""Batched training of L2-regularised logistic regression models.

Each model minimises ``C`` times the summed log loss plus half the squared weights. Collinear
features make this ill-conditioned: MLlib's quasi-Newton solver needs thousands of passes to
converge, one model at a time. Newton's method needs about seven, and each pass is shared by every
fold, strength and candidate feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasStandardization
from pyspark.sql import DataFrame

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.linear import LinearModel, LinearCoefficients
from tipoff.ml.moments import Scaling, class_moments
from tipoff.ml.row_sets import RowSet, StratifiedRowSet, all_rows
from tipoff.ml.shards import Shards
from tipoff.ml.stages import Stage, param
from tipoff.operators.splits import NUM_FOLDS, LABEL_ORDINAL, fold_start

# The ten values of C that cross-validation chooses from, 1e-4 to 1e4.
STRENGTH_GRID = tuple(10 ** (-4 + 8 * index / 9) for index in range(10))
# Convergence threshold on the estimated remaining change in a typical row's log odds.
TOLERANCE = 1e-9
MAX_PASSES = 2_000
# On a warm start, the first pass's Hessians are used for this many passes.
WARM_PASSES = 3
# Candidates that have not converged after this many passes each get their own Hessian.
SHARED_PASSES = 15

_FACTORS_PER_LOG = 128
_MAX_LOG_ODDS = 700
# Strengths share a Hessian if the relative difference in their per-row curvatures is below this.
_HESSIAN_REUSE_TOLERANCE = 2e-3

Rows = CachedBlocks | Shards | Block


class _CandidateHessians(NamedTuple):
    """Per-candidate Hessians of the log loss, which differ only in their last row and column."""

    corner: np.ndarray
    border: np.ndarray
    own: np.ndarray

    def part(
        self, set_indices: np.ndarray, model_indices: tuple[np.ndarray, ...]
    ) -> _CandidateHessians:
        return _CandidateHessians(
            self.corner[set_indices],
            self.border[model_indices],
            self.own[model_indices],
        )

    def solve(self, gradient: np.ndarray, ridge: np.ndarray) -> np.ndarray:
        """Compute Newton steps by block elimination, sharing one solve across all candidates."""
        shared_hessian = self.corner + ridge[..., None] * np.diag(
            np.arange(self.corner.shape[-1]) > 0
        )
        rhs = np.concatenate([gradient[..., :-1], self.border], axis=-2)
        base_step, coupling = np.split(
            np.linalg.solve(shared_hessian, rhs.mT).mT, 2, axis=-2
        )
        schur_complement = (
            np.maximum(self.own - np.vecdot(self.border, coupling), 0) + ridge
        )
        candidate_step = (
            (gradient[..., -1] - np.vecdot(self.border, base_step)) / schur_complement
        )[..., None]
        return np.concatenate(
            [base_step - coupling * candidate_step, candidate_step], axis=-1
        )


@dataclass(frozen=True)
class LogisticGrid:
    """A grid with one model for each row set, strength ``C`` and candidate feature.

    A model uses the ``shared`` features and one of the ``candidates``. Its coefficients are the
    intercept, the shared weights and the candidate's weight. Coefficient arrays have the axes
    (row set, strength, candidate, coefficient).
    """

    row_sets: Sequence[RowSet]
    scalings: Sequence[Scaling]
    strengths: Sequence[float]
    shared: Sequence[int]
    candidates: Sequence[int]

    @classmethod
    def on_all_features(
        cls,
        row_sets: Sequence[RowSet],
        scalings: Sequence[Scaling],
        strengths: Sequence[float] = (1.0,),
    ) -> LogisticGrid:
        """Build a grid that uses every feature, treating the last as the only candidate."""
        *shared, last = range(len(scalings[0].mean))
        return cls(row_sets, scalings, strengths, shared, [last])

    def fit(
        self,
        rows: Rows,
        initial_coefs: np.ndarray | None = None,
        tolerance: float = TOLERANCE,
        first_curvature: _CandidateHessians | None = None,
    ) -> LogisticFits:
        """Fit with damped Newton steps, skipping row sets and candidates once they converge.

        ``initial_coefs`` holds either an intercept and shared weights for each row set and
        strength, or the coefficients of an earlier fit of this grid, whose ``first_curvature``
        can then be reused.
        """
        shape = (len(self.row_sets), len(self.strengths), len(self.candidates))
        coefs = np.zeros((*shape, len(self.shared) + 2))
        if initial_coefs is not None and initial_coefs.ndim == coefs.ndim:
            coefs[...] = initial_coefs
        elif initial_coefs is not None:
            coefs[..., :-1] = initial_coefs[:, :, None, :]
        step = np.zeros_like(coefs)
        best_loss = np.full(shape, np.inf)
        prev_step_norm = np.zeros(shape)
        unconverged = np.ones(shape, bool)

        for iteration in range(MAX_PASSES):
            candidate_indices = np.flatnonzero(unconverged.any(axis=(0, 1)))
            if not len(candidate_indices):
                return LogisticFits(self, coefs - step, first_curvature)
            if iteration >= SHARED_PASSES:
                candidate_indices = candidate_indices[:1]
            set_indices = np.flatnonzero(
                unconverged[:, :, candidate_indices].any(axis=(1, 2))
            )
            active = np.ix_(set_indices, range(len(self.strengths)), candidate_indices)
            reuse_hessians = (
                initial_coefs is not None
                and first_curvature is not None
                and iteration < WARM_PASSES
            )

            trial_coefs = coefs[active] - step[active]
            loss, newton_step, step_norm, hessians = self.part(
                set_indices, candidate_indices
            )._newton(
                rows,
                trial_coefs,
                first_curvature.part(set_indices, active) if reuse_hessians else None,
            )
            first_curvature = first_curvature or hessians
            overshot = loss > best_loss[active] * (1 + 1e-10)
            coefs[active] = np.where(overshot[..., None], coefs[active], trial_coefs)
            step[active] = np.where(overshot[..., None], step[active] / 2, newton_step)
            best_loss[active] = np.where(overshot, best_loss[active], loss)
            # Estimate the next step's norm by assuming it shrinks by the same ratio as this one.
            unconverged[active] = overshot | (
                step_norm**2 > tolerance * np.maximum(step_norm, prev_step_norm[active])
            )
            prev_step_norm[active] = np.where(overshot, 0, step_norm)
        raise ArithmeticError(
            f"Logistic regression did not converge in {MAX_PASSES} passes"
        )

    def part(
        self, set_indices: np.ndarray, candidate_indices: np.ndarray
    ) -> LogisticGrid:
        """Return the subgrid for the given row set and candidate indices."""
        return replace(
            self,
            row_sets=[self.row_sets[index] for index in set_indices],
            scalings=[self.scalings[index] for index in set_indices],
            candidates=[self.candidates[index] for index in candidate_indices],
        )

    def _newton(
        self, rows: Rows, coefs: np.ndarray, cached_hessians: _CandidateHessians | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, _CandidateHessians]:
        """Compute each model's objective, Newton step and step norm at ``coefs`` in one pass.

        Also return the Hessians used, which are computed unless ``cached_hessians`` is given.
        """
        with_hessians = cached_hessians is None
        # Before the first step, a row set's candidates are identical, so send only one copy.
        all_identical = not coefs[..., -1].any() and (coefs == coefs[:, :, :1]).all()
        task_coefs = coefs[:, :, :1].copy() if all_identical else coefs
        set_args = zip(self.row_sets, self.scalings, task_coefs)
        sums = rows.totals(
            [partial(self._derivatives, *args, with_hessians) for args in set_args]
        )
        count, loss, shared_gradient, candidate_gradient, *hessian_blocks = map(
            np.array, zip(*sums)
        )
        hessians = cached_hessians or _CandidateHessians(*hessian_blocks)

        ridge = 1 / np.array(self.strengths)[:, None]
        is_penalised = np.arange(coefs.shape[-1]) > 0
        loss = loss + ridge * (coefs**2 @ is_penalised) / 2
        gradient = ridge[..., None] * coefs * is_penalised
        gradient[..., :-1] += shared_gradient
        gradient[..., -1] += candidate_gradient
        step = hessians.solve(gradient, ridge)
        step_norm = np.sqrt(np.abs(np.vecdot(gradient, step)) / count[:, None, None])
        return loss, step, step_norm, hessians

    def _derivatives(
        self,
        row_set: RowSet,
        scaling: Scaling,
        coefs: np.ndarray,
        with_hessians: bool,
        block: Block,
    ) -> tuple | None:
        """Compute the row count, log loss, gradients and optional Hessians for one row set.

        Gradients are exact. Per-row curvatures are averaged over the candidates, whose models are
        similar; this can slow convergence but does not change the optimum.
        """
        row_indices = np.flatnonzero(row_set(block))
        columns = [*self.shared, *self.candidates]
        if not len(row_indices):
            return None
        # With this sign convention, each row's score is the log odds of the incorrect label.
        sign = 1 - 2.0 * block.labels[row_indices]
        x_signed = np.ones((len(columns) + 1, len(row_indices)))
        for values, column in zip(x_signed[1:], columns):
            np.subtract(
                block.features[row_indices, column], scaling.mean[column], out=values
            )
            values *= scaling.factor[column]
        x_signed *= sign
        x_shared, x_candidates = np.split(x_signed, [len(self.shared) + 1])
        per_strength, (odds, scratch) = [], np.empty((2, coefs.shape[1], len(sign)))
        x_weighted = np.empty_like(x_signed)
        cached_variance = 0
        # Process one strength at a time, in place, to keep the arrays in the CPU cache.
        for strength_coefs in coefs:
            np.matmul(strength_coefs[:, :-1], x_shared, out=odds)
            if strength_coefs[:, -1].any():
                odds += np.multiply(strength_coefs[:, -1:], x_candidates, out=scratch)
            if odds.max() > _MAX_LOG_ODDS:
                np.minimum(odds, _MAX_LOG_ODDS, out=odds)
            np.add(np.exp(odds, out=odds), 1, out=scratch)
            error_prob = np.divide(odds, scratch, out=odds)
            sums = (
                _sum_logs(scratch),
                error_prob @ x_shared.T,
                np.vecdot(error_prob, x_candidates),
            )
            if with_hessians:
                variance = np.divide(error_prob, scratch, out=scratch).mean(axis=0)
                if (
                    np.abs(variance - cached_variance).sum()
                    >= _HESSIAN_REUSE_TOLERANCE * variance.sum()
                ):
                    np.multiply(
                        x_signed, np.sqrt(cached_variance := variance), out=x_weighted
                    )
                    hessians = _compute_hessians(
                        x_weighted[: len(x_shared)], x_weighted[len(x_shared) :]
                    )
                sums += hessians
            per_strength.append(sums)
        return len(sign), *map(np.array, zip(*per_strength))


def _sum_logs(values: np.ndarray) -> np.ndarray:
    """Sum the logs of each row's values (all >= 1), using chunked products to reduce slow log calls."""
    with np.errstate(over="ignore"):
        products = np.multiply.reduceat(
            values, range(0, values.shape[1], _FACTORS_PER_LOG), axis=1
        )
    return np.log(products if np.isfinite(products).all() else values).sum(axis=1)


def _compute_hessians(
    x_shared: np.ndarray, x_candidates: np.ndarray
) -> _CandidateHessians:
    return _CandidateHessians(
        x_shared @ x_shared.T,
        x_candidates @ x_shared.T,
        np.vecdot(x_candidates, x_candidates),
    )


@dataclass(frozen=True)
class LogisticFits:
    """The fitted ``coefficients`` of every model in a ``grid``."""

    grid: LogisticGrid
    coefficients: np.ndarray
    first_curvature: _CandidateHessians

    def refined(self, rows: Rows, candidate_indices: np.ndarray) -> LogisticFits:
        """Refit the models for the given candidates to the full tolerance."""
        set_indices = np.arange(len(self.grid.row_sets))
        model_indices = np.ix_(
            set_indices, range(len(self.grid.strengths)), candidate_indices
        )
        cached_hessians = self.first_curvature.part(set_indices, model_indices)
        grid = self.grid.part(set_indices, candidate_indices)
        return grid.fit(
            rows, self.coefficients[model_indices], first_curvature=cached_hessians
        )

    def rules(
        self, set_index: int, strength: int | np.ndarray = 0
    ) -> LinearCoefficients:
        """Return each candidate's coefficients at a shared or per-candidate strength index."""
        candidate_indices = np.arange(len(self.grid.candidates))
        coefs = self.coefficients[set_index, strength, candidate_indices]
        scaling = self.grid.scalings[set_index]
        weights = np.zeros((len(candidate_indices), len(scaling.mean)))
        weights[:, self.grid.shared] = coefs[:, 1:-1]
        weights[candidate_indices, self.grid.candidates] = coefs[:, -1]
        return LinearCoefficients(scaling, weights, coefs[:, 0])

    def accuracy(self, rows: Rows, test_sets: Sequence[RowSet]) -> np.ndarray:
        """Return the accuracy on ``test_sets[i]`` of each model trained on row set ``i``."""
        shared = list(self.grid.shared)
        candidates = list(self.grid.candidates)

        def count_correct(
            test_set: RowSet, scaling: Scaling, coefs: np.ndarray, block: Block
        ) -> tuple:
            block = block.take(test_set(block))
            scaled = scaling(block.features).T
            log_odds = coefs[..., :1] + coefs[..., 1:-1] @ scaled[shared]
            log_odds += coefs[..., -1:] * scaled[candidates]
            return ((log_odds > 0) == (block.labels == 1)).sum(axis=-1), len(
                block.labels
            )

        set_args = zip(test_sets, self.grid.scalings, self.coefficients)
        sums = rows.totals([partial(count_correct, *args) for args in set_args])
        return np.array([num_correct / count for num_correct, count in sums])


def fit_logistic_coefficients(
    rows: CachedBlocks | Block, row_sets: Sequence[RowSet]
) -> list[LinearCoefficients]:
    """Fit one model per row set with ``C = 1``, using all features standardised on that set."""
    scalings = [moments.overall.scaling() for moments in class_moments(rows, row_sets)]
    fits = LogisticGrid.on_all_features(row_sets, scalings).fit(rows)
    return [fits.rules(index) for index in range(len(row_sets))]


class Logistic(Stage, HasStandardization, Estimator):
    """Logistic regression solved to its unique minimum. The intercept is not penalised."""

    strength = param(
        "strength", "C, the weight of the summed log loss against the penalty"
    )
    defaults = {"strength": 1.0}

    def _fit(self, dataset: DataFrame) -> LinearModel:
        with CachedBlocks(dataset, self.getFeaturesCol(), self.getLabelCol()) as blocks:
            moments = class_moments(blocks, [all_rows])[0].overall
            scaling = moments.scaling(self.getStandardization())
            grid = LogisticGrid.on_all_features(
                [all_rows], [scaling], [self["strength"]]
            )
            return self._copyValues(LinearModel.of(grid.fit(blocks).rules(0), moments))


class TunedLogisticModel(LinearModel):
    """A logistic model that stores the cross-validation results used to select ``C``."""

    strength = param("strength", "the chosen C")
    strengths = param("strengths", "the values of C that were tried")
    accuracies = param(
        "accuracies", "mean accuracy over the folds for each C that was tried"
    )


class TunedLogistic(Stage, HasStandardization, Estimator):
    """``Logistic`` with the smallest ``C`` that maximises stratified cross-validation accuracy.

    Features are scaled once, on all training rows. For every strength, the per-fold models and
    the refit on all rows are trained in the same few passes.
    """

    strengths = param("strengths", "the values of C to try, ascending")
    orderCol = param(
        "orderCol", "name of the unique column in whose order folds are cut"
    )
    defaults = {"strengths": list(STRENGTH_GRID)}

    def _fit(self, dataset: DataFrame) -> TunedLogisticModel:
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        order_col = self["orderCol"]
        # Folds are not split further here, so all rows in a fold can use its first ordinal.
        folds_df = dataset.withColumn(
            LABEL_ORDINAL, fold_start(dataset, label_col, order_col)
        )
        with CachedBlocks(folds_df, features_col, label_col, LABEL_ORDINAL) as blocks:
            moments = class_moments(blocks, [all_rows])[0]
            training_set = StratifiedRowSet(
                (moments.negative.count, moments.positive.count)
            )
            scalings = [moments.overall.scaling(self.getStandardization())] * (
                NUM_FOLDS + 1
            )
            row_sets = [*training_set.remainders(), training_set]
            fits = LogisticGrid.on_all_features(
                row_sets, scalings, self["strengths"]
            ).fit(blocks)
            accuracies = (
                fits.accuracy(blocks, training_set.folds()).mean(axis=0).ravel()
            )
        best_index = int(accuracies.argmax())
        model = TunedLogisticModel.of(
            fits.rules(NUM_FOLDS, best_index), moments.overall
        )
        model._set(
            strength=self["strengths"][best_index], accuracies=accuracies.tolist()
        )
        return self._copyValues(model)
