"""Gradient-boosted trees with Newton-step leaf values and an L2 penalty (Chen and Guestrin, 2016).

Each tree level takes one pass to build gradient histograms by node, feature and bin. Only the child
with the smaller Hessian sum is aggregated; its sibling's histogram is derived by subtraction from
the parent's. Per-row margins are retained between trees. Gradients and leaf values are rounded to
fixed point, so all sums and differences are exact and the model is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasMaxIter, HasStepSize
from pyspark.sql import DataFrame

from tipoff.ml.binning import BINS, binned_shards, to_bins
from tipoff.ml.blocks import Block
from tipoff.ml.row_sets import TrainingProblem, all_rows
from tipoff.ml.shards import Shards
from tipoff.ml.stages import (
    HasIdCol,
    LogOdds,
    MatrixModel,
    Stage,
    sigmoid_array,
    param,
    normalise_to_unit_sum,
)

GRADIENT_UNIT = 2.0**-20
MARGIN_UNIT = 2.0**-32
# Minimum rows and maximum nodes for which column-wise traversal is faster than per-row lookups.
COLUMN_WISE_ROWS, COLUMN_WISE_NODES = 8_192, 127
# Minimum rows per histogram cell for aggregating two features in one joint histogram.
ROWS_PER_PAIRED_CELL = 2


class Tree(NamedTuple):
    """A complete binary tree in which node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A node that does not split has a threshold that sends every row left. ``values`` holds the leaf
    values of the deepest level, in units of ``MARGIN_UNIT``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index within the deepest level."""
        is_large_columnar = bins.flags.f_contiguous and len(bins) >= COLUMN_WISE_ROWS
        if is_large_columnar and len(self.features) <= COLUMN_WISE_NODES:
            return self._leaves_by_columns(bins.T)
        rows = np.arange(len(bins))
        nodes = np.zeros(len(bins), np.intp)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (bins[rows, self.features[nodes]] > self.thresholds[nodes])
            )
        return nodes - len(self.features)

    def _leaves_by_columns(self, columns: np.ndarray) -> np.ndarray:
        splits = zip(self.features.tolist(), self.thresholds.tolist())
        nodes = np.zeros(columns.shape[1], np.uint8)
        for depth in range(len(self.features).bit_length()):
            goes_right = np.zeros(len(nodes), bool)
            for node, (feature, threshold) in enumerate(islice(splits, 1 << depth)):
                goes_right |= (nodes == node) & (columns[feature] > threshold)
            nodes += nodes + goes_right.view(np.uint8)
        return nodes.astype(np.intp)


class BoostedEnsembles(tuple[Sequence[Tree], ...]):
    """Several boosted models that are applied to the same binned rows."""

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return log-odds with shape ``(n_models, n_rows)``."""
        return np.array([_margins(trees, bins) for trees in self]) * MARGIN_UNIT


class _GrowingTree(NamedTuple):
    """A partial tree, its last split level's histograms, and each split's lower-Hessian child."""

    tree: Tree = Tree(*np.zeros((4, 0), int))
    sums: np.ndarray | None = None
    lighter: np.ndarray = np.zeros(1, int)

    def with_siblings(self, child_hists: np.ndarray) -> np.ndarray:
        """Derive all leaf histograms from those of the lower-Hessian children by subtraction."""
        if self.sums is None:
            return child_hists
        left = np.where(
            self.lighter[:, None, None], self.sums - child_hists, child_hists
        )
        return np.stack([left, self.sums - left], axis=2).reshape(
            2, -1, *child_hists.shape[2:]
        )


class BoostedTreesModel(MatrixModel):
    """Scores rows by summing the outputs of its trees."""

    edges = param("edges", "bin thresholds of each feature")
    trees = param("trees", "the fields of each tree")

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of a tree's loss reduction, averaged over the trees."""
        num_features = len(self["edges"])
        gains = np.array(
            [
                np.bincount(tree.features, tree.gains, num_features)
                for tree in self._trees
            ]
        )
        return DenseVector(
            normalise_to_unit_sum(normalise_to_unit_sum(gains).sum(axis=0))
        )

    @property
    def _trees(self) -> list[Tree]:
        return [Tree(*map(np.array, fields)) for fields in self["trees"]]

    def _log_odds(self) -> LogOdds:
        trees, edges = self._trees, self["edges"]
        return lambda features: _margins(trees, to_bins(edges, features)) * MARGIN_UNIT


class BoostedTrees(Stage, HasIdCol, HasMaxIter, HasStepSize, Estimator):
    """Fits ``maxIter`` boosted trees on the logistic loss, without row or feature subsampling."""

    maxDepth = param("maxDepth", "depth of each tree")
    leafPenalty = param(
        "leafPenalty", "positive weight of half the squared leaf values"
    )
    defaults = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3, "leafPenalty": 1.0}

    def boost(
        self, binned: Shards, problems: Sequence[TrainingProblem]
    ) -> list[list[Tree]]:
        """Train one ensemble per problem. Each pass adds a level to every problem's current tree."""

        def init_margins(block: Block) -> Block:
            return block._replace(
                keys=np.zeros((len(block.keys), len(problems)), np.int64)
            )

        rounds: list[list[Tree]] = []
        with binned.carrying(init_margins) as (rows, update):
            for _ in range(self.getMaxIter()):
                states = [_GrowingTree()] * len(problems)
                for _ in range(self["maxDepth"]):
                    levels = [(state.tree, state.lighter) for state in states]
                    child_hists = rows.total(
                        partial(_sum_level_gradients, problems, levels)
                    )
                    states = list(map(self._split, problems, states, child_hists))
                rounds.append([state.tree for state in states])
                update(partial(_update_margins, rounds[-1]))
        return [[trees[index] for trees in rounds] for index in range(len(problems))]

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        columns = self.getFeaturesCol(), self.getLabelCol(), self["idCol"]
        with binned_shards(dataset, *columns, large_groups=True) as (edges, binned):
            (trees,) = self.boost(
                binned, [TrainingProblem(all_rows, range(len(edges)))]
            )
        fields = [[field.tolist() for field in tree] for tree in trees]
        return self._copyValues(BoostedTreesModel(edges=edges, trees=fields))

    def _split(
        self, problem: TrainingProblem, state: _GrowingTree, child_hists: np.ndarray
    ) -> _GrowingTree:
        hists = state.with_siblings(child_hists)
        left = hists.cumsum(axis=-1)
        # Gradient and Hessian sums on both sides of each split; the last has an empty right child.
        gradient, hessian = np.stack([left, left[..., -1:] - left], axis=1)
        newton_steps = -gradient / (hessian + self["leafPenalty"])
        loss_reduction = -(newton_steps * gradient).sum(axis=0) / 2
        gains = (loss_reduction - loss_reduction[..., -1:]).reshape(
            len(loss_reduction), -1
        )
        nodes = np.arange(len(gains))
        best_split = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), BINS - 1)
        slot, threshold = np.divmod(best_split, BINS)
        values = np.rint(
            self.getStepSize() * newton_steps[:, nodes, slot, threshold].T / MARGIN_UNIT
        )
        level = (np.take(problem.columns, slot), threshold, gains[nodes, best_split])
        tree = Tree(*map(np.append, state.tree, level), values.astype(np.int64).ravel())
        return _GrowingTree(
            tree, hists, hessian[:, nodes, slot, threshold].argmin(axis=0)
        )


def _margins(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    return sum(
        (tree.values[tree.leaves(bins)] for tree in trees),
        np.zeros(len(bins), np.int64),
    )


def _update_margins(trees: Sequence[Tree], block: Block) -> Block:
    """Add the output of one tree per problem to the margins stored in ``block.keys``."""
    deltas = np.column_stack([_margins([tree], block.features) for tree in trees])
    return block._replace(keys=block.keys + deltas)


def _sum_level_gradients(
    problems: Sequence[TrainingProblem],
    levels: Sequence[tuple[Tree, np.ndarray]],
    block: Block,
) -> tuple[np.ndarray, ...]:
    return tuple(
        _sum_gradients(problem, *level, block._replace(keys=margins))
        for problem, level, margins in zip(problems, levels, block.keys.T)
    )


def _sum_gradients(
    problem: TrainingProblem, tree: Tree, smaller_child: np.ndarray, block: Block
) -> np.ndarray:
    """Sum gradients and Hessians by (leaf, feature, bin) for each split's lower-Hessian child."""
    leaf = tree.leaves(block.features)
    num_leaves = len(smaller_child)
    rows = np.flatnonzero(
        problem.rows(block) & (smaller_child[:, None] == [0, 1]).take(leaf)
    )
    prob = sigmoid_array(block.keys[rows] * MARGIN_UNIT)
    derivatives = np.column_stack([prob - block.labels[rows], prob * (1 - prob)])
    # Pack the gradient and Hessian into a complex number to accumulate both in one operation.
    derivatives = (
        (np.rint(derivatives / GRADIENT_UNIT) * GRADIENT_UNIT).view(complex).ravel()
    )
    parent = leaf[rows] >> 1
    columns = [block.features[:, column] for column in problem.columns]
    offsets = {num_bins: parent * num_bins for num_bins in (BINS, BINS**2)}

    def build_hist(bins: np.ndarray, num_bins: int) -> np.ndarray:
        hist = np.zeros(num_leaves * num_bins, complex)
        np.add.at(hist, offsets[num_bins] + bins.take(rows), derivatives)
        return hist.reshape(num_leaves, num_bins)

    hists = []
    if len(rows) >= ROWS_PER_PAIRED_CELL * num_leaves * BINS**2:
        for first, second in zip(columns[::2], columns[1::2]):
            joint_hist = build_hist(
                first * np.uint16(BINS) + second, BINS**2
            ).reshape(num_leaves, BINS, BINS)
            hists += joint_hist.sum(axis=2), joint_hist.sum(axis=1)
    hists = np.stack(
        hists + [build_hist(column, BINS) for column in columns[len(hists) :]], axis=1
    )
    return np.array([hists.real, hists.imag])
