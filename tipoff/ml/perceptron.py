"""A multilayer perceptron with one hidden ReLU layer, trained with mini-batch Adam.

Rows are hash-partitioned into groups by id. In each epoch, every group trains a copy of the shared
network on its own mini-batches, shuffled by a hash of the epoch and the ids, and the results are
averaged (McDonald, Hall and Mann, 2010). The number of groups depends only on the row count, so the
model is independent of the input partitioning and the number of cores. Networks that use different
feature subsets of the same rows share one pass per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize, HasTol
from pyspark.sql import DataFrame

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.hashing import uniform
from tipoff.ml.moments import Scaling
from tipoff.ml.shards import Shards
from tipoff.ml.stages import (
    HasIdCol,
    LogOdds,
    MatrixModel,
    Stage,
    sigmoid_array,
    param,
    require_labels,
)

# Decay rates for Adam's moment estimates (Kingma and Ba, 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
PATIENCE = 10
GROUP_ROWS = 8_192


class Network(NamedTuple):
    """A network over the feature ``columns``, with its Adam step count and per-epoch losses.

    ``state`` holds the flattened weights and Adam's first and second moment estimates.
    """

    columns: Sequence[int]
    state: np.ndarray
    steps: float = 0.0
    losses: tuple[float, ...] = ()

    @property
    def weights(self) -> list[np.ndarray]:
        """The hidden weights, hidden biases, output weights and output bias."""
        return _layers(self.state[0], len(self.columns))

    @property
    def recent_gain(self) -> float:
        """The improvement in the best loss over the last ``PATIENCE`` epochs."""
        return min(self.losses[:-PATIENCE], default=np.inf) - min(self.losses)


@dataclass(frozen=True)
class Networks:
    """A collection of networks trained with the same feature ``scaling``."""

    members: Sequence[Network]
    scaling: Scaling

    def __len__(self) -> int:
        return len(self.members)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return log odds with one row per network and one column per row of ``features``."""
        scaled = self.scaling(features)
        return np.array(
            [_forward(net.weights, scaled[:, net.columns])[1] for net in self.members]
        )


class PerceptronModel(MatrixModel):
    """A fitted perceptron that scores rows with a forward pass."""

    weights = param(
        "weights", "hidden weights, hidden biases, output weights and output bias"
    )
    losses = param("losses", "mean training loss in each epoch")

    def _log_odds(self) -> LogOdds:
        weights = list(map(np.array, self["weights"]))
        return lambda features: _forward(weights, features)[1]


class Perceptron(Stage, HasIdCol, HasMaxIter, HasSeed, HasStepSize, HasTol, Estimator):
    """Minimises log loss for up to ``maxIter`` epochs.

    Training stops early if the best loss improves by less than ``tol`` over ``PATIENCE`` epochs.
    """

    hiddenUnits = param("hiddenUnits", "size of the hidden layer")
    batchSize = param("batchSize", "most rows in a mini-batch")
    defaults = {
        "hiddenUnits": 100,
        "batchSize": 200,
        "maxIter": 200,
        "stepSize": 1e-3,
        "tol": 1e-4,
        "seed": 0,
    }

    def train(self, shards: Shards, subsets: Sequence[Sequence[int]]) -> list[Network]:
        """Train one network per feature subset on the shards from ``training_groups``.

        Early stopping applies to each network independently.
        """
        networks, active = list(map(self._untrained, subsets)), range(len(subsets))
        for epoch in range(self.getMaxIter()):
            settings = (self.getSeed(), epoch), self["batchSize"], self.getStepSize()
            epoch_fns = [
                partial(_train_epoch, networks[index], *settings) for index in active
            ]
            for index, totals in zip(active, shards.totals(epoch_fns)):
                loss, steps, state = (total / shards.count for total in totals)
                losses = (*networks[index].losses, loss)
                networks[index] = Network(
                    subsets[index], state.astype(np.float32), steps, losses
                )
            active = [
                index
                for index in active
                if networks[index].recent_gain >= self.getTol()
            ]
            if not active:
                break
        return networks

    def _fit(self, dataset: DataFrame) -> PerceptronModel:
        with CachedBlocks(
            dataset, self.getFeaturesCol(), self.getLabelCol(), self["idCol"]
        ) as blocks:
            require_labels(blocks.label_counts)
            shards = training_groups(blocks)
        with shards:
            (network,) = self.train(shards, [range(blocks.width)])
        weights = [array.tolist() for array in network.weights]
        return self._copyValues(
            PerceptronModel(weights=weights, losses=list(network.losses))
        )

    def _untrained(self, columns: Sequence[int]) -> Network:
        flat = np.concatenate(self._initial_weights(len(columns)), axis=None)
        return Network(columns, np.array([flat, 0 * flat, 0 * flat], np.float32))

    def _initial_weights(self, width: int) -> list[np.ndarray]:
        """Sample weights with Glorot uniform initialisation (Glorot and Bengio, 2010)."""
        rng = np.random.default_rng(self.getSeed())
        units = self["hiddenUnits"]
        hidden_bound = np.sqrt(6 / (width + units))
        output_bound = np.sqrt(6 / (units + 1))
        specs = [
            (hidden_bound, (width, units)),
            (hidden_bound, units),
            (output_bound, units),
            (output_bound, 1),
        ]
        return [rng.uniform(-bound, bound, shape) for bound, shape in specs]


def training_groups(blocks: CachedBlocks) -> Shards:
    """Hash-partition rows, which must be keyed by id, into groups that train in parallel."""
    return Shards.dealt(blocks, 2 * GROUP_ROWS, GROUP_ROWS, _to_float32, order="C")


def loss_and_gradients(weights: Sequence[np.ndarray], block: Block) -> tuple:
    """Return the total log loss of ``block`` and its gradient for each array in ``weights``."""
    hidden, log_odds = _forward(weights, block.features)
    loss = np.logaddexp(0, log_odds * (1 - 2 * block.labels)).sum()
    error = sigmoid_array(log_odds) - block.labels
    hidden_error = (hidden > 0).astype(error.dtype)
    hidden_error *= np.einsum("r,u->ru", error, weights[2])
    hidden_gradients = block.features.T @ hidden_error, hidden_error.sum(axis=0)
    return loss, *hidden_gradients, error @ hidden, error.sum(keepdims=True)


def _train_epoch(
    network: Network,
    draw: tuple[int, int],
    batch_rows: int,
    step_size: float,
    group: Block,
) -> tuple[float, float, np.ndarray]:
    """Train on one group for an epoch and return the total loss, step count and final state.

    The step count and state are multiplied by the group's row count for weighted averaging.
    """
    flat, first_moment, second_moment = state = network.state.copy()
    weights = _layers(flat, len(network.columns))
    order = uniform(*draw, group.keys).argsort()
    if list(network.columns) != list(range(group.features.shape[1])):
        group = group._replace(features=group.features.take(network.columns, axis=1))
    loss = 0.0
    steps = network.steps
    num_batches = math.ceil(len(order) / batch_rows)
    for batch in map(
        Block, *(np.array_split(x.take(order, axis=0), num_batches) for x in group)
    ):
        batch_loss, *gradients = loss_and_gradients(weights, batch)
        gradient = np.concatenate(gradients, axis=None) / len(batch.keys)
        loss, steps = loss + float(batch_loss), steps + 1
        first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        corrected_step_size = (
            step_size * math.sqrt(1 - SQUARE_DECAY**steps) / (1 - MEAN_DECAY**steps)
        )
        flat -= corrected_step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return loss, len(order) * steps, len(order) * state.astype(float)


def _layers(flat: np.ndarray, width: int) -> list[np.ndarray]:
    """Return views of the hidden weights, hidden biases, output weights and output bias."""
    units = (len(flat) - 1) // (width + 2)
    hidden_weights, *rest = np.split(flat, units * np.arange(width, width + 3))
    return [hidden_weights.reshape(width, units), *rest]


def _to_float32(block: Block) -> Block:
    return block._replace(features=block.features.astype(np.float32))


def _forward(
    weights: Sequence[np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = features @ weights[0]
    hidden += weights[1]
    np.maximum(hidden, 0, out=hidden)
    return hidden, hidden @ weights[2] + weights[3]
