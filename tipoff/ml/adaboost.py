"""Real AdaBoost with decision stumps (Friedman, Hastie and Tibshirani, 2000)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasMaxIter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.arrays import literal_array
from tipoff.ml.binning import BINS, binned_shards
from tipoff.ml.blocks import Block
from tipoff.ml.parcels import make_records
from tipoff.ml.stages import HasIdCol, Stage, param, normalise_to_unit_sum, sigmoid

# Lower bound on a leaf's class probabilities, which keeps its log-odds finite.
SHARE_FLOOR = np.finfo(float).eps

# A stump outputs ``low`` if the feature's bin is at most ``threshold``, and ``high`` otherwise.
STUMP_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "u1"),
        ("low", "f8"),
        ("high", "f8"),
        ("impurity", "f8"),
    ]
)


class AdaBoostModel(Stage, Model):
    """Fitted model that scores rows by averaging stump votes in a column expression."""

    stumps = param(
        "stumps", "feature, threshold value, low vote and high vote of each stump"
    )
    importances = param("importances", "share of the stumps that split on each feature")

    @property
    def featureImportances(self) -> DenseVector:
        """Fraction of splits that use each feature.

        Each stump splits on one feature, so this equals the mean normalised impurity decrease.
        """
        return DenseVector(self["importances"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, threshold, low, high = map(literal_array, zip(*self["stumps"]))

        def add_vote(acc: Column, stump: Column) -> Column:
            is_low = F.col("_x")[feature[stump].cast("int")] <= threshold[stump]
            return acc + F.when(is_low, low[stump]).otherwise(high[stump])

        n_stumps = len(self["stumps"])
        mean_vote = (
            F.aggregate(F.expr(f"sequence(0, {n_stumps - 1})"), F.lit(0.0), add_vote)
            / n_stumps
        )
        features_df = dataset.withColumn("_x", vector_to_array(self.getFeaturesCol()))
        return self._with_probability(features_df, sigmoid(2 * mean_vote)).drop("_x")


class AdaBoost(Stage, HasIdCol, HasMaxIter, Estimator):
    """Estimator that fits ``maxIter`` decision stumps using weighted Gini impurity.

    Each stump takes one pass over the data. Sample weights are stored with the rows.
    """

    defaults = {"maxIter": 50}

    def _fit(self, dataset: DataFrame) -> AdaBoostModel:
        columns = (self.getFeaturesCol(), self.getLabelCol(), self["idCol"])
        stumps = []
        with (
            binned_shards(dataset, *columns) as (edges, binned),
            binned.carrying(_init_sample_weights) as (rows, update),
        ):
            for _ in range(self.getMaxIter()):
                candidates = find_best_stumps(
                    rows.total(_weighted_histograms), np.arange(len(edges))
                )
                best_stump = candidates[candidates["impurity"].argmin()]
                stumps.append(best_stump.item())
                update(partial(_update_sample_weights, best_stump))

        split_features = [feature for feature, _, low, high, _ in stumps if low != high]
        model = AdaBoostModel(
            stumps=[
                [feature, edges[feature][threshold] if low != high else 0.0, low, high]
                for feature, threshold, low, high, _ in stumps
            ],
            importances=normalise_to_unit_sum(
                np.bincount(np.array(split_features, int), None, len(edges))
            ).tolist(),
        )
        return self._copyValues(model)


def find_best_stumps(histograms: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the ``STUMP_DTYPE`` record with the lowest weighted Gini impurity per histogram.

    Each row of ``histograms`` holds sample weights summed by label and bin. A feature with no
    valid split gets infinite impurity and a stump with a constant output.
    """
    by_bin = np.ascontiguousarray(histograms.reshape(-1, 2, BINS).T)
    # Compute cumulative sums in a loop: np.cumsum is several times slower along the first axis.
    low, high = by_bin[:-1].copy(), by_bin[1:].copy()
    for split in range(1, BINS - 1):
        low[split] += low[split - 1]
        high[-1 - split] += high[-split]
    with np.errstate(invalid="ignore"):
        impurity = sum(s[:, 0] * (s[:, 1] / (s[:, 0] + s[:, 1])) for s in (low, high))
    impurity[np.isnan(impurity)] = np.inf
    split = impurity.argmin(axis=0)
    indices = np.arange(len(features))
    stumps = make_records(
        STUMP_DTYPE,
        feature=features,
        threshold=split,
        impurity=impurity[split, indices],
    )
    can_split = np.isfinite(stumps["impurity"])[:, None]
    total_weights = (low[0] + high[0]).T
    for name, side in (("low", low), ("high", high)):
        leaf_weights = np.where(can_split, side[split, :, indices], total_weights)
        p_negative, p_positive = np.maximum(
            normalise_to_unit_sum(leaf_weights), SHARE_FLOOR
        ).T
        stumps[name] = np.log(p_positive / p_negative) / 2
    return stumps


def label_bin_indices(block: Block) -> np.ndarray:
    """Return each row's bin indices, offset by ``BINS`` for rows with label 1."""
    return block.features + (block.labels[:, None] * BINS).astype(np.uint8)


def log_weight_updates(stumps: np.ndarray) -> np.ndarray:
    """Return each stump's additive update to the log sample weights, indexed by label and bin."""
    threshold, low, high = (
        stumps[name][..., None] for name in ("threshold", "low", "high")
    )
    votes = np.where(np.arange(BINS) <= threshold, low, high)
    return np.concatenate([votes, -votes], axis=-1)


def _init_sample_weights(block: Block) -> Block:
    """Return a block with ``label_bin_indices`` as features and unit sample weights in ``keys``."""
    return Block(label_bin_indices(block), block.labels, np.ones(len(block.keys)))


def _weighted_histograms(block: Block) -> np.ndarray:
    return np.array(
        [np.bincount(indices, block.keys, 2 * BINS) for indices in block.features.T]
    )


def _update_sample_weights(stump: np.void, block: Block) -> Block:
    factors = np.exp(log_weight_updates(stump))[block.features[:, stump["feature"]]]
    return block._replace(keys=block.keys * factors)
