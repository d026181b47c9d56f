"""Linear scores, the model that applies one, and the linear discriminant."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.arrays import literal_array
from tipoff.ml.blocks import BlockScan
from tipoff.ml.moments import ClassMoments, Moments, Scaling, class_moments
from tipoff.ml.row_sets import all_rows
from tipoff.ml.stages import Stage, param, normalise_to_unit_sum, sigmoid

# Directions of the standardised within-class covariance with less variance are collinear.
EIGENVALUE_FLOOR = 1e-8


@dataclass(frozen=True)
class LinearCoefficients:
    """Several linear models of the log odds over one scaling: a row of ``weights`` for each."""

    scaling: Scaling
    weights: np.ndarray
    intercepts: np.ndarray

    def __len__(self) -> int:
        return len(self.intercepts)

    def only(self, rules: np.ndarray) -> LinearCoefficients:
        """The rules with these indices."""
        return LinearCoefficients(
            self.scaling, self.weights[rules], self.intercepts[rules]
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """One row per rule and one column per row of ``features``.

        Terms are added feature by feature. A matrix product may round equal rows differently,
        depending on where they lie, and so break ties that an exact AUC has to see.
        """
        scores = np.repeat(self.intercepts[:, None], len(features), axis=1)
        columns = np.ascontiguousarray(self.scaling(features).T)
        for score, weights in zip(scores, self.weights):
            for feature in np.flatnonzero(weights):
                score += weights[feature] * columns[feature]
        return scores


def fit_discriminants(
    moments: ClassMoments, subsets: Sequence[Sequence[int]]
) -> LinearCoefficients:
    """Fisher's discriminant for each subset of features, which needs no further pass over rows."""
    negative = moments.negative
    positive = moments.positive
    scaling = moments.overall.scaling()
    scatter = (negative.scatter + positive.scatter) * np.outer(
        scaling.factor, scaling.factor
    )
    covariance = scatter / max(negative.count + positive.count - 2, 1)
    gap = negative.gap_to(positive) * scaling.factor
    weights = np.zeros((len(subsets), len(gap)))
    for rule, subset in enumerate(map(sorted, subsets)):
        variances, axes = np.linalg.eigh(covariance[np.ix_(subset, subset)])
        kept = variances >= EIGENVALUE_FLOOR
        weights[rule, subset] = axes[:, kept] @ (
            gap[subset] @ axes[:, kept] / variances[kept]
        )
    midpoint = scaling(negative.mean) + gap / 2
    prior = np.log(positive.count / negative.count)
    return LinearCoefficients(scaling, weights, prior - weights @ midpoint)


class LinearModel(Stage, Model):
    """Scores rows with one linear rule, as a column expression that also works on streams."""

    centre = param("centre", "what is subtracted from each feature")
    coefficients = param("coefficients", "log odds per unit of each feature")
    intercept = param("intercept", "log odds at the centre")
    deviations = param(
        "deviations", "standard deviation of each feature in the training rows"
    )

    @classmethod
    def of(cls, rules: LinearCoefficients, training: Moments) -> LinearModel:
        """The model of the first of ``rules``, fitted on rows with the ``training`` moments."""
        return cls(
            centre=rules.scaling.mean.tolist(),
            coefficients=(rules.weights[0] * rules.scaling.factor).tolist(),
            intercept=float(rules.intercepts[0]),
            deviations=training.deviation.tolist(),
        )

    @property
    def rule(self) -> LinearCoefficients:
        """The model's one rule, for scoring arrays."""
        centre = np.array(self["centre"])
        weights = np.array([self["coefficients"]])
        scaling = Scaling(centre, np.ones(len(centre)))
        return LinearCoefficients(scaling, weights, np.array([self["intercept"]]))

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the absolute weights on the standardised scale."""
        return DenseVector(
            normalise_to_unit_sum(np.abs(self["coefficients"]) * self["deviations"])
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centre = literal_array(self["centre"])
        coefficients = literal_array(self["coefficients"])
        features = vector_to_array(self.getFeaturesCol())
        terms = F.transform(
            features, lambda value, i: (value - centre[i]) * coefficients[i]
        )
        log_odds = F.aggregate(
            terms, F.lit(self["intercept"]), lambda total, term: total + term
        )
        return self._with_probability(dataset, sigmoid(log_odds))


class LinearDiscriminant(Stage, Estimator):
    """Gaussian classes with a shared covariance; constant and collinear features are harmless."""

    def _fit(self, dataset: DataFrame) -> LinearModel:
        rows = BlockScan(dataset, self.getFeaturesCol(), self.getLabelCol())
        (moments,) = class_moments(rows, [all_rows])
        rules = fit_discriminants(moments, [range(len(moments.overall.mean))])
        return self._copyValues(LinearModel.of(rules, moments.overall))
