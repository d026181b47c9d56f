"""Pipeline stages that assemble feature columns into a vector and standardise it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.arrays import literal_array
from tipoff.ml.stages import FEATURE_VECTOR, Stage, param


class StandardiserModel(Stage, Model):
    """Replaces the feature vector with ``(features - origin - offset) * factor``."""

    origin = param("origin", "the least training value of each feature")
    offset = param(
        "offset", "the training mean of each feature, counted from its origin"
    )
    factor = param(
        "factor", "1 / the sample standard deviation, or 0 for a constant feature"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        origin, offset, factor = (
            literal_array(self[p]) for p in ("origin", "offset", "factor")
        )
        features_col = self.getFeaturesCol()
        scaled = _map_vector(
            features_col, lambda value, i: (value - origin[i] - offset[i]) * factor[i]
        )
        return dataset.withColumn(features_col, scaled)


class Standardiser(Stage, Estimator):
    """Scales each feature to zero mean and unit variance. Constant features become 0.

    Unlike ``StandardScaler``, it first subtracts each feature's minimum for numerical stability.
    A running mean of ids in the billions drifts by more than 1e-6 of their standard deviation.
    """

    def _fit(self, dataset: DataFrame) -> StandardiserModel:
        features_col = self.getFeaturesCol()
        origin = (
            dataset.select(Summarizer.min(F.col(features_col)))
            .first()[0]
            .toArray()
            .tolist()
        )
        shifted = _map_vector(
            features_col, lambda value, i: value - literal_array(origin)[i]
        )
        summary = Summarizer.metrics("mean", "std").summary(shifted)
        means, stddevs = dataset.select(summary).first()[0]
        factor = [
            1 / stddev if stddev else 0.0 for stddev in stddevs.toArray().tolist()
        ]
        model = StandardiserModel(
            origin=origin, offset=means.toArray().tolist(), factor=factor
        )
        return self._copyValues(model)


def feature_stages(
    input_cols: Sequence[str], standardise: bool
) -> list[Transformer | Estimator]:
    """Return stages that assemble ``input_cols`` into a vector and optionally standardise it."""
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol=FEATURE_VECTOR)
    return [assembler, Standardiser()] if standardise else [assembler]


def _map_vector(vector_col: str, func: Callable[[Column, Column], Column]) -> Column:
    return array_to_vector(F.transform(vector_to_array(vector_col), func))
