"""Shared ``pyspark.ml`` base classes and helpers for this package's classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasProbabilityCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.ml.blocks import as_matrix
from tipoff.ml.tasks import ship_package
from tipoff.schemas import ROW_NO

FEATURE_VECTOR = "features"
PROBABILITY = "probability"
SCORING_BATCH_SIZE = 1_024

LogOdds = Callable[[np.ndarray], np.ndarray]


class LabelError(ValueError):
    """Raised when a label has too few rows for the requested operation."""


def require_labels(
    counts: Sequence[int], min_count: int = 1, operation: str = "Training"
) -> None:
    """Raise ``LabelError`` unless labels 0 and 1 each have at least ``min_count`` rows."""
    if min(counts) < min_count:
        raise LabelError(
            f"{operation} needs at least {min_count} of each label, "
            f"but has {counts[0]} rows with label 0 and {counts[1]} with label 1"
        )


def count_labels(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.select(*(F.count_if(F.col(label_col) == value) for value in (0, 1))).first()
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def sigmoid_array(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid of a NumPy array without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def positive_probability(probability_col: str = PROBABILITY) -> Column:
    """Extract the probability of label 1 from a classifier's probability vector."""
    return vector_to_array(probability_col)[1]


def normalise_to_unit_sum(values: np.ndarray) -> np.ndarray:
    """Scale ``values`` to sum to 1 along the last axis, leaving all-zero slices unchanged."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def param(name: str, doc: str) -> Param:
    """Declare a parameter of a stage."""
    return Param(Params._dummy(), name, doc)


class Stage(
    HasFeaturesCol,
    HasLabelCol,
    HasProbabilityCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base class for estimators and models configured by keyword and saved as their params."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def _with_probability(self, df: DataFrame, probability: Column) -> DataFrame:
        """Add the two-class probability vector that MLlib's own classifiers emit."""
        probability_col = self.getProbabilityCol()
        vector = array_to_vector(
            F.array(1 - F.col(probability_col), F.col(probability_col))
        )
        return df.withColumn(probability_col, probability).withColumn(
            probability_col, vector
        )


class MatrixModel(Stage, Model):
    """A model of bounded size that scores rows in vectorised batches, without a shuffle."""

    def _log_odds(self) -> LogOdds:
        """Return the scoring function. It is sent to executors, so it must not capture the model."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        log_odds = self._log_odds()

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            batches = np.array_split(
                as_matrix(features), len(features) // SCORING_BATCH_SIZE + 1
            )
            return pa.array(np.concatenate([log_odds(batch) for batch in batches]))

        probability = sigmoid(score(vector_to_array(self.getFeaturesCol())))
        return self._with_probability(dataset, probability)


class HasIdCol(Params):
    """Mixin for stages that require a unique row id column."""

    idCol = param("idCol", "name of an integer column that is unique and never null")

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(idCol=ROW_NO)


class TableModel(Stage, HasIdCol, Model):
    """A model stored as a DataFrame in ``table`` because its size grows with the training data."""

    def __init__(self, table: DataFrame | None = None, **params: Any):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the table alongside the params."""
        return _TableModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the params and table saved by ``write``."""
        return _TableModelReader(cls)

    def _join_probability(
        self, df: DataFrame, probabilities_df: DataFrame
    ) -> DataFrame:
        """Add the probability vector by left-joining ``probabilities_df`` (id, probability)."""
        probability_col = self.getProbabilityCol()
        joined_df = df.join(
            probabilities_df.toDF(self["idCol"], probability_col), self["idCol"], "left"
        )
        return self._with_probability(joined_df, F.col(probability_col))


class _TableModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableModelReader(DefaultParamsReader):
    def load(self, path: str) -> TableModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/table")
        return model
