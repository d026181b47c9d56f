"""Small synthetic labelled datasets for testing classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import sigmoid
from tipoff.ml.stages import positive_probability
from tipoff.schemas import LABEL


def make_classification_data(
    num_rows: int, num_features: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate Gaussian features and labels that depend on feature 1 and, less so, feature 0."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(num_rows, num_features))
    return x, (
        rng.random(num_rows) < sigmoid(0.3 + 0.7 * x[:, 0] - 1.5 * x[:, 1])
    ).astype(int)


def with_edge_case_features(x: np.ndarray) -> np.ndarray:
    """Append four features: a constant, a duplicate, a collinear difference and a very large id."""
    ids = 7.4e9 + np.arange(len(x)) % 13
    return np.column_stack([x, np.full(len(x), 0.1), x[:, 0], x[:, 0] - x[:, 1], ids])


def feature_names(x: np.ndarray) -> list[str]:
    return [f"f{index}" for index in range(x.shape[1])]


def to_dataframe(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, partitions: int = 3
) -> DataFrame:
    """Build an unordered DataFrame with the features, the label, ``row_no`` and ``ordinal``."""
    pdf = pd.DataFrame(x.astype(float), columns=feature_names(x))
    pdf = pdf.assign(**{LABEL: y, "row_no": pdf.index, "ordinal": pdf.index})
    return spark.createDataFrame(pdf).repartition(partitions, "row_no")


def to_vector_dataframe(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, partitions: int = 3
) -> DataFrame:
    """Like ``to_dataframe``, but with MLlib's default ``features`` and ``label`` columns."""
    assembler = VectorAssembler(inputCols=feature_names(x), outputCol="features")
    return assembler.transform(to_dataframe(spark, x, y, partitions)).withColumnRenamed(
        LABEL, "label"
    )


def predict_probabilities(model: Transformer, df: DataFrame) -> np.ndarray:
    """Return the model's positive-class probabilities, ordered by ``row_no``."""
    scored_df = model.transform(df).select("row_no", positive_probability())
    return np.array([probability for _, probability in sorted(scored_df.collect())])
