"""Create DataFrames from small results computed on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of ``rows``, converting NaN to null.

    Using Arrow produces a local relation, which avoids running a Python task on each later use.
    """
    spark_schema, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        field.name: pa.array([row[index] for row in rows], field.type, from_pandas=True)
        for index, field in enumerate(to_arrow_schema(spark_schema))
    }
    return spark.createDataFrame(pa.table(columns), spark_schema)
