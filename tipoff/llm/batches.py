"""Helpers for running Python UDFs over size-bounded Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tipoff.ml.tasks import ship_package

MAX_SLICE_BYTES = 1 << 20
MAX_BATCH_BYTES = 8 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and limit the Arrow batch size unless already configured.

    Several off-heap copies of a batch exist while it is transferred to Python, so Spark's default
    of 64 MB costs hundreds of megabytes per executor.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def make_batch_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps one list per argument to a list of results.

    The first argument must be a binary column; its byte size determines the rows per call.
    """
    prepare_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0]):
                yield pa.array(
                    func(*(c[row_slice].to_pylist() for c in columns)), arrow_type
                )

    return lambda *columns: apply(
        F.struct(*(c.alias(f"_{i}") for i, c in enumerate(columns)))
    )


def make_row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF like ``make_batch_udf``, but call ``func`` once per row."""
    return make_batch_udf(
        spark, lambda *columns: list(map(func, *columns)), return_type
    )


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )
