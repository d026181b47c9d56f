"""Rows cached on the executors as NumPy blocks, for iterative model fitting.

Each pass applies a function to every block and sums the results, so the aggregates that leave the
executors scale with the model size, never with the row count. A lost block is recomputed from its
lineage like any cached partition.
"""

from __future__ import annotations

import copy
import math
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml.tasks import settle_worker, ship_package

BLOCK_BYTES = 512 * 1024
# Maximum number of partial aggregates merged by one task or by the driver.
FAN_IN = 16

_PACKED_BLOCK_SCHEMA = "data binary, n bigint, width bigint, positives bigint"
_CACHE_BATCH_SETTING = "spark.sql.inMemoryColumnarStorage.batchSize"

# Each session's original cache batch size, with one entry per cache currently being populated.
_batch_sizes: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_batch_sizes_lock = threading.Lock()


class Block(NamedTuple):
    """A batch of rows: a feature matrix, 0/1 labels and integer keys such as row ids or seasons."""

    features: np.ndarray
    labels: np.ndarray
    keys: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Block:
        """Select rows by boolean mask, index list or slice."""
        return Block(self.features[rows], self.labels[rows], self.keys[rows])

    def total(self, agg_fn: Callable[[Block], Any]) -> Any:
        """Mirror ``CachedBlocks.total`` so single-task groups can reuse the same fitting code."""
        return agg_fn(self)

    def totals(self, agg_fns: Sequence[Callable[[Block], Any]]) -> list[Any]:
        """Apply each function to this block, mirroring ``CachedBlocks.totals``."""
        return [agg_fn(self) for agg_fn in agg_fns]


class BlockScan:
    """An uncached view of a DataFrame as blocks, for single-pass fits."""

    def __init__(
        self, rows: DataFrame, features: str | Column, label: str | None = None
    ):
        ship_package(rows.sparkSession)
        self._columns = _block_columns(rows, features, label, None)

    def total(self, agg_fn: Callable[[Block], Any]) -> Any:
        """Aggregate like ``CachedBlocks.total``, rescanning the input on every call."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sum = reduce(_add, map(agg_fn, _as_blocks(batches)), None)
            yield pa.record_batch({"data": [pickle.dumps(partial_sum)]})

        return _tree_sum(
            _to_object_rdd(self._columns.mapInArrow(aggregate_partition, "data binary"))
        )


class CachedBlocks:
    """A DataFrame cached as blocks. Use it as a context manager to unpersist them on exit.

    ``features`` is a vector column name or an array expression. Set ``on_disk`` for blocks that
    are read only a few times, to leave executor memory free for derived data.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: str | Column,
        label: str | None = None,
        key: str | None = None,
        on_disk: bool = False,
    ):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return map(_packed, _as_blocks(batches))

        self.spark = rows.sparkSession
        self._level = (
            StorageLevel.DISK_ONLY if on_disk else StorageLevel.MEMORY_AND_DISK_DESER
        )
        ship_package(self.spark)
        input_df = _block_columns(rows, features, label, key)
        block_count, used_partitions = self._cache(
            input_df.mapInArrow(pack, _PACKED_BLOCK_SCHEMA)
        )
        # Inputs are partitioned by size, which leaves cores idle on compute-heavy workloads.
        target_partitions = min(block_count, self.spark.sparkContext.defaultParallelism)
        if target_partitions > 1.5 * used_partitions:
            previous_df = self._packed
            self._cache(previous_df.repartition(target_partitions))
            previous_df.unpersist()

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._packed.unpersist()

    def total(self, agg_fn: Callable[[Block], Any], together: int = 1) -> Any:
        """Sum ``agg_fn`` over all blocks, ``together`` at a time, or return None if empty.

        Tuples are summed element-wise and dicts by key. None values are ignored.
        """
        if not self.count:
            return None

        def batch_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
            while chunk := list(islice(blocks, together)):
                yield concat_blocks(chunk) if chunk[1:] else chunk[0]

        return sum_over_blocks(
            self._rdd.mapPartitions(batch_blocks), lambda _, block: agg_fn(block)
        )

    def totals(self, agg_fns: Sequence[Callable[[Block], Any]]) -> list[Any]:
        """Compute the ``total`` of each function in one pass. Requires at least one block."""
        return list(self.total(lambda block: tuple(block.totals(agg_fns))))

    def summaries(
        self,
        map_fn: Callable[[Block], Iterable[tuple[int, Any]]],
        agg_fn: Callable[[Iterable], Any],
        num_partitions: int,
        together: int = 1,
    ) -> dict[int, Any]:
        """Shuffle the pairs from ``map_fn`` by key and aggregate each group with ``agg_fn``."""
        return summarise_blocks(self._rdd, map_fn, agg_fn, num_partitions, together)

    def dealt(
        self,
        map_fn: Callable[[Block], Iterable[tuple[int, Any]]],
        num_partitions: int,
        together: int = 1,
    ) -> RDD:
        """Return the key-value pairs from ``map_fn``, partitioned by key."""
        return _map_and_partition(self._rdd, map_fn, num_partitions, together)

    def map(
        self,
        map_fn: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: str,
        together: int = 1,
    ) -> DataFrame:
        """Return the rows from ``map_fn``, concatenating up to ``together`` blocks per call."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            blocks = _unpickle_batches(batches)
            while chunk := list(islice(blocks, together)):
                yield from map_fn(concat_blocks(chunk))

        return self._packed.select("data").mapInArrow(map_partition, schema)

    def mapped(
        self, map_fn: Callable[[Block], Block], together: int = 1
    ) -> CachedBlocks:
        """Transform each block's features or keys and cache the result separately."""
        result = copy.copy(self)
        result._cache(
            self.map(
                lambda block: [_packed(map_fn(block))], _PACKED_BLOCK_SCHEMA, together
            )
        )
        return result

    def _cache(self, packed_df: DataFrame) -> tuple[int, int]:
        """Cache the blocks, record their stats, and return block and non-empty partition counts."""
        agg_exprs = ("sum(n)", "sum(positives)", "max(width)", "sum(length(data))")
        with _single_row_cache_batches(self.spark):
            self._packed = packed_df.persist(self._level)
            self.count, positives, self.width, total_bytes, *counts = (
                packed_df.withColumn("part", F.spark_partition_id())
                .selectExpr(*agg_exprs, "count(*)", "count(DISTINCT part)")
                .fillna(0)
                .first()
            )
        self.label_counts = (self.count - positives, positives)
        # Coalesce because task overhead outweighs the speedup for less than one block of data.
        self._rdd = _to_object_rdd(
            packed_df.select("data").coalesce(total_bytes // BLOCK_BYTES + 1)
        )
        return tuple(counts)


def sum_over_blocks(blocks: RDD, agg_fn: Callable[[int, Any], Any]) -> Any:
    """Sum ``agg_fn(partition_id, block)`` over a non-empty RDD of blocks.

    Fitting takes hundreds of passes, so this uses ``treeAggregate``, as MLlib does, to avoid
    planning a query for each one.
    """

    def map_partition(partition_id: int, partition: Iterable) -> Iterator:
        settle_worker()
        return (agg_fn(partition_id, block) for block in partition)

    return _tree_sum(blocks.mapPartitionsWithIndex(map_partition))


def _tree_sum(values: RDD) -> Any:
    depth = math.ceil(math.log(max(values.getNumPartitions(), 2), FAN_IN))
    return values.treeAggregate(None, _add, _add, depth)


def summarise_blocks(
    blocks: RDD,
    map_fn: Callable[[Block], Iterable[tuple[int, Any]]],
    agg_fn: Callable[[Iterable], Any],
    num_partitions: int,
    together: int,
) -> dict[int, Any]:
    """Apply ``map_fn`` to ``together`` blocks at a time, then aggregate by key with ``agg_fn``."""
    # Partition first, because groupByKey would buffer all of a task's values before sending any.
    partitioned_rdd = _map_and_partition(blocks, map_fn, num_partitions, together)
    return collect_and_release(
        partitioned_rdd.groupByKey(num_partitions).mapValues(agg_fn)
    )


def collect_and_release(pairs: RDD) -> dict:
    """Collect a pair RDD as a dict and clean up the shuffles between it and the cached input.

    Spark otherwise waits for driver garbage collection, so shuffle files would accumulate over
    every step of a long search.
    """
    collected = pairs.collectAsMap()
    pairs.cleanShuffleDependencies(blocking=True)
    return collected


def _map_and_partition(
    blocks: RDD,
    map_fn: Callable[[Block], Iterable[tuple[int, Any]]],
    num_partitions: int,
    together: int,
) -> RDD:
    def map_partition(partition: Iterable[Block]) -> Iterator[tuple[int, Any]]:
        settle_worker()
        partition = iter(partition)
        while chunk := list(islice(partition, together)):
            yield from map_fn(concat_blocks(chunk))

    return blocks.mapPartitions(map_partition).partitionBy(num_partitions)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _block_columns(
    rows: DataFrame, features: str | Column, label: str | None, key: str | None
) -> DataFrame:
    return rows.select(
        (vector_to_array(features) if isinstance(features, str) else features).alias(
            "x"
        ),
        (F.col(label) if label else F.lit(0)).cast("tinyint").alias("label"),
        (F.col(key) if key else F.lit(0)).cast("bigint").alias("key"),
    )


def _as_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Split batches of ``_block_columns`` into blocks of up to roughly ``BLOCK_BYTES``."""
    for batch in filter(len, batches):
        full_block = Block(
            as_matrix(batch[0]), batch[1].to_numpy(), batch[2].to_numpy()
        )
        rows_per_block = math.ceil(
            len(batch) / math.ceil(full_block.features.nbytes / BLOCK_BYTES)
        )
        for start in range(0, len(batch), rows_per_block):
            yield full_block.take(slice(start, start + rows_per_block))


@contextmanager
def _single_row_cache_batches(spark: SparkSession) -> Iterator[None]:
    """Set the cache batch size to one row, restoring it when the last thread exits the context.

    Spark builds and reads each batch in full, outside its memory accounting. At the default of
    10,000 rows, one batch would hold every block in a partition.
    """
    with _batch_sizes_lock:
        saved_sizes = _batch_sizes.setdefault(spark, [])
        saved_sizes.append(
            saved_sizes[0] if saved_sizes else spark.conf.get(_CACHE_BATCH_SETTING)
        )
        spark.conf.set(_CACHE_BATCH_SETTING, 1)
    try:
        yield
    finally:
        with _batch_sizes_lock:
            original_size = saved_sizes.pop()
            if not saved_sizes:
                spark.conf.set(_CACHE_BATCH_SETTING, original_size)


def _to_object_rdd(pickled_df: DataFrame) -> RDD:
    """Convert a column of pickles to an RDD of objects, passing the raw bytes to Python.

    ``DataFrame.rdd`` would re-encode every byte as text, which takes longer than most passes do.
    """
    sc = pickled_df.sparkSession.sparkContext
    binary_ds = getattr(pickled_df._jdf, "as")(
        sc._jvm.org.apache.spark.sql.Encoders.BINARY()
    )
    return RDD(binary_ds.javaRDD(), sc, CPickleSerializer())


def _packed(block: Block) -> pa.RecordBatch:
    values = (pickle.dumps(block), *block.features.shape, int(block.labels.sum()))
    return pa.record_batch(
        [[value] for value in values], ["data", "n", "width", "positives"]
    )


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate one or more blocks, preserving row order."""
    return Block(*map(np.concatenate, zip(*blocks)))


def _unpickle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(value.as_buffer()) for batch in batches for value in batch["data"]
    )


def _add(left: Any, right: Any) -> Any:
    if left is None or right is None:
        return right if left is None else left
    if isinstance(left, dict):
        return left | {key: _add(left.get(key), value) for key, value in right.items()}
    if isinstance(left, tuple):
        return tuple(map(_add, left, right))
    return left + right
