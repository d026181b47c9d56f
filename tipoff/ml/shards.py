"""Training data persisted on the executors for iterative fits with hundreds of passes.

Rows are shuffled once into groups of bounded size, independent of the input partitioning, and then
checkpointed. Each pass is a job with almost no lineage to plan or serialise, and recovering from a
lost executor only requires rereading its groups. Even small datasets are spread over several
tasks, which return only aggregates.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.ml.blocks import Block, CachedBlocks, sum_over_blocks, summarise_blocks
from tipoff.ml.hashing import uniform
from tipoff.ml.parcels import PACKED_RECORDS_SCHEMA, make_records, pack_records
from tipoff.sources.scratch import checkpoint_root

MIN_TASKS = 2
TASK_BYTES = 128 << 20
# Recompute the state from the checkpoint at this interval of updates to keep the lineage short.
CHAINED_UPDATES = 10

BlockTransform = Callable[[Block], Block]
BlockStatistic = Callable[[Block], Any]


def unchanged(block: Block) -> Block:
    """Return ``block`` unchanged (the identity transform)."""
    return block


class Shards:
    """One persisted block per group, sorted by key. Use as a context manager to unpersist on exit.

    ``partitioner`` assigns each row of ``blocks`` a group id below ``num_groups``, and ``encode``
    converts rows to their stored form. Features are column-major, or row-major if ``order`` is "C".
    """

    def __init__(
        self,
        blocks: CachedBlocks,
        partitioner: Callable[[Block], np.ndarray],
        num_groups: int,
        encode: BlockTransform = unchanged,
        max_tasks: int | None = None,
        order: str = "F",
    ):
        sample = encode(
            Block(np.zeros((1, blocks.width)), np.zeros(1, "i1"), np.zeros(1, "i8"))
        )
        record_dtype = np.dtype(
            [(name, x.dtype, x.shape[1:]) for name, x in sample._asdict().items()]
        )

        def serialise_block(block: Block) -> Iterator[pa.RecordBatch]:
            yield pack_records(
                partitioner(block),
                make_records(record_dtype, **encode(block)._asdict()),
            )

        def deserialise_group(group: tuple[int, list[bytes]]) -> Block:
            rows = np.frombuffer(b"".join(group[1]), record_dtype)
            rows = rows[np.argsort(rows["keys"], kind="stable")]
            return Block(*(np.array(rows[name], order=order) for name in Block._fields))

        self.spark = blocks.spark
        self.count = blocks.count
        self.label_counts = blocks.label_counts
        num_cores = self.spark.sparkContext.defaultParallelism
        tasks_by_size = self.count * record_dtype.itemsize // TASK_BYTES
        # Every pass waits for its last task, so round up to a multiple of the core count.
        tasks_by_size += -tasks_by_size % num_cores if tasks_by_size > num_cores else 0
        self.tasks = min(
            num_groups,
            max(min(num_cores, max_tasks or num_groups), MIN_TASKS, tasks_by_size),
        )
        grouped_df = (
            blocks.map(serialise_block, PACKED_RECORDS_SCHEMA, together=32)
            .withColumn("key", F.col("key").cast("int"))
            .repartitionById(self.tasks, "key")
            .groupBy("key")
            .agg(F.collect_list("records"))
        )
        checkpoint_root(self.spark)
        self._rdd = _persist_blocks(grouped_df.rdd.map(deserialise_group))
        self._rdd.checkpoint()
        self._rdd.count()

    @classmethod
    def dealt(
        cls,
        blocks: CachedBlocks,
        max_group_rows: int,
        min_task_rows: int,
        encode: BlockTransform = unchanged,
        order: str = "F",
    ) -> Shards:
        """Hash-partition rows with unique keys into groups of at most about ``max_group_rows``.

        Given enough data, each task gets at least ``min_task_rows`` to justify its startup cost.
        """
        num_tasks = max(blocks.count // min_task_rows, MIN_TASKS)
        num_groups = num_tasks * math.ceil(blocks.count / (num_tasks * max_group_rows))

        def hash_partitioner(block: Block) -> np.ndarray:
            return (uniform(block.keys) * num_groups).astype(np.int64)

        return cls(blocks, hash_partitioner, num_groups, encode, num_tasks, order)

    def __enter__(self) -> Shards:
        return self

    def __exit__(self, *_: object) -> None:
        self._rdd.unpersist()

    def total(self, statistic: BlockStatistic) -> Any:
        """Sum ``statistic`` over all blocks, as in ``Blocks.total``."""
        return sum_over_blocks(self._rdd, lambda _, block: statistic(block))

    def totals(self, statistics: Sequence[BlockStatistic]) -> list[Any]:
        """Compute each statistic's ``total`` in one job. A statistic may return None for a block.

        If there are more cores than tasks, each task is replicated and the statistics are divided
        among the replicas. Unlike smaller tasks, replicas add no extra partial sums to transfer.
        """
        sc = self.spark.sparkContext
        num_tasks = self.tasks
        num_replicas = min(max(sc.defaultParallelism // num_tasks, 1), len(statistics))
        if num_replicas == 1:
            return list(self.total(lambda block: tuple(block.totals(statistics))))

        def compute_replica_statistics(task_idx: int, block: Block) -> dict[int, Any]:
            return {
                i: statistics[i](block)
                for i in range(task_idx // num_tasks, len(statistics), num_replicas)
            }

        sums = sum_over_blocks(
            reduce(RDD.union, [self._rdd] * num_replicas), compute_replica_statistics
        )
        return [sums[index] for index in range(len(statistics))]

    def summaries(
        self,
        emit: Callable[[Block], Iterable[tuple[int, Any]]],
        summarise: Callable[[Iterable], Any],
        num_tasks: int,
        blocks_per_batch: int = 1,
    ) -> dict[int, Any]:
        """Aggregate emitted values by key in one pass with a shuffle, as in ``Blocks.summaries``."""
        return summarise_blocks(self._rdd, emit, summarise, num_tasks, blocks_per_batch)

    def to_table(self, to_row: Callable[[Block], tuple], schema: str) -> DataFrame:
        """Return a DataFrame with one row per block."""
        return self.spark.createDataFrame(self._rdd.map(to_row), schema)

    @contextmanager
    def carrying(
        self, init_state: BlockTransform
    ) -> Iterator[tuple[Shards, Callable[[BlockTransform], None]]]:
        """Yield shards with state initialised by ``init_state``, and a function to update it.

        Updates are lazy: the next pass applies them and caches the result for later passes.
        """
        shards = copy.copy(self)
        transforms = []
        cached_rdds = []

        def update(transform: BlockTransform) -> None:
            transforms.append(transform)
            is_chained = len(transforms) % CHAINED_UPDATES
            source_rdd, steps = (
                (shards._rdd, [transform])
                if is_chained
                else (self._rdd, list(transforms))
            )
            shards._rdd = _persist_blocks(
                source_rdd.map(lambda block: reduce(lambda b, f: f(b), steps, block))
            )
            cached_rdds.append(shards._rdd)
            if len(cached_rdds) > 2:
                cached_rdds.pop(0).unpersist()

        try:
            update(init_state)
            yield shards, update
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()


def _persist_blocks(blocks: RDD) -> RDD:
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)
