"""Helpers for partitioning large tables into tasks of bounded size with few shuffles.

Spark reads these settings at execution time, so results must be materialized inside the ``with``
block. The settings only affect partitioning, never the resulting rows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000
COMPRESSED_BYTES_PER_TASK = 16 << 20
# Smaller tables are left to the planner, which can broadcast them or coalesce their partitions.
MIN_DEALT_ROWS = 100_000

_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

_settings_lock = threading.RLock()

Step = Callable[[DataFrame], DataFrame]


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged (the identity transform)."""
    return rows


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a multiple of the core count giving at most about ``ROWS_PER_TASK`` rows per task."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(-(-rows // (cores * ROWS_PER_TASK)), 1)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Cap the partition size so that the number of tasks scales with the row count ``rows``.

    Spark sizes tasks by compressed bytes. Narrow rows take over ten times as much memory in a sort
    or hash table, so with the default sizes a single task can use about a gigabyte.
    """
    to_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    size_limits = {
        name: min(to_bytes(spark.conf.get(name)), COMPRESSED_BYTES_PER_TASK)
        for name in _SIZE_SETTINGS
    }
    configured_partitions = spark.conf.get(
        _PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    with _override_settings(
        spark,
        size_limits
        | {
            _PARTITIONS_SETTING: max(
                int(configured_partitions), task_count(spark, rows)
            )
        },
    ):
        yield


@contextmanager
def dealt_by(spark: SparkSession, rows: int, key: str) -> Iterator[Step]:
    """Yield a transform that co-partitions tables by ``key``, sized for the row count ``rows``.

    Aggregations and joins whose keys include ``key`` then need no further shuffle. ``key`` must
    not be skewed.
    """
    if rows < MIN_DEALT_ROWS:
        yield as_they_are
    else:
        with bounded_tasks(spark, rows), _override_settings(
            spark, {_ALL_KEYS_SETTING: False}
        ):
            yield lambda df: df.repartition(task_count(spark, rows), key)


@contextmanager
def kept_together(rows: DataFrame, key: str) -> Iterator[Step]:
    """Co-partition with ``dealt_by``, unless a ``key`` value has over ``ROWS_PER_TASK`` rows.

    In that case the transform is a no-op, and each aggregation and join shuffles by all its keys
    as usual.
    """
    spark = rows.sparkSession
    key_counts = rows.groupBy(key).count()
    total_rows, max_key_rows = (
        key_counts.selectExpr("sum(count)", "max(count)").fillna(0).first()
    )
    if max_key_rows > ROWS_PER_TASK:
        with bounded_tasks(spark, total_rows):
            yield as_they_are
    else:
        with dealt_by(spark, total_rows, key) as repartition:
            yield repartition


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, int | bool]
) -> Iterator[None]:
    """Temporarily override session settings.

    The lock prevents one thread from saving another thread's overrides as the original values.
    """
    with _settings_lock:
        originals = {name: spark.conf.get(name, None) for name in values}
        try:
            for name, value in values.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, original in originals.items():
                if original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)
