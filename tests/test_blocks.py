"""Tests for bounded memory usage and shuffle file cleanup in ``CachedBlocks``."""

import weakref
from pathlib import Path

import numpy as np

from tipoff.functions.arrays import feature_array
from tipoff.ml.blocks import CachedBlocks

BATCH_SIZE_CONFIG_KEY = "spark.sql.inMemoryColumnarStorage.batchSize"


def test_each_block_is_cached_in_separate_batch(spark, configure):
    configure(BATCH_SIZE_CONFIG_KEY, 5_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    num_cores = spark.sparkContext.defaultParallelism
    with CachedBlocks(
        spark.range(30 * num_cores, numPartitions=num_cores), feature_array(["id"])
    ) as blocks:
        plan_leaves = (
            blocks._packed.select("data")
            ._jdf.queryExecution()
            .withCachedData()
            .collectLeaves()
        )
        num_batches = plan_leaves.head().cacheBuilder().cachedColumnBuffers().count()
        assert num_batches == blocks.total(lambda _: 1) == 3 * num_cores
    assert spark.conf.get(BATCH_SIZE_CONFIG_KEY) == "5000"


def test_task_streams_values_with_bounded_buffering(spark):
    def emit_live_counts(_):
        live_values = weakref.WeakValueDictionary()
        for index in range(1_000):
            live_values[index] = value = np.array([len(live_values)])
            yield index % 2, value

    with CachedBlocks(spark.range(1), feature_array(["id"])) as blocks:
        peak_live_counts = blocks.summaries(
            emit_live_counts, lambda values: max(values).item(), 2
        )
    assert peak_live_counts.keys() == {0, 1} and max(peak_live_counts.values()) < 500


def test_aggregation_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    with CachedBlocks(spark.range(100), feature_array(["id"])) as blocks:
        files_before = list_shuffle_files()
        assert blocks.summaries(lambda block: [(0, len(block.keys))], sum, 2) == {
            0: 100
        }
        assert list_shuffle_files() <= files_before
        assert blocks.total(lambda block: len(block.keys)) == 100


def test_blocks_are_aggregated_without_row_rdd_conversion(spark, monkeypatch):
    df = spark.range(100)
    monkeypatch.setattr(type(df), "rdd", property(lambda _: 1 / 0))
    with CachedBlocks(df, feature_array(["id"])) as blocks:
        assert blocks.total(lambda block: block.features.sum()) == 4950
        assert blocks.total(lambda block: [block.features.sum()], together=100) == [
            4950
        ]
