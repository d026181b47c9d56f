"""Tests for computing bin edges across multiple blocks and assigning values to bins."""

import numpy as np

from tipoff.functions.arrays import feature_array
from tipoff.ml.binning import bin_edges, to_bins
from tipoff.ml.blocks import CachedBlocks
from tipoff.ml.row_sets import all_rows


def test_small_blocks_are_summarised_together(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    num_cores = spark.sparkContext.defaultParallelism
    summary_count = spark.sparkContext.accumulator(0)
    df = spark.range(100 * num_cores, numPartitions=num_cores).selectExpr("id % 3 AS x")
    with CachedBlocks(df, feature_array(["x"])) as blocks:
        edges = bin_edges(
            blocks, [lambda block: summary_count.add(1) or all_rows(block)]
        )
    assert edges == [[[0.5, 1.5]]] and summary_count.value <= num_cores


def test_value_on_bin_edge_is_assigned_to_lower_bin():
    values = np.array([-np.inf, 0, 0.5, 1, 30, 31, np.inf, np.nan])
    bins = to_bins([list(range(31)), []], np.column_stack([values, values]))
    assert bins.T.tolist() == [[0, 0, 1, 1, 30, 31, 31, 31], [0] * 8]
