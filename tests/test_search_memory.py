"""Test the memory usage of block scans, which aggregate rows without caching them."""

import numpy as np
import pytest
from tipoff.functions.arrays import feature_array
from tipoff.ml import blocks


@pytest.mark.parametrize(("rows", "total"), [(0, None), (3, 3), (100, 4950)])
def test_block_scan_sums_all_rows_without_caching(spark, cached, rows, total):
    scan = blocks.BlockScan(spark.range(rows, numPartitions=4), feature_array(["id"]))
    assert scan.total(lambda block: block.features.sum()) == total and not cached
