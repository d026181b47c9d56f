"""Tests that the boosting fast paths for large row groups match the general code paths."""

import numpy as np
import pytest

from tests.examples import to_vector_dataframe, make_classification_data
from tipoff.ml import binning, boosting
from tipoff.ml.binning import BINS, binned_shards
from tipoff.ml.blocks import Block
from tipoff.ml.boosting import Tree, _sum_gradients
from tipoff.ml.row_sets import TrainingProblem


@pytest.mark.parametrize("depth", [0, 1, 3])
def test_paired_feature_gradient_sums_match_single_feature_sums(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    num_rows = 60_000
    num_splits = 2**depth - 1
    bins = rng.integers(BINS, size=(num_rows, 6), dtype=np.uint8)
    block = Block(
        bins, rng.integers(2, size=num_rows), rng.integers(-(2**33), 2**33, num_rows)
    )
    tree = Tree(
        rng.integers(6, size=num_splits), rng.integers(8, 24, num_splits), None, None
    )
    problem = TrainingProblem(lambda batch: batch.features[:, 2] > 3, [5, 0, 3, 1, 4])
    level_args = (
        problem,
        tree,
        rng.integers(2, size=2 ** (depth - 1)) if depth else np.zeros(1, int),
    )
    paired_sums = _sum_gradients(
        *level_args, block._replace(features=np.asfortranarray(bins))
    )
    monkeypatch.setattr(boosting, "ROWS_PER_PAIRED_CELL", num_rows)
    assert np.array_equal(paired_sums, _sum_gradients(*level_args, block))


def test_column_wise_leaf_assignment_matches_row_wise():
    rng = np.random.default_rng(0)
    num_splits = boosting.COLUMN_WISE_NODES
    bins = rng.integers(BINS, size=(boosting.COLUMN_WISE_ROWS, 9), dtype=np.uint8)
    tree = Tree(
        rng.integers(9, size=num_splits),
        rng.integers(BINS, size=num_splits),
        None,
        None,
    )
    assert np.array_equal(tree.leaves(np.asfortranarray(bins)), tree.leaves(bins))


def test_large_groups_produce_one_shard_per_core(spark, monkeypatch):
    monkeypatch.setattr(binning, "ROWS_PER_LIGHT_TASK", 10)
    num_cores = spark.sparkContext.defaultParallelism
    df = to_vector_dataframe(spark, *make_classification_data(100 * num_cores, 2))
    with binned_shards(df, "features", "label", "row_no", large_groups=True) as (
        _,
        shards,
    ):
        assert shards.total(lambda block: (1, len(block.keys))) == (
            max(num_cores, 2),
            100 * num_cores,
        )
