"""Building histograms and splitting nodes in chunks gives identical trees with bounded memory."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tipoff.ml import hashing, tree_nodes
from tipoff.ml.binning import BINS
from tipoff.ml.parcels import make_records
from tipoff.ml.tree_nodes import (
    NODE_DTYPE,
    WeightedSample,
    SplitRule,
    build_histogram,
    route_to_leaves,
)


def random_sample(n_rows, n_features):
    rng = np.random.default_rng(0)
    bins = rng.integers(BINS, size=(n_rows, n_features), dtype=np.uint8)
    return WeightedSample(
        bins,
        rng.integers(2, size=n_rows, dtype=np.int8),
        rng.integers(1, 4, size=n_rows),
    )


def make_root_node(sample):
    weight = sample.draws.sum()
    return make_records(
        NODE_DTYPE, path=[1], weight=weight, share=sample.draws @ sample.labels / weight
    )


@pytest.mark.parametrize("nodes", [2, 150])
@pytest.mark.parametrize("slots", [2, 5])
def test_histogram_is_exact_for_large_and_small_nodes(nodes, slots):
    sample = random_sample(600, 5)
    rng = np.random.default_rng(1)
    features = rng.random((nodes, 5)).argsort(axis=1)[:, :slots]
    rows = np.arange(0, 600, 2)
    node_indices = rng.integers(nodes, size=300)
    weight, positives = Counter(), Counter()
    for row, node_index in zip(rows, node_indices):
        for slot, feature in enumerate(features[node_index]):
            cell = (node_index * slots + slot) * BINS + sample.bins[row, feature]
            weight[cell] += sample.draws[row]
            positives[cell] += sample.draws[row] * sample.labels[row]
    expected = [(cell, weight[cell], positives[cell]) for cell in sorted(weight)]
    assert list(zip(*build_histogram(features, sample, rows, node_indices))) == expected


@pytest.mark.parametrize(
    ("slots", "random_thresholds"), [(9, False), (3, False), (3, True)]
)
def test_tree_is_independent_of_chunk_size(monkeypatch, slots, random_thresholds):
    sample = random_sample(800, 9)
    rule = SplitRule(9, slots, random_thresholds, 30, 0)
    tree = rule.grow_from(make_root_node(sample), sample)
    monkeypatch.setattr(tree_nodes, "CELLS_PER_STEP", 64)
    assert rule.grow_from(make_root_node(sample), sample).tolist() == tree.tolist()
    leaves = route_to_leaves(tree, np.zeros(800, int), sample.bins)
    assert (
        np.bincount(leaves, sample.draws)[leaves].tolist()
        == tree["weight"][leaves].tolist()
    )


def test_peak_memory_stays_below_four_bytes_per_feature_value():
    sample = random_sample(50_000, 60)
    tracemalloc.start()
    SplitRule(60, 60, False, 3, 0).grow_from(make_root_node(sample), sample)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 4 * sample.bins.size


def test_reordering_rows_by_node_does_not_change_tree(monkeypatch):
    sample = random_sample(3_000, 9)
    rule = SplitRule(9, 3, False, 30, 0)
    trees = set()
    for levels in (1, tree_nodes.LEVELS_PER_COPY, 1_000):
        monkeypatch.setattr(tree_nodes, "LEVELS_PER_COPY", levels)
        trees.add(rule.grow_from(make_root_node(sample), sample).tobytes())
    assert len(trees) == 1


def test_bootstrap_weights_match_inverse_poisson_cdf_including_tail():
    ids = np.arange(100_000)
    expected = hashing._POISSON_CDF.searchsorted(hashing.uniform(3, ids), "right")
    assert expected.max() > hashing._COMPARED_STEPS
    assert np.array_equal(hashing.poisson(3, ids), expected)
