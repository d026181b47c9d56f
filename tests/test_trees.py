from functools import reduce
from operator import add

import numpy as np
import pytest

from tests import brute_force
from tests.examples import (
    to_vector_dataframe,
    predict_probabilities,
    make_classification_data,
)
from tipoff.ml import forest, groves
from tipoff.ml.adaboost import AdaBoost
from tipoff.ml.binning import BINS, ValueRanges
from tipoff.ml.boosting import BoostedTrees
from tipoff.ml.forest import Forest


def make_low_cardinality_data(n_rows):
    """Generate data with so few distinct values that every threshold is a split candidate."""
    x, y = make_classification_data(n_rows, 4)
    return np.clip(x * 3, -5, 5).round(), y


def test_tree_selects_best_gini_splits(spark):
    x, y = make_low_cardinality_data(900)
    df = to_vector_dataframe(spark, x, y)
    model = Forest(idCol="row_no", maxDepth=3).fit(df)
    assert predict_probabilities(model, df) == pytest.approx(
        brute_force.tree_probabilities(x, y, 3)
    )


@pytest.mark.parametrize("randomised", [False, True])
def test_leaves_are_pure_unless_rows_have_identical_features(spark, randomised):
    x, y = make_low_cardinality_data(600)
    x[::3] = x[0]
    x = np.column_stack([x, np.zeros((600, 12))])
    df = to_vector_dataframe(spark, x, y)
    tree = Forest(
        idCol="row_no", sampleFeatures=randomised, randomThresholds=randomised
    )
    model = tree.fit(df, {tree.subtreeRows: 150})
    expected = [y[(x == row).all(axis=1)].mean() for row in x]
    assert predict_probabilities(model, df) == pytest.approx(expected)
    importances = model.featureImportances.toArray()
    assert importances.sum() == pytest.approx(1) and not importances[4:].any()


@pytest.mark.parametrize("random_thresholds", [False, True])
def test_forest_is_independent_of_partitioning(spark, monkeypatch, random_thresholds):
    x, y = make_classification_data(700, 5)
    test_df = to_vector_dataframe(spark, x[500:], y[500:])

    def fit_forest(n_partitions, **params):
        estimator = Forest(
            idCol="row_no",
            numTrees=3,
            bootstrap=True,
            sampleFeatures=True,
            randomThresholds=random_thresholds,
            **params,
        )
        return estimator.fit(to_vector_dataframe(spark, x[:500], y[:500], n_partitions))

    baseline = fit_forest(1, subtreeRows=10**6)
    reseeded = fit_forest(1, subtreeRows=10**6, seed=1)
    expected = predict_probabilities(baseline, test_df).tolist()
    assert predict_probabilities(reseeded, test_df).tolist() != expected
    monkeypatch.setattr(forest, "LEAVES_PER_GROVE", 14)
    monkeypatch.setattr(groves, "SUMMED_CELLS", 0)
    monkeypatch.setattr(forest, "SCORED_ROWS_PER_TASK", 9)
    partitioned = fit_forest(5, subtreeRows=150)
    assert partitioned["groveSizes"] == [2, 1]
    assert predict_probabilities(partitioned, test_df).tolist() == expected
    monkeypatch.setattr(forest, "MAX_BROADCAST_BYTES", 0)
    assert predict_probabilities(partitioned, test_df).tolist() == expected
    assert partitioned["importances"] == pytest.approx(baseline["importances"])


@pytest.mark.parametrize("estimator", [Forest(idCol="row_no"), AdaBoost(maxIter=1)])
def test_constant_features_predict_base_rate(spark, estimator):
    df = to_vector_dataframe(spark, np.ones((8, 2)), np.array([1, 1, 1, 0] * 2))
    model = estimator.fit(df)
    assert predict_probabilities(model, df) == pytest.approx([0.75] * 8)
    assert not model.featureImportances.toArray().any()


def test_bundling_shares_rows_across_trees_without_changing_predictions(
    spark, monkeypatch
):
    df = to_vector_dataframe(spark, *make_classification_data(900, 4))
    assign_bundles = groves.TreeGroup._bundles
    sizes = []

    def record_bundle_sizes(tree_group, top_nodes):
        bundle_ids = assign_bundles(tree_group, top_nodes)
        sizes.append(np.bincount(bundle_ids[bundle_ids >= 0]).mean())
        return bundle_ids

    monkeypatch.setattr(groves.TreeGroup, "_bundles", record_bundle_sizes)
    estimator = Forest(numTrees=30, bootstrap=True, sampleFeatures=True)
    bundled_probabilities = predict_probabilities(estimator.fit(df), df).tolist()
    monkeypatch.setattr(groves, "BUNDLE_WEIGHT", 0)
    assert (
        predict_probabilities(estimator.fit(df), df).tolist() == bundled_probabilities
    )
    assert sizes[0] > 4 and sizes[1] == 1


def test_adaboost_matches_reference_with_stored_weights(spark):
    x, y = make_low_cardinality_data(800)
    df = to_vector_dataframe(spark, x, y)
    model = AdaBoost(maxIter=8).fit(df)
    expected, importances = brute_force.adaboost(x, y, 8)
    assert predict_probabilities(model, df) == pytest.approx(expected)
    assert model.featureImportances.toArray() == pytest.approx(importances)


def test_adaboost_stays_finite_when_one_stump_is_perfect(spark):
    y = np.array([0, 0, 1, 1])
    df = to_vector_dataframe(spark, np.arange(4.0)[:, None], y, partitions=1)
    assert predict_probabilities(AdaBoost().fit(df), df) == pytest.approx(y, abs=1e-9)


def test_boosted_trees_match_reference_with_stored_margins(spark):
    x, y = make_low_cardinality_data(800)
    df = to_vector_dataframe(spark, x, y)
    model = BoostedTrees(maxIter=12, maxDepth=3).fit(df)
    assert predict_probabilities(model, df) == pytest.approx(
        brute_force.boosted_trees(x, y, 12, 3), abs=1e-5
    )
    assert model.featureImportances.toArray().argmax() == 1


def test_tree_splits_on_rare_flag_and_skewed_feature(spark):
    x = np.zeros((400_000, 2))
    x[:20, 0], x[-4000:, 1] = 1, np.arange(4000) % 100 + 1
    y = x.any(axis=1).astype(int)
    model = Forest(idCol="row_no").fit(to_vector_dataframe(spark, x, y))
    indices = np.r_[0:40, -4100:-3800]
    assert (
        predict_probabilities(
            model, to_vector_dataframe(spark, x[indices], y[indices])
        ).tolist()
        == y[indices].tolist()
    )


@pytest.mark.parametrize("shift", [0, -3, 7.4e9])
def test_bins_are_balanced_and_independent_of_partitioning(shift):
    rng = np.random.default_rng(0)
    values = np.append(rng.normal(shift, 1, 32_000), 1e15)
    edges = ValueRanges.of(values).edges()
    for reordered in (np.sort(values), rng.permutation(values)):
        assert (
            reduce(add, map(ValueRanges.of, np.array_split(reordered, 23))).edges()
            == edges
        )
    assert np.bincount(np.searchsorted(edges, values)) == pytest.approx(
        [1000] * BINS, rel=0.3
    )
