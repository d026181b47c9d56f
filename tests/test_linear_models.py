import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tests import brute_force
from tests.examples import (
    to_dataframe,
    to_vector_dataframe,
    predict_probabilities,
    make_classification_data,
    with_edge_case_features,
)
from tipoff.ml import blocks as blocks_module
from tipoff.ml.blocks import CachedBlocks
from tipoff.ml.group_models import auc_per_group
from tipoff.ml.linear import LinearDiscriminant
from tipoff.ml.logistic import Logistic, TunedLogistic
from tipoff.ml.moments import Moments
from tipoff.ml.stages import LabelError
from tipoff.operators.splits import ordered_train_test_split


@pytest.mark.parametrize(
    ("estimator", "learn"),
    [
        (LinearDiscriminant, brute_force.discriminant),
        (Logistic, brute_force.logistic),
        (lambda: TunedLogistic(orderCol="ordinal"), brute_force.tuned_logistic),
    ],
    ids=["discriminant", "logistic", "tuned"],
)
def test_handles_collinear_constant_and_large_magnitude_features(
    spark, estimator, learn
):
    x, y = make_classification_data(400, 3)
    x = with_edge_case_features(x)
    model = estimator().fit(to_vector_dataframe(spark, x[:300], y[:300]))
    expected = brute_force.sigmoid(learn(x[:300], y[:300])(x))
    assert predict_probabilities(
        model, to_vector_dataframe(spark, x, y)
    ) == pytest.approx(expected, abs=1e-7)


def test_logistic_matches_mllib(spark):
    df = to_vector_dataframe(spark, *make_classification_data(300, 4))
    model = Logistic(strength=0.1, standardization=False).fit(df)
    mllib_model = LogisticRegression(
        regParam=1 / 30, standardization=False, tol=1e-12
    ).fit(df)
    assert predict_probabilities(model, df) == pytest.approx(
        predict_probabilities(mllib_model, df), abs=1e-6
    )


def test_logistic_converges_on_separable_data_with_outlier(spark):
    x = np.array([[-2.0, 1], [-1, 0], [-0.1, 3], [0.1, 2], [1, 1], [500, -40]])
    y = np.array([0, 0, 0, 1, 1, 1])
    df = to_vector_dataframe(spark, x, y)
    expected = brute_force.sigmoid(brute_force.logistic(x, y, 1e4)(x))
    assert predict_probabilities(Logistic(strength=1e4).fit(df), df) == pytest.approx(
        expected, abs=1e-6
    )


def test_tuning_requires_five_rows_per_class(spark):
    x, _ = make_classification_data(30, 2)
    with pytest.raises(LabelError, match="at least 5"):
        TunedLogistic(orderCol="ordinal").fit(
            to_vector_dataframe(spark, x, (np.arange(30) < 4).astype(int))
        )


def test_tree_aggregation_merges_moments_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "FAN_IN", 3)
    x, y = make_classification_data(500, 2)
    x = with_edge_case_features(x)
    with CachedBlocks(
        to_vector_dataframe(spark, x, y, partitions=11), "features"
    ) as blocks:
        moments = blocks.total(lambda block: Moments.of(block.features))
    assert moments.count == 500
    assert moments.deviation[2] == 0
    assert moments.scatter / 499 == pytest.approx(np.cov((x - x[0]).T), abs=1e-6)


def test_evicted_blocks_are_recomputed_with_same_rows(spark):
    x, y = make_classification_data(6000, 60)
    with CachedBlocks(
        to_vector_dataframe(spark, x, y, partitions=1), "features", "label", "row_no"
    ) as blocks:
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        actual = blocks.total(
            lambda block: np.bincount(block.keys, 1 + block.labels, 6000)
        )
    assert actual.tolist() == (1 + y).tolist()


@pytest.mark.parametrize("rows_per_task", [10**6, 150, 1])
def test_group_models_match_for_single_task_and_distributed_training(
    spark, rows_per_task
):
    x, y = make_classification_data(600, 3)
    league_expr = "CASE WHEN row_no < 1 THEN 9 WHEN row_no < 100 THEN NULL ELSE int(row_no > 400) END"
    df = to_dataframe(spark, x, y).selectExpr("*", f"{league_expr} AS league")
    split_df = ordered_train_test_split(df, ["row_no"], within=["league"])
    result_df = auc_per_group(
        split_df, "league", ["f0", "f1", "f2"], "home_team_wins", rows_per_task
    )

    expected = {9: (0, 1, None)}
    for league, row_slice, train_size in (
        (None, slice(1, 100), 69),
        (0, slice(100, 401), 210),
    ):
        test_mask = np.arange(row_slice.stop - row_slice.start) >= train_size
        auc = brute_force.holdout_auc(
            brute_force.logistic, x[row_slice], y[row_slice], test_mask
        )
        expected[league] = (train_size, test_mask.sum(), pytest.approx(auc))
    actual = {row.league: row[1:] for row in result_df.collect()}
    assert actual.pop(1)[:2] == (139, 60)
    assert actual == expected


def test_linear_discriminant_does_not_cache_training_data(spark, cached):
    x, y = make_classification_data(200, 3)
    df = to_vector_dataframe(spark, x, y)
    expected = brute_force.sigmoid(brute_force.discriminant(x, y)(x))
    assert predict_probabilities(LinearDiscriminant().fit(df), df) == pytest.approx(
        expected
    )
    assert not cached
