"""Test model-fitting jobs against brute-force references on the small league dataset."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import run_sql
from tipoff.ml.catalog import CLASSIFIER_NAMES
from tipoff.ml.tasks import run_concurrently
from tipoff.plans import classifiers, forecasts, screening
from tipoff.plans.features import FEATURES
from tipoff.plans.features_sql import MATCHUP_FEATURES, UPCOMING_FEATURES
from tipoff.plans.forecasts_sql import ROC_AUC
from tipoff.plans.holdout import split_features
from tipoff.plans.scoring import UPCOMING_GAME_SCHEMA, score_upcoming_games
from tipoff.plans.team_form_sql import POINT_IN_TIME_MEANS, TRAIN_ONLY_MEANS
from tipoff.streaming.predictions import stream_score_upcoming


def to_features_and_labels(pdf, features=FEATURES):
    return pdf[list(features)].to_numpy(float), pdf.home_team_wins.to_numpy()


@pytest.fixture(scope="module")
def train(league_split):
    return league_split[league_split.split_name == "train"]


@pytest.fixture(scope="module")
def test(league_split):
    return league_split[league_split.split_name == "test"].sort_values("row_no")


@pytest.mark.parametrize(
    ("job", "learn"),
    [
        (classifiers.clf_linear_discriminant, brute_force.discriminant),
        (classifiers.clf_logistic, brute_force.logistic),
        (classifiers.clf_logistic_cv, brute_force.tuned_logistic),
    ],
)
def test_linear_classifiers_match_reference(spark, league_dir, train, test, job, learn):
    scores = job(spark, league_dir).toPandas().sort_values("row_no")
    expected = brute_force.sigmoid(
        learn(*to_features_and_labels(train))(to_features_and_labels(test)[0])
    )
    assert scores.game_id.tolist() == test.game_id.tolist()
    assert scores.probability.tolist() == pytest.approx(expected, abs=1e-6)


def test_classifiers_score_all_test_games_without_label_leakage(
    spark, league_dir, test, monkeypatch
):
    split_df = split_features(spark, league_dir)
    flipped_label = F.expr(
        "if(split_name = 'test', 1 - home_team_wins, home_team_wins)"
    )
    splits = {
        "true": split_df,
        "flipped": split_df.withColumn("home_team_wins", flipped_label),
    }
    monkeypatch.setattr(
        classifiers, "split_features", lambda _, variant: splits[variant]
    )

    def run_classifier(case):
        scores = getattr(classifiers, f"clf_{case[0]}")(spark, case[1]).drop("chosen_c")
        assert [dtype for _, dtype in scores.dtypes] == [
            "bigint",
            "bigint",
            "int",
            "double",
        ]
        return scores.toPandas().sort_values("row_no")

    cases = [
        (name, variant) for name in reversed(CLASSIFIER_NAMES) for variant in splits
    ]
    results = dict(zip(cases, run_concurrently(spark, run_classifier, cases)))
    for name in CLASSIFIER_NAMES:
        original, flipped = (results[name, variant] for variant in splits)
        assert original.row_no.tolist() == test.row_no.tolist(), name
        assert (
            original.probability.between(0, 1).all()
            and original.probability.nunique() > 1
        ), name
        assert original.probability.tolist() == pytest.approx(
            flipped.probability.tolist()
        ), name


def test_knn_probabilities_and_approximate_recall(spark, league_dir, train, test):
    (x, y), ids = to_features_and_labels(train), train.row_no.to_numpy()
    scale = brute_force.fit_standardiser(x)
    nearest = np.array(
        [
            brute_force.nearest(scale(x), ids, q)[0]
            for q in scale(to_features_and_labels(test)[0])
        ]
    )
    scores = classifiers.clf_knn(spark, league_dir).toPandas().sort_values("row_no")
    assert scores.probability.tolist() == pytest.approx(y[nearest].mean(axis=1))

    actual = classifiers.approx_nearest_games(spark, league_dir).toPandas()
    true_pairs = set(zip(test.row_no.repeat(5), ids[nearest].ravel()))
    assert len(actual) == len(true_pairs)
    assert len(
        true_pairs & set(zip(actual.row_no, actual.neighbour_row_no))
    ) >= 0.9 * len(actual)


@pytest.mark.parametrize(
    ("job", "learn"),
    [
        (score_upcoming_games, brute_force.logistic),
        (stream_score_upcoming, brute_force.discriminant),
    ],
)
def test_upcoming_games_are_scored_with_training_statistics(
    spark, league_dir, train, job, learn
):
    upcoming = (
        run_sql(UPCOMING_FEATURES, league_dir)
        .to_pandas()
        .sort_values(UPCOMING_GAME_SCHEMA.names)
    )
    x = upcoming[list(FEATURES)].to_numpy(float)
    expected = brute_force.sigmoid(
        learn(*to_features_and_labels(train))(np.where(np.isfinite(x), x, np.nan))
    )
    scores = job(spark, league_dir)
    assert scores.drop("probability").schema == UPCOMING_GAME_SCHEMA
    assert scores.where("probability IS NULL").count() == np.isnan(expected).sum() > 0
    actual = scores.toPandas().sort_values(UPCOMING_GAME_SCHEMA.names).probability
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_approximate_quantiles_are_observed_values_within_rank_error(
    spark, league_dir, league_split
):
    quantiles = screening.approx_feature_quantiles(spark, league_dir).collect()
    assert len({row[:3] for row in quantiles}) == 2 * 60 * 7
    for split_name, feature, pct, value in quantiles:
        diffs = league_split[feature][league_split.split_name == split_name] - value
        assert diffs.abs().min() < 1e-9
        assert (diffs < 1e-9).sum() >= (pct / 100 - 0.001) * len(diffs) - 1
        assert (diffs < -1e-9).sum() <= (pct / 100 + 0.001) * len(diffs) + 1


def test_approximate_auc_and_roc_handle_edge_case_forecasters(spark, league_dir):
    exact = (
        run_sql(ROC_AUC, league_dir).to_pandas().set_index("forecaster").sort_index()
    )
    estimated = (
        forecasts.approx_roc_auc(spark, league_dir).toPandas().set_index("forecaster")
    )
    estimated = estimated.sort_index().rename(columns={"approx_auc": "auc"})
    pd.testing.assert_frame_equal(estimated, exact.drop(columns="auc_rank"), atol=0.002)
    point_counts = (
        forecasts.approx_roc_curve(spark, league_dir).groupBy("forecaster").count()
    )
    assert dict(point_counts.collect()) == dict.fromkeys(exact.dropna().index, 100)
