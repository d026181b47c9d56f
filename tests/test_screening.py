"""Test that univariate feature ranking uses counts pre-aggregated by team pair where possible."""

import pytest

from tests import brute_force
from tipoff.plans import screening
from tipoff.plans.features import FEATURES


def test_mean_feature_auc_uses_preaggregated_counts(
    spark, league_dir, league_split, monkeypatch
):
    original_count_by_score = screening.count_by_score
    row_counts = []

    def count_by_score_spy(df, *columns):
        row_counts.append(df.count())
        return original_count_by_score(df, *columns)

    monkeypatch.setattr(screening, "count_by_score", count_by_score_spy)
    actual = dict(
        screening.single_feature_auc(spark, league_dir)
        .select("feature", "auc")
        .collect()
    )
    train = league_split[league_split.split_name == "train"]
    scores = train[list(FEATURES)].astype(float).round(9)
    labels = train.home_team_wins.to_numpy()
    expected = {
        name: brute_force.auc(scores[name].to_numpy(), labels) for name in FEATURES
    }
    assert actual == pytest.approx(expected)
    assert sum(row_counts) < len(train) * len(FEATURES) / 2


def test_feature_correlations_do_not_cache_games(
    spark, league_split, monkeypatch, cached
):
    monkeypatch.setattr(
        screening, "split_features", lambda *_: spark.createDataFrame(league_split)
    )
    actual = {
        (a, b): value
        for a, b, value in screening.feature_correlations(spark, "").collect()
    }
    train = league_split[league_split.split_name == "train"]
    first, second = FEATURES[-2:]
    assert actual[first, second] == pytest.approx(train[first].corr(train[second]))
    assert len(actual) == 1_770 and not cached
