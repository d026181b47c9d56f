"""NumPy reference checks for team ratings, feature permutation and forecaster comparisons."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import run_sql
from tests.examples import make_classification_data
from tipoff.operators import ratings
from tipoff.operators.ratings import compute_team_ratings
from tipoff.plans.features import FEATURES
from tipoff.plans.forecasts import compare_with_tips, model_vs_forecasters
from tipoff.plans.loads_sql import CLEAN_GAMES
from tipoff.plans.team_form import team_strength_ratings
from tipoff.sources.local import create_local_dataframe

RESULTS_SCHEMA = "season int, home_team_id long, visitor_team_id long, pts_home double, pts_away double"


@pytest.fixture(scope="module")
def holdout(league_split):
    """Return the league's test set and a logistic regression model fitted on its training set."""
    train, test = (
        league_split[league_split.split_name == name] for name in ("train", "test")
    )
    x = train[list(FEATURES)].to_numpy(float)
    y = train.home_team_wins.to_numpy()
    return test, brute_force.logistic(x, y)


def reference_ratings(games):
    rows = []
    for season, season_games in games.groupby("season"):
        teams, team_indices = np.unique(
            season_games[["home_team_id", "visitor_team_id"]], return_inverse=True
        )
        home, away = np.eye(len(teams))[team_indices.T]
        intercept_columns = np.eye(2).repeat(len(season_games), axis=0)
        design = np.hstack(
            [np.block([[home, -away], [away, -home]]), intercept_columns]
        )
        normal_matrix = design.T @ design + np.diag([1] * 2 * len(teams) + [0, 0])
        coefs = np.linalg.lstsq(
            normal_matrix,
            design.T @ np.append(season_games.pts_home, season_games.pts_away),
        )[0]
        attacks, defences = coefs[:-2].reshape(2, -1)
        for team, games_played, a, d in zip(
            teams, (home + away).sum(axis=0), attacks, defences
        ):
            rows.append((season, team, games_played, a, d, a + d, *coefs[-2:]))
    return np.array(rows)


def test_ratings_match_per_season_ridge_regression(spark, league_dir):
    games = run_sql(CLEAN_GAMES, league_dir).to_pandas().sort_values("row_no")
    games = games[games.home_team_id != games.visitor_team_id]
    games = (
        games[np.isfinite(games.pts_home + games.pts_away)].groupby("game_id").tail(1)
    )
    actual = np.array(sorted(team_strength_ratings(spark, league_dir).collect()))
    assert actual == pytest.approx(reference_ratings(games), abs=1e-4)


def test_constant_points_offset_changes_only_intercepts(spark):
    results = [(1, 2, 100.0, 90.0), (2, 1, 95.0, 99.0), (1, 3, 80.0, 81.0)]
    games = [
        (s, home, away, a + s, b + s)
        for s in (0, 10**8)
        for home, away, a, b in results
    ]
    ratings_df = compute_team_ratings(
        create_local_dataframe(spark, [*games, (-1, 1, 2, 7.0, 5.0)], RESULTS_SCHEMA)
    )
    single_game, baseline, shifted = np.split(
        np.array(sorted(ratings_df.collect())), [2, 5]
    )
    assert shifted - baseline == pytest.approx(
        np.tile([1e8, *[0] * 5, 1e8, 1e8], (3, 1)), abs=1e-4
    )
    assert single_game[:, 2:].tolist() == [[1, 0, 0, 0, 7, 5]] * 2
    assert (
        compute_team_ratings(
            create_local_dataframe(spark, [], RESULTS_SCHEMA)
        ).collect()
        == []
    )


def test_seasons_spanning_partitions_are_rated_without_materializing_each_iteration(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    games = [
        (
            season,
            *rng.choice(9, 2, replace=False).tolist(),
            *rng.normal(100, 9, 2).tolist(),
        )
        for season in [2004, 2005] * 40
    ]
    materialized_dfs = []
    original_materialize = ratings.materialize
    monkeypatch.setattr(
        ratings,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(ratings, "PAIRS_PER_PART", 25, raising=False)
    games_df = create_local_dataframe(spark, games, RESULTS_SCHEMA)
    actual = np.array(sorted(compute_team_ratings(games_df).collect()))
    assert actual == pytest.approx(reference_ratings(games_df.toPandas()), abs=1e-4)
    assert len(materialized_dfs) == 2


def reference_permutation_aucs(model, x, y, columns):
    aucs = []
    for repeat in range(1, 6):
        permuted = x.copy()
        permuted[:, columns] = np.roll(x[:, columns], -(repeat * len(x) // 6), axis=0)
        aucs.append(brute_force.auc(model(permuted), y))
    return aucs


def reference_comparison(games, forecasts):
    clean_forecasts = forecasts.dropna(subset=["forecaster", "score", "game_id"])
    clean_forecasts = clean_forecasts.sort_values(
        ["issued_at", "score"], na_position="first"
    )
    clean_forecasts = clean_forecasts.groupby(["forecaster", "game_id"]).tail(1)
    joined = clean_forecasts.merge(
        games.sort_values("row_no").groupby("game_id").tail(1), on="game_id"
    )
    for name, group in joined.groupby("forecaster"):
        negatives, positives = (
            group[group.home_team_wins == y][["probability", "score"]].values
            for y in (0, 1)
        )
        if min(len(negatives), len(positives)) < 2:
            yield name, len(group), None, None, None, "undecided"
            continue
        concordance = (positives[:, None] > negatives) + (
            positives[:, None] == negatives
        ) / 2
        diffs = concordance[..., 0] - concordance[..., 1]
        std_error = (
            sum(diffs.mean(axis).var(ddof=1) / diffs.shape[1 - axis] for axis in (0, 1))
            ** 0.5
        )
        leader = "model" if diffs.mean() > 0 else "forecaster"
        verdict = leader if abs(diffs.mean()) > 1.96 * std_error else "undecided"
        yield name, len(group), *map(
            pytest.approx, [*concordance.mean(axis=(0, 1)), std_error]
        ), verdict


def test_model_vs_forecasters_matches_reference(spark, league_dir, holdout):
    test, model = holdout
    games = test.assign(probability=model(test[list(FEATURES)].to_numpy(float)))
    expected = reference_comparison(
        games, pd.read_parquet(f"{league_dir}/forecasts.parquet")
    )
    assert sorted(
        map(tuple, model_vs_forecasters(spark, league_dir).collect())
    ) == list(expected)


def test_revised_tied_and_missing_forecasts_match_reference_for_all_verdicts(
    spark, many_partitions
):
    rng, (x, y) = np.random.default_rng(1), make_classification_data(400, 2)
    games = pd.DataFrame(
        {"row_no": range(400), "home_team_wins": y, "probability": x[:, 0]}
    )
    games["game_id"] = games.row_no % 390
    game_ids = rng.integers(10, 395, 900)
    random_scores = rng.choice([0, 1, np.nan], 900)
    scores = {"sharp": -x[game_ids, 1], "sharp ": 0.5, "coin": random_scores, None: 1.0}
    issued_at = pd.to_datetime(rng.choice([None, "2020-01-01", "2020-01-02"], 900))
    base_forecasts = pd.DataFrame({"game_id": game_ids, "issued_at": issued_at})
    forecaster_frames = [
        base_forecasts.assign(forecaster=name, score=score)
        for name, score in scores.items()
    ]
    forecasts = pd.concat(
        [*forecaster_frames, base_forecasts[:3].assign(forecaster="rare", score=0.1)]
    )
    result_df = compare_with_tips(
        spark.createDataFrame(games), spark.createDataFrame(forecasts)
    )
    actual = sorted(map(tuple, result_df.collect()))
    assert actual == list(reference_comparison(games, forecasts))
    assert {row[-1] for row in actual} == {"model", "forecaster", "undecided"}
