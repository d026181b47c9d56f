"""Test calibration, model promotion and the season outlook against brute-force references."""

from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.compare import run_sql
from tests.league import write_tables
from tipoff.plans import model_service
from tipoff.plans.features import FEATURES
from tipoff.plans.features_sql import UPCOMING_FEATURES
from tipoff.plans.outlook import simulate_season_outlook, season_outlook
from tipoff.plans.result_feed_sql import MERGED_GAME_RESULTS
from tipoff.plans.scoring import UPCOMING_GAME_SCHEMA
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.outputs import load_model

PREDICTIONS_SCHEMA = (
    "game_id long, game_date_est int, home_team_id long, visitor_team_id long, season int, "
    "probability double"
)


def reference_probabilities(train, test):
    decision_function = brute_force.logistic(
        features(train), train.home_team_wins.to_numpy()
    )
    return brute_force.sigmoid(decision_function(features(test)))


def features(pdf):
    return pdf[list(FEATURES)].to_numpy(float)


def coefficients(folder, role):
    return load_model(folder / f"{role}_model").stages[-1]["coefficients"]


def test_holdout_calibration(spark, league_dir, league_split):
    train, test = (
        league_split[league_split.split_name == name] for name in ("train", "test")
    )
    p = reference_probabilities(train, test)
    y = test.home_team_wins.to_numpy()
    bins = model_service.holdout_calibration(spark, league_dir).collect()
    calibration_error = np.abs(
        np.bincount((10 * p).clip(max=9).astype(int), p - y)
    ).sum() / len(y)
    for bin_index, row in zip(range(10), bins, strict=True):
        in_bin = (10 * p).clip(max=9).astype(int) == bin_index
        rates = (p[in_bin].mean(), y[in_bin].mean()) if in_bin.any() else (None, None)
        expected = (
            bin_index,
            in_bin.sum(),
            *rates,
            ((p > 0.5) == y).mean(),
            calibration_error,
        )
        assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_both_models_are_evaluated_on_new_games(
    spark, league, league_dir, league_split, folder
):
    merged = run_sql(MERGED_GAME_RESULTS, league_dir).to_pandas()
    new_games = merged[
        (merged.merge_action == "inserted") & merged.home_team_wins.isin([0, 1])
    ]
    tables = {
        **league,
        "upcoming_games": new_games[UPCOMING_GAME_SCHEMA.names].to_dict("records"),
    }
    eval_pdf = run_sql(
        UPCOMING_FEATURES, write_tables(Path(folder.path), tables)
    ).to_pandas()
    eval_pdf = eval_pdf[np.isfinite(features(eval_pdf)).all(1)].merge(
        new_games[["game_id", "home_team_wins"]]
    )
    y = eval_pdf.home_team_wins.to_numpy()

    incumbent, challenger = model_service.retrain_and_promote(
        spark, league_dir, folder.path
    ).collect()
    for row, train in (
        (incumbent, league_split.query("split_name == 'train'")),
        (challenger, league_split),
    ):
        p = reference_probabilities(train, eval_pdf)
        expected = (len(train), len(y), brute_force.auc(p, y), ((p - y) ** 2).mean())
        assert row[1:5] == pytest.approx(expected)
    assert challenger.is_live == (challenger.auc > incumbent.auc) != incumbent.is_live
    winner = challenger if challenger.is_live else incumbent
    assert coefficients(folder, "live") == coefficients(folder, winner.model_role)


def test_incumbent_stays_live_when_interrupted_or_without_new_games(
    spark, league, league_dir, folder, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_service, "write_csv_report", raise_interrupted)
        model_service.retrain_and_promote(spark, league_dir, folder.path)
    assert coefficients(folder, "live") == coefficients(folder, "incumbent")
    no_updates_dir = write_tables(tmp_path / "quiet", {**league, "game_updates": []})
    rows = model_service.retrain_and_promote(
        spark, no_updates_dir, folder.path
    ).collect()
    assert [row[2:] for row in rows] == [(0, None, None, True), (0, None, None, False)]


def test_simulated_outlook_approximates_exact_enumeration(spark):
    league_by_team = {1: 7, 2: 7, 3: 7, 4: None, 5: None}
    games = [
        (1, 2, 0.7),
        (2, 3, 0.5),
        (3, 1, 0.9),
        (1, 4, 0.2),
        (4, 5, 0.4),
        (5, 2, 0.6),
    ]
    expected_wins = Counter()
    first_place_probs = Counter()
    for outcome in product(*(((home, p), (away, 1 - p)) for home, away, p in games)):
        wins, prob = Counter(team for team, _ in outcome), np.prod(
            [p for _, p in outcome]
        )
        for team, league in league_by_team.items():
            league_wins = [
                wins[other]
                for other in league_by_team
                if league_by_team[other] == league
            ]
            expected_wins[team] += prob * wins[team]
            first_place_probs[team] += (
                prob
                * (wins[team] == max(league_wins))
                / league_wins.count(max(league_wins))
            )

    rows = [(i, 44200, home, away, 2020, p) for i, (home, away, p) in enumerate(games)]
    ignored = [
        (0, 44100, 3, 2, 2020, 0.1),
        (8, 44200, 1, 1, 2020, 0.5),
        (9, 1, 1, 2, 2020, None),
    ]
    teams = create_local_dataframe(
        spark, league_by_team.items(), "team_id long, league_id long"
    )
    actual, reordered = (
        sorted(
            simulate_season_outlook(
                create_local_dataframe(spark, input_rows, PREDICTIONS_SCHEMA), teams
            ).collect()
        )
        for input_rows in (rows + ignored, ignored + rows[::-1])
    )
    assert [row.first_place_chance for row in reordered] == pytest.approx(
        [r[-1] for r in actual]
    )
    for row, (team, league) in zip(actual, league_by_team.items(), strict=True):
        assert row[:4] == (2020, team, league, sum(team in game[:2] for game in games))
        assert row.expected_wins == pytest.approx(expected_wins[team])
        assert row.first_place_chance == pytest.approx(
            first_place_probs[team], abs=0.015
        )


def test_first_place_probabilities_sum_to_one_per_league(spark, sample_dir):
    teams = season_outlook(spark, sample_dir).toPandas()
    totals = teams.groupby(
        ["season", "league_id"], dropna=False
    ).first_place_chance.sum()
    assert totals.tolist() == pytest.approx([1] * len(totals), abs=1e-9)
    assert teams.expected_wins.sum() == pytest.approx(teams.games.sum() / 2)
