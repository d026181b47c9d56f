"""Test that single-task and distributed league simulations agree on first-place probabilities."""

import numpy as np
import pytest

from tipoff.plans import outlook
from tipoff.sources.local import create_local_dataframe

PREDICTIONS_SCHEMA = (
    "game_id long, game_date_est int, home_team_id long, visitor_team_id long, season int, "
    "probability double"
)


def test_simulated_wins_are_materialized_only_for_large_leagues(spark, monkeypatch):
    rng = np.random.default_rng(0)
    games = [
        (
            game,
            44_000,
            *rng.choice(9, 2, replace=False).tolist(),
            2020,
            rng.uniform(0.3, 0.7),
        )
        for game in range(400)
    ]
    leagues = [(team, team // 4) for team in range(7)]
    teams = create_local_dataframe(spark, leagues, "team_id long, league_id long")
    materialized_cols = set()
    original_materialize = outlook.materialize
    monkeypatch.setattr(
        outlook,
        "materialize",
        lambda df: materialized_cols.update(df.columns) or original_materialize(df),
    )

    def simulate_first_place_probs():
        rows = outlook.simulate_season_outlook(
            create_local_dataframe(spark, games, PREDICTIONS_SCHEMA), teams
        ).collect()
        return sorted((row.team_id, row.first_place_chance) for row in rows)

    single_task = simulate_first_place_probs()
    assert len(single_task) == 9 and "wins" not in materialized_cols
    monkeypatch.setattr(outlook, "TEAMS_PER_TASK", 2)
    assert np.array(simulate_first_place_probs()) == pytest.approx(
        np.array(single_task), abs=1e-12
    )
    assert "wins" in materialized_cols
