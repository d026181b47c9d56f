"""Per-team season projections based on the predictions for all upcoming games.

First-place probability is estimated by Monte Carlo simulation. Random draws are keyed by game id,
so both teams get the same outcomes regardless of partitioning, without being co-located in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml.blocks import as_matrix
from tipoff.ml.hashing import uniform
from tipoff.ml.stages import PROBABILITY
from tipoff.ml.tasks import ship_package
from tipoff.operators.cleaning import latest_per_key
from tipoff.operators.joins import lookup_join
from tipoff.plans.game_context import TEAM_KEYS
from tipoff.plans.scoring import score_upcoming_games
from tipoff.schemas import AWAY, GAME_DATE, HOME
from tipoff.sources.inputs import read_input
from tipoff.sources.scratch import materialize

# 16,384 simulations give a standard error below 0.004. Splitting them into series keeps rows small.
SERIES, SEASONS_PER_SERIES = 16, 1_024
GAMES_PER_CHUNK = 256
# A league within both limits is simulated in a single task to avoid shuffling its win counts.
TEAMS_PER_TASK, SIDES_PER_TASK = 256, 50_000

_TEAM_KEY = ("season", "team_id", "league_id")
_LEAGUE_KEY = ("season", "league_id")
_LEAGUE_SERIES_KEY = (*_LEAGUE_KEY, "series")


def season_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each team's expected wins in upcoming games and probability of winning its league."""
    predictions = score_upcoming_games(spark, data_dir, output_dir, model_dir)
    return simulate_season_outlook(predictions, read_input(spark, data_dir, "teams"))


def simulate_season_outlook(
    predictions: DataFrame, teams: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute ``games``, ``expected_wins`` and ``first_place_chance`` per season and team.

    Games are deduplicated by id, keeping the latest scheduled date. Games without a probability or
    a distinct opponent are excluded. Teams that tie for the most wins share first place equally.
    """
    valid_games = predictions.dropna(subset=PROBABILITY).filter(
        f"{HOME.team_key} != {AWAY.team_key}"
    )
    games = latest_per_key(valid_games, ["game_id"], [GAME_DATE, "season", *TEAM_KEYS])
    exploded_teams = F.posexplode(F.array(*TEAM_KEYS)).alias("is_visitor", "team_id")
    team_games = games.select("season", "game_id", PROBABILITY, exploded_teams)
    team_games = materialize(
        lookup_join(team_games, teams.select("team_id", "league_id"), ["team_id"])
    )
    expected_wins = team_games.groupBy(*_TEAM_KEY).agg(
        F.count("*").alias("games"),
        F.sum(F.abs(F.col("is_visitor") - F.col(PROBABILITY))).alias("expected_wins"),
    )
    is_large = (F.count("*") > TEAMS_PER_TASK) | (F.sum("games") > SIDES_PER_TASK)
    leagues = expected_wins.groupBy(*_LEAGUE_KEY).agg(is_large.alias("is_large"))
    large_leagues = materialize(leagues.filter("is_large").select(*_LEAGUE_KEY))
    small_league_games, large_league_games = (
        lookup_join(team_games, large_leagues, _LEAGUE_KEY, how=how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    chances = _first_place_chances_in_memory(small_league_games, seed)
    if not large_leagues.isEmpty():
        chances = chances.unionByName(
            _first_place_chances_distributed(_simulate_wins(large_league_games, seed))
        )
    return lookup_join(expected_wins, chances, ["season", "team_id"])


def _first_place_chances_in_memory(team_games: DataFrame, seed: int) -> DataFrame:
    """Compute each team's ``first_place_chance`` for leagues that fit in a single task."""

    def simulate_league(league: pa.Table) -> pa.Table:
        league = league.sort_by("team_id")
        team_ids, team_offsets = np.unique(
            league["team_id"].to_numpy(), return_index=True
        )
        wins = np.zeros((SERIES, len(team_ids), SEASONS_PER_SERIES))
        for batch in _simulate_batches(seed, league.to_batches()):
            team_indices = team_ids.searchsorted(batch["team_id"].to_numpy())
            wins[batch["series"].to_numpy(), team_indices] += as_matrix(batch["wins"])
        is_leader = wins == wins.max(axis=1, keepdims=True)
        # Sum seasons sequentially to match the floating-point rounding of the distributed path.
        series_totals = (is_leader / is_leader.sum(axis=1, keepdims=True)).cumsum(
            axis=2
        )[..., -1]
        chances = series_totals.sum(axis=0) / (SERIES * SEASONS_PER_SERIES)
        team_keys = league.select(["season", "team_id"]).take(team_offsets)
        return team_keys.append_column("first_place_chance", pa.array(chances))

    ship_package(team_games.sparkSession)
    schema = team_games.select("season", "team_id").schema.add(
        "first_place_chance", "double"
    )
    return team_games.groupBy(*_LEAGUE_KEY).applyInArrow(simulate_league, schema)


def _simulate_wins(team_games: DataFrame, seed: int) -> DataFrame:
    """Simulate per-season ``wins`` by team and series. Range partitioning splits skewed teams."""
    ship_package(team_games.sparkSession)
    partial_wins = (
        team_games.repartitionByRange(*_TEAM_KEY, "game_id")
        .sortWithinPartitions(*_TEAM_KEY)
        .mapInArrow(
            partial(_simulate_batches, seed),
            "season int, team_id long, league_id long, series long, wins array<double>",
        )
    )
    wins = _aggregate_elementwise(Summarizer.sum, F.col("wins")).cast("array<int>")
    return materialize(
        partial_wins.groupBy(*_TEAM_KEY, "series").agg(wins.alias("wins"))
    )


def _first_place_chances_distributed(wins: DataFrame) -> DataFrame:
    """Compute ``first_place_chance`` with aggregates and joins, so no task holds a whole league."""

    def with_league_aggregate(df: DataFrame, agg_expr: Column) -> DataFrame:
        return lookup_join(
            df,
            df.groupBy(*_LEAGUE_SERIES_KEY).agg(agg_expr),
            _LEAGUE_SERIES_KEY,
            match_nulls=True,
        )

    max_wins = _aggregate_elementwise(Summarizer.max, F.col("wins")).alias("most")
    is_leader = F.zip_with("wins", "most", lambda x, y: (x == y).cast("int")).alias(
        "leads"
    )
    leaders = materialize(
        with_league_aggregate(wins, max_wins).select(
            "team_id", *_LEAGUE_SERIES_KEY, is_leader
        )
    )
    leader_counts = _aggregate_elementwise(Summarizer.sum, F.col("leads")).alias("tied")
    shares = F.zip_with("leads", "tied", lambda flag, count: flag / count)
    total_share = F.aggregate(shares, F.lit(0.0), lambda acc, share: acc + share)
    chance = F.sum(total_share) / (SERIES * SEASONS_PER_SERIES)
    return (
        with_league_aggregate(leaders, leader_counts)
        .groupBy("season", "team_id")
        .agg(F.least(chance, F.lit(1.0)).alias("first_place_chance"))
    )


def _aggregate_elementwise(
    agg_func: Callable[[Column], Column], counts: Column
) -> Column:
    """Aggregate integer-valued arrays element-wise, rounding each result to the nearest integer."""
    return F.transform(
        vector_to_array(agg_func(array_to_vector(counts))), lambda n: F.rint(n)
    )


def _simulate_batches(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), GAMES_PER_CHUNK):
            chunk = batch.slice(start, GAMES_PER_CHUNK)
            season, team_id, game_id, home_win_prob, is_visitor = (
                chunk[name].to_numpy()[:, None]
                for name in ("season", "team_id", "game_id", PROBABILITY, "is_visitor")
            )
            key_changed = (season[1:] != season[:-1]) | (team_id[1:] != team_id[:-1])
            team_offsets = np.flatnonzero(np.append(True, key_changed))
            team_keys = chunk.select(_TEAM_KEY).take(team_offsets)
            for series in range(SERIES):
                home_wins = (
                    uniform(seed, game_id, series, np.arange(SEASONS_PER_SERIES))
                    < home_win_prob
                )
                wins = np.add.reduceat(
                    home_wins != is_visitor, team_offsets, dtype=float
                )
                series_batch = team_keys.append_column(
                    "series", pa.repeat(series, len(team_keys))
                )
                yield series_batch.append_column("wins", pa.array(list(wins)))
