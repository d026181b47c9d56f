"""Attack and defence ratings adjusted for opponent strength.

Each season is a ridge regression with two coefficients per team. The teams may not fit in one
process, so it is solved by distributed conjugate gradient. Each partition holds a range of teams
and the edges to their opponents, as arrays cached on the executors. An iteration shuffles one sum
per partition and opponent, and only a few sums per season are collected to the driver. All seasons
iterate together, using the Chronopoulos and Gear (1989) variant, which needs one global reduction
per iteration.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.ml.tasks import settle_worker, ship_package
from tipoff.operators.joins import lookup_join
from tipoff.operators.ordering import number_rows
from tipoff.sources.scratch import checkpoint_root, materialize

# The ridge penalty makes every eigenvalue at least 1, so the residual norm bounds the error.
TOLERANCE = 2e-5
PAIRS_PER_PART, MIN_PARTS = 500_000, 2
# Checkpointing keeps the lineage short regardless of the number of iterations.
STEPS_PER_CHECKPOINT = 16

_SUM_COLUMNS = ["error", "fit", "product", "home", "away", "home_value", "away_value"]
_RATINGS_SCHEMA = (
    "season int, team_id bigint, games bigint, attack double, defence double"
)


class _OpponentEdges(NamedTuple):
    """Edge list with the number of ``games`` between each local ``team`` and ``opponent``.

    ``opponent`` indexes into ``places``, the sorted global indices of the opponents.
    """

    team: np.ndarray
    opponent: np.ndarray
    games: np.ndarray
    places: np.ndarray


class _RatingsPartition(NamedTuple):
    """Solver state for a range of teams, sorted by season.

    The arrays after ``games`` have one row for attack and one for defence. ``at_home`` and ``away``
    count the home and away scores that a coefficient contributes to, negated for defence.
    ``product`` is the uncentred normal matrix times ``guess``, the preconditioned residual.
    """

    links: _OpponentEdges
    season: np.ndarray
    team_id: np.ndarray
    games: np.ndarray
    at_home: np.ndarray
    away: np.ndarray
    residual: np.ndarray
    value: np.ndarray
    direction: np.ndarray
    image: np.ndarray
    product: np.ndarray

    @property
    def guess(self) -> np.ndarray:
        return self.residual / (self.games + 1)

    def messages(
        self, size: int
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Return one message per destination partition of ``size`` teams.

        Each message holds the opponents' local indices and their game-weighted sums of ``guess``.
        """
        edges = self.links
        opponent_sums = [
            np.bincount(edges.opponent, edges.games * row[edges.team])
            for row in self.guess
        ]
        partition_ids, starts = np.unique(edges.places // size, return_index=True)
        local_indices = edges.places % size
        sums = np.array(opponent_sums[::-1])
        return zip(
            partition_ids.tolist(),
            zip(np.split(local_indices, starts[1:]), np.hsplit(sums, starts[1:])),
        )

    def sums(self) -> np.ndarray:
        """Return one row per season: the season followed by its ``_SUM_COLUMNS``."""
        factors = (self.residual, self.product, self.at_home, self.away)
        terms = [self.residual**2, *(factors * self.guess), *(factors[2:] * self.value)]
        seasons, starts = np.unique(self.season, return_index=True)
        return np.column_stack(
            [seasons, np.add.reduceat(np.sum(terms, axis=1).T, starts)]
        )

    def advanced(self, step: pd.DataFrame) -> _RatingsPartition:
        beta, alpha, home_shift, away_shift = step.loc[self.season].to_numpy().T
        direction = self.guess + beta * self.direction
        centred = self.product - self.at_home * home_shift - self.away * away_shift
        matvec = centred + beta * self.image
        residual = self.residual - alpha * matvec
        value = self.value + alpha * direction
        return self._replace(
            residual=residual, value=value, direction=direction, image=matvec
        )

    def rated(self) -> Iterator[tuple]:
        return zip(
            *(x.tolist() for x in (self.season, self.team_id, self.games, *self.value))
        )


def compute_team_ratings(games: DataFrame) -> DataFrame:
    """Compute ``games``, ``attack``, ``defence``, ``rating`` and intercepts per season and team.

    A team's points are modelled as the season's intercept (``home_base`` or ``away_base``), plus
    its attack, minus the opponent's defence. The fit minimises the sum of squared errors plus the
    sum of squared attack and defence coefficients. The input must have one row per game, each
    between two teams.
    """
    matchups = materialize(
        games.groupBy("season", "home_team_id", "visitor_team_id").agg(
            F.count("*").alias("n"),
            *(F.avg(name).alias(name) for name in ("pts_home", "pts_away")),
        )
    )
    seasons = matchups.groupBy("season").agg(
        F.sum("n").alias("season_games"),
        *(
            F.expr(f"sum(n * pts_{side}) / sum(n) AS mean_{side}")
            for side in ("home", "away")
        ),
    )
    seasons = seasons.toPandas().set_index("season")
    teams = _aggregate_teams(_join_season_stats(matchups, seasons))
    solution, sums = _solve(*_partition_teams(teams, matchups), seasons.season_games)
    rows = solution.values().flatMap(_RatingsPartition.rated)
    ratings = materialize(games.sparkSession.createDataFrame(rows, _RATINGS_SCHEMA))
    solution.unpersist()

    # Each intercept is the mean home or away score minus the mean team effect.
    intercepts = pd.DataFrame(
        {
            f"{side}_base": seasons[f"mean_{side}"]
            - sums[f"{side}_value"] / seasons.season_games
            for side in ("home", "away")
        }
    )
    return _join_season_stats(
        ratings.withColumn("rating", F.col("attack") + F.col("defence")), intercepts
    )


def _aggregate_teams(matchups: DataFrame) -> DataFrame:
    """Count ``at_home`` and ``away`` games per season and team, and add a global index, ``place``.

    ``scored`` and ``conceded`` are the summed point deviations from the season means.
    """
    home = "n * (pts_home - mean_home)"
    away = "n * (pts_away - mean_away)"
    unpivoted = matchups.selectExpr(
        "season",
        f"""stack(2,
            home_team_id, n, 0L, {home}, {away},
            visitor_team_id, 0L, n, {away}, {home}
        ) AS (team_id, at_home, away, scored, conceded)""",
    )
    key_cols = unpivoted.columns[:2]
    metric_cols = unpivoted.columns[2:]
    teams = unpivoted.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return number_rows(teams, key_cols, name="place")


def _partition_teams(teams: DataFrame, matchups: DataFrame) -> tuple[RDD, int]:
    """Return an RDD with one (ID, solver state) pair per partition, and the teams per full one."""
    num_partitions = max(math.ceil(matchups.count() / PAIRS_PER_PART), MIN_PARTS)
    size = max(math.ceil(teams.count() / num_partitions), 1)
    team_indices = teams.select("season", "team_id", "place")
    for side in ("home", "visitor"):
        join_keys = {"season": "season", f"{side}_team_id": "team_id"}
        matchups = lookup_join(
            matchups, team_indices, join_keys, suffix=f"_{side}", how="inner"
        )
    edges_expr = "stack(2, place_home, place_visitor, place_visitor, place_home) AS (place, other)"

    def serialize_partition(team_table: pa.Table, edge_table: pa.Table) -> pa.Table:
        partition_id = team_table["place"][0].as_py() // size
        state = _init_partition(team_table.sort_by("place"), edge_table)
        return pa.table({"number": [partition_id], "part": [pickle.dumps(state)]})

    ship_package(teams.sparkSession)
    checkpoint_root(teams.sparkSession)
    grouped_teams, grouped_edges = (
        df.withColumn("number", F.expr(f"place div {size}")).groupBy("number")
        for df in (teams, matchups.selectExpr("n", edges_expr))
    )
    serialized = grouped_teams.cogroup(grouped_edges).applyInArrow(
        serialize_partition, "number bigint, part binary"
    )
    return (
        serialized.rdd.map(tuple).partitionBy(num_partitions).mapValues(pickle.loads),
        size,
    )


def _init_partition(teams: pa.Table, edge_table: pa.Table) -> _RatingsPartition:
    """Build the solver state for consecutive ``teams`` and their edges, with zero coefficients."""
    season, team_id, home, away, scored, conceded = (
        teams[name].to_numpy()
        for name in ("season", "team_id", "at_home", "away", "scored", "conceded")
    )
    global_indices, opponent = np.unique(
        edge_table["other"].to_numpy(), return_inverse=True
    )
    team = edge_table["place"].to_numpy() - teams["place"][0].as_py()
    edges = _OpponentEdges(
        team.astype(np.int32),
        opponent.astype(np.int32),
        edge_table["n"].to_numpy(),
        global_indices,
    )
    team_stats = np.array([[home, -away], [away, -home], [scored, -conceded]], float)
    return _RatingsPartition(
        edges, season, team_id, home + away, *team_stats, *np.zeros((4, 2, len(teams)))
    )


def _solve(
    partitions: RDD, size: int, season_games: pd.Series
) -> tuple[RDD, pd.DataFrame]:
    """Run conjugate gradient until every season converges.

    Returns the cached partitions, with the coefficients in ``value``, and each season's final
    ``_SUM_COLUMNS``. The intercepts are eliminated, which centres the home and away scores.
    """
    cached = prev_gamma = prev_curvature = tolerance = None
    for iteration in count():
        previous = cached
        cached = _update_product(partitions, size).persist(StorageLevel.MEMORY_AND_DISK)
        if iteration % STEPS_PER_CHECKPOINT == 0:
            cached.checkpoint()
        sums = _collect_season_sums(cached).reindex(season_games.index)
        if previous is not None:
            previous.unpersist()
        if tolerance is None:
            tolerance = np.maximum(TOLERANCE**2, np.finfo(float).eps ** 2 * sums.error)
        if not (unconverged := sums.error > tolerance).any():
            return cached, sums
        curvature = sums["product"] - (sums.home**2 + sums.away**2) / season_games
        beta = 0 * sums.fit if prev_gamma is None else sums.fit / prev_gamma
        curvature -= 0 if prev_gamma is None else beta**2 * prev_curvature
        prev_gamma, prev_curvature = sums.fit, curvature
        shifts = {
            f"{side}_shift": sums[side] / season_games for side in ("home", "away")
        }
        step = pd.DataFrame({"turn": beta, "length": sums.fit / curvature, **shifts})
        partitions = cached.mapValues(
            partial(
                _RatingsPartition.advanced, step=step.where(unconverged, 0.0, axis=0)
            )
        )


def _update_product(partitions: RDD, size: int) -> RDD:
    """Recompute each partition's matrix-vector ``product``. Only the messages are shuffled."""

    def apply_messages(
        cogrouped: tuple[Iterable[_RatingsPartition], Iterable[tuple]],
    ) -> _RatingsPartition:
        settle_worker()
        (state,), messages = cogrouped
        product = state.residual.copy()
        for local_indices, opponent_sums in messages:
            product[:, local_indices] -= opponent_sums
        return state._replace(product=product)

    num_partitions = partitions.getNumPartitions()
    message_rdd = partitions.values().flatMap(
        partial(_RatingsPartition.messages, size=size)
    )
    return partitions.cogroup(
        message_rdd.partitionBy(num_partitions), num_partitions
    ).mapValues(apply_messages)


def _collect_season_sums(partitions: RDD) -> pd.DataFrame:
    partial_sums = pd.DataFrame(
        partitions.values().flatMap(_RatingsPartition.sums).collect(),
        columns=["season", *_SUM_COLUMNS],
    )
    return partial_sums.astype(float).astype({"season": int}).groupby("season").sum()


def _join_season_stats(rows: DataFrame, season_stats: pd.DataFrame) -> DataFrame:
    """Join ``season_stats`` onto ``rows``. It has only one row per year, so it is broadcast."""
    schema = ", ".join(["season int", *(f"{name} double" for name in season_stats)])
    stats_table = pa.table(season_stats.astype(float).reset_index())
    return rows.join(
        F.broadcast(rows.sparkSession.createDataFrame(stats_table, schema)), "season"
    )
