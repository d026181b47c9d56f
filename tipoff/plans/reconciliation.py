"""Reconcile the published standings against records recomputed from game results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.operators.cleaning import drop_incomplete, latest_per_key
from tipoff.operators.joins import lookup_join
from tipoff.plans.game_context import TEAM_KEYS, join_both_teams
from tipoff.schemas import AWAY, GAME_DATE, HOME, LABEL, ROW_NO, SIDES
from tipoff.sources.inputs import read_input

_TEAM_SEASON_KEY = ("team_id", "league_id", "season_id")
_TEAM_DAY_KEY = (*_TEAM_SEASON_KEY, "standingsdate")


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each complete standings row from game results and classify any mismatch.

    A game counts for both teams, in either team's league, from its game date (inclusive).
    """
    games, teams, ranking = (
        read_input(spark, data_dir, t) for t in ("games", "teams", "ranking")
    )
    published = drop_incomplete(ranking).select(ROW_NO, *_TEAM_DAY_KEY, "g", "w", "l")
    joined = lookup_join(
        published,
        _cumulative_records(_team_results(games, teams), published),
        _TEAM_DAY_KEY,
    )
    counted_games = F.col("counted_w") + F.col("counted_l")
    status = (
        F.when(counted_games < F.col("g"), "games_missing")
        .when(counted_games > F.col("g"), "games_extra")
        .when(F.expr("counted_w != w OR counted_l != l"), "results_differ")
        .otherwise("agrees")
    )
    return joined.withColumn("status", status)


def _team_results(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Explode each game's last complete row, if it has a winner, to one row per team and league."""
    complete_games = drop_incomplete(games).select(
        ROW_NO, "game_id", GAME_DATE, "season", *TEAM_KEYS, LABEL
    )
    valid_games = latest_per_key(complete_games, ["game_id"], [ROW_NO]).filter(
        (F.col(HOME.team_key) != F.col(AWAY.team_key)) & F.col(LABEL).isin(0, 1)
    )
    leagues = F.array_distinct(
        F.array_compact(F.array(*(f"league_id{s.suffix}" for s in SIDES)))
    )
    return join_both_teams(valid_games, teams.select("team_id", "league_id")).select(
        F.explode(leagues).alias("league_id"),
        F.col("season").alias("season_id"),
        F.col(GAME_DATE).alias("standingsdate"),
        F.expr(
            f"stack(2, {HOME.team_key}, {LABEL}, {AWAY.team_key}, 1 - {LABEL})"
        ).alias("team_id", "won"),
    )


def _cumulative_records(results: DataFrame, published: DataFrame) -> DataFrame:
    """Compute cumulative wins and losses as of each published standings date.

    Results are pre-aggregated so that each window partition has at most one row per day.
    """
    daily_counts = (
        results.unionByName(published.select(*_TEAM_DAY_KEY), allowMissingColumns=True)
        .groupBy(*_TEAM_DAY_KEY)
        .agg(
            F.count_if(F.col("won") == 1).alias("wins"),
            F.count_if(F.col("won") == 0).alias("losses"),
            F.bool_or(F.col("won").isNull()).alias("is_published"),
        )
    )
    window = Window.partitionBy(*_TEAM_SEASON_KEY).orderBy("standingsdate")
    totals = {
        "counted_w": F.sum("wins").over(window),
        "counted_l": F.sum("losses").over(window),
    }
    return (
        daily_counts.withColumns(totals)
        .filter("is_published")
        .select(*_TEAM_DAY_KEY, *totals)
    )
