"""Standalone tables of team means, including variants that prevent target leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.missing import all_finite
from tipoff.operators.ratings import compute_team_ratings
from tipoff.operators.splits import SPLIT_COLUMN, ordered_train_test_split, train_rows
from tipoff.operators.team_means import (
    MeanColumnNames,
    are_sides_broadcastable,
    join_means,
    team_means,
    team_means_before_each_day,
)
from tipoff.plans.features import (
    HISTORY_MEAN_NAMES,
    SourceTables,
    build_game_features,
    build_matched_games,
)
from tipoff.plans.holdout import TIME_ORDER, filter_usable_rows
from tipoff.plans.loads import clean_games, clean_recent_games
from tipoff.schemas import BOX_SCORE_COLUMNS, GAME_DATE, ROW_NO, SIDES, STATISTICS
from tipoff.sources.inputs import read_input
from tipoff.sources.scratch import materialize

PREVIOUS_SEASON_MEAN_NAMES = MeanColumnNames(
    home=tuple(f"prev_{name}_home" for name in STATISTICS),
    away=tuple(f"prev_{name}_away" for name in STATISTICS),
    difference=tuple(f"diff_{name}" for name in STATISTICS),
)


def with_train_only_history(
    split_games: DataFrame,
    mean_names: MeanColumnNames = HISTORY_MEAN_NAMES,
    games: DataFrame | None = None,
) -> DataFrame:
    """Add historical means computed only from the box scores of the training rows.

    The means are joined to ``games``, which defaults to ``split_games``.
    """
    means = materialize(team_means(train_rows(split_games)).drop("games"))
    means = F.broadcast(means) if are_sides_broadcastable(means) else means
    return join_means(split_games if games is None else games, means, mean_names)


def with_point_in_time_history(
    games: DataFrame,
    played_games: DataFrame,
    mean_names: MeanColumnNames = HISTORY_MEAN_NAMES,
) -> DataFrame:
    """Add means over earlier dates in ``played_games``, which must include ``games``."""
    return join_means(
        games, team_means_before_each_day(played_games), mean_names, [GAME_DATE]
    )


def history_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home and away means over all seasons, from the games with features."""
    games, teams, ranking = (
        read_input(spark, data_dir, t) for t in ("games", "teams", "ranking")
    )
    return team_means(build_matched_games(games, teams, ranking))


def recent_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's home and away means from the recent season's export."""
    return team_means(clean_recent_games(read_input(spark, data_dir, "games_recent")))


def train_only_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical means for each usable game, computed without the holdout results."""
    games = filter_usable_rows(build_game_features(SourceTables.read(spark, data_dir)))
    split_games = ordered_train_test_split(
        games.select(*TIME_ORDER, *BOX_SCORE_COLUMNS), TIME_ORDER
    )
    return with_train_only_history(split_games).select(
        ROW_NO, "game_id", SPLIT_COLUMN, *HISTORY_MEAN_NAMES.columns
    )


def point_in_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical means and game counts as of the day before each clean game."""
    games = materialize(clean_games(read_input(spark, data_dir, "games")))
    counts = (
        F.col(f"games{side.suffix}").alias(f"earlier{side.suffix}") for side in SIDES
    )
    enriched = with_point_in_time_history(games, games)
    return enriched.select(ROW_NO, "game_id", *counts, *HISTORY_MEAN_NAMES.columns)


def previous_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean game with both teams' means from the previous season."""
    games = clean_games(read_input(spark, data_dir, "games"))
    means = team_means(games, ["season"]).withColumn(
        "season", F.expr("bigint(season) + 1")
    )
    enriched = join_means(
        games, materialize(means), PREVIOUS_SEASON_MEAN_NAMES, ["season"]
    )
    return enriched.select(
        ROW_NO, "game_id", "season", *PREVIOUS_SEASON_MEAN_NAMES.columns
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted offensive and defensive ratings per team and season.

    Each game is deduplicated to its last clean row with two different teams and finite points.
    """
    points_columns = ("pts_home", "pts_away")
    result = F.struct("season", *(side.team_key for side in SIDES), *points_columns)
    games = (
        clean_games(read_input(spark, data_dir, "games"))
        .filter(
            (F.col("home_team_id") != F.col("visitor_team_id"))
            & all_finite(points_columns)
        )
        .groupBy("game_id")
        .agg(F.max_by(result, ROW_NO).alias("result"))
    )
    return compute_team_ratings(games.select("result.*"))
