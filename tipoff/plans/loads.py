"""Clean the four source tables used to build features and write the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators.cleaning import drop_incomplete, deduplicate_rows
from tipoff.schemas import RECORD_FIELDS, ROW_NO, TEAM_ATTRIBUTES
from tipoff.sources.inputs import read_input
from tipoff.sources.outputs import StoredTable
from tipoff.sources.scratch import output_folder

# Included in completeness checks and deduplication, but not used downstream.
UNUSED_GAME_COLUMNS = ("game_status_text", "team_id_home")


def clean_games(games: DataFrame) -> DataFrame:
    """Drop incomplete games and deduplicate on all columns except ``row_no``, keeping the first."""
    return deduplicate_rows(drop_incomplete(games), ROW_NO).drop(*UNUSED_GAME_COLUMNS)


def clean_recent_games(games_recent: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate rows from the recent season's games."""
    return drop_incomplete(games_recent).distinct().drop(*UNUSED_GAME_COLUMNS)


def clean_teams(teams: DataFrame) -> DataFrame:
    """Drop teams with a missing value in any column, then select the team attributes."""
    return drop_incomplete(teams).select("team_id", *TEAM_ATTRIBUTES)


def clean_standings(ranking: DataFrame) -> DataFrame:
    """Select the dated win-loss record from each complete standings row, keeping duplicates."""
    return drop_incomplete(ranking).select(
        ROW_NO, "team_id", "standingsdate", *RECORD_FIELDS
    )


def load_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete, deduplicated games to ``clean_games``."""
    table = StoredTable(output_folder(spark, output_dir) / "clean_games")
    return table.replace(clean_games(read_input(spark, data_dir, "games")))


def load_recent_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the recent season's complete, deduplicated games to ``clean_recent_games``."""
    table = StoredTable(output_folder(spark, output_dir) / "clean_recent_games")
    return table.replace(
        clean_recent_games(read_input(spark, data_dir, "games_recent"))
    )


def load_teams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the capacity, founding year and conference of complete team rows to ``clean_teams``."""
    table = StoredTable(output_folder(spark, output_dir) / "clean_teams")
    return table.replace(clean_teams(read_input(spark, data_dir, "teams")))


def load_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each team's standings history, excluding incomplete rows, to ``clean_standings``."""
    table = StoredTable(output_folder(spark, output_dir) / "clean_standings")
    return table.replace(clean_standings(read_input(spark, data_dir, "ranking")))
