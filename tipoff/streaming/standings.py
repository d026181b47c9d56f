"""Streaming jobs for each team's current standings and its standings before each game."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.cleaning import drop_incomplete, latest_per_key
from tipoff.operators.joins import lookup_join
from tipoff.plans.game_context import TEAM_KEYS, join_both_teams, records_by_day
from tipoff.plans.loads import clean_standings
from tipoff.schemas import GAME_DATE, RECORD_FIELDS, ROW_NO, SIDES
from tipoff.sources.outputs import StoredTable
from tipoff.sources.partitioned import HashBuckets, PartitionedTable
from tipoff.sources.scratch import materialize, output_folder
from tipoff.streaming.runner import AVAILABLE_NOW, TriggerConfig, empty_batch_like

_GAME_COLUMNS = (ROW_NO, "game_id", GAME_DATE, *TEAM_KEYS)
_DAYS_PER_PARTITION = 365


def stream_current_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each team's latest complete record; late-arriving older standings never replace it."""
    folder = output_folder(spark, output_dir) / "stream_current_standings"
    standings = clean_standings(pace.read(spark, data_dir, "ranking"))
    latest = latest_per_key(standings, ["team_id"], ["standingsdate", ROW_NO])
    latest = latest.select("team_id", ROW_NO, "standingsdate", *RECORD_FIELDS)
    return pace.upsert(latest, StoredTable(folder / "standings", ["team_id"]), folder)


def stream_standings_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an as-of join of games to both teams' pre-game standings as new standings arrive.

    Games are partitioned by year and standings are bucketed by team. A batch reads only the years
    from its earliest standings date onward, and the buckets for the affected games' teams.
    """
    folder = output_folder(spark, output_dir) / "stream_standings_lookup"
    year_expr = f"floor({GAME_DATE} / {_DAYS_PER_PARTITION})"
    stored_games = PartitionedTable(folder / "games", [ROW_NO], year_expr)
    stored_standings = PartitionedTable(
        folder / "standings", [ROW_NO], HashBuckets(["team_id"])
    )
    games = drop_incomplete(pace.read(spark, data_dir, "games")).select(*_GAME_COLUMNS)
    standings = clean_standings(pace.read(spark, data_dir, "ranking"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pending_games = batch_df.filter("team_id IS NULL").select(*_GAME_COLUMNS)
        new_standings = batch_df.filter("team_id IS NOT NULL").select(
            *standings.columns
        )
        stored_standings.upsert(new_standings)
        if (
            min_date := new_standings.agg(F.min("standingsdate")).first()[0]
        ) is not None:
            affected_parts = [
                part
                for part in stored_games.partitions()
                if part >= min_date // _DAYS_PER_PARTITION
            ]
            stale_games = _find_possibly_stale_games(
                stored_games.read(affected_parts), new_standings
            )
            pending_games = materialize(pending_games.union(stale_games).distinct())
        teams = pending_games.select(
            F.explode(F.array(*TEAM_KEYS)).alias("team_id")
        ).distinct()
        bucket_standings = stored_standings.read(stored_standings.partitions_of(teams))
        team_standings = lookup_join(
            bucket_standings, teams, ["team_id"], how="left_semi"
        )
        stored_games.upsert(_join_standings(pending_games, team_standings))

    if not stored_games.exists():
        stored_games.replace(
            _join_standings(empty_batch_like(games), empty_batch_like(standings))
        )
    pace.for_each_batch(
        games.unionByName(standings, allowMissingColumns=True), process_batch, folder
    )
    return stored_games.read().drop(*TEAM_KEYS)


def _join_standings(games: DataFrame, standings: DataFrame) -> DataFrame:
    return join_both_teams(games, records_by_day(games, standings), GAME_DATE)


def _find_possibly_stale_games(games: DataFrame, new_standings: DataFrame) -> DataFrame:
    """Return games where a team's new standings may fall between its as-of match and the game date."""
    date_ranges = new_standings.groupBy("team_id").agg(
        F.min("standingsdate").alias("earliest"), F.max("standingsdate").alias("latest")
    )
    overlap_conditions = (
        F.expr(
            f"earliest{side.suffix} < {GAME_DATE} "
            f"AND coalesce(latest{side.suffix} >= standingsdate{side.suffix}, true)"
        )
        for side in SIDES
    )
    return (
        join_both_teams(games, date_ranges)
        .filter(reduce(or_, overlap_conditions))
        .select(*_GAME_COLUMNS)
    )
