"""Pre-game context: team attributes, point-in-time standings and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.calendar import calendar_columns, serial_to_date
from tipoff.functions.missing import is_complete
from tipoff.operators.cleaning import drop_incomplete
from tipoff.operators.joins import asof_lookup, lookup_join
from tipoff.operators.ordering import ORDINAL, number_rows
from tipoff.operators.partitioning import Step, as_they_are
from tipoff.plans.loads import clean_games, clean_standings, clean_teams
from tipoff.schemas import GAME_DATE, RECORD_FIELDS, ROW_NO, SIDES, TEAM_ATTRIBUTES
from tipoff.sources.inputs import read_input

TEAM_KEYS = tuple(side.team_key for side in SIDES)
TEAM_COLUMNS = tuple(name + side.suffix for side in SIDES for name in TEAM_ATTRIBUTES)
RECORD_COLUMNS = tuple(name + side.suffix for side in SIDES for name in RECORD_FIELDS)
STANDINGS_COLUMNS = tuple(
    name + side.suffix for side in SIDES for name in ("standingsdate", *RECORD_FIELDS)
)

GAME_POSITION = "game_position"
POSITIONS_PER_BUCKET = 1_000_000


def join_both_teams(
    games: DataFrame, lookup: DataFrame, time_col: str | None = None, how: str = "left"
) -> DataFrame:
    """Join ``lookup`` for the home and away teams on ``team_id`` and, if given, ``time_col``."""
    for side in SIDES:
        join_keys = {
            side.team_key: "team_id",
            **({time_col: time_col} if time_col else {}),
        }
        games = lookup_join(games, lookup, join_keys, suffix=side.suffix, how=how)
    return games


def records_by_day(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each team's latest standings strictly before each of its game dates."""
    return asof_lookup(
        _explode_team_ids(games, GAME_DATE),
        standings,
        key="team_id",
        probe_time=GAME_DATE,
        snapshot_time="standingsdate",
        tie_break=[ROW_NO],
    ).drop(ROW_NO)


def games_with_standings(games: DataFrame, ranking: DataFrame) -> DataFrame:
    """Clean the raw games and add both teams' pre-game ``STANDINGS_COLUMNS``."""
    records = records_by_day(games, clean_standings(ranking))
    return join_both_teams(clean_games(games), records, GAME_DATE)


def join_standings_by_position(
    games: DataFrame,
    ranking: DataFrame,
    how: str = "left",
    repartition: Step = as_they_are,
) -> DataFrame:
    """As-of join standings on source row position instead of date, adding ``game_position``.

    Each game matches its team's last complete standings row whose position in ``ranking`` is less
    than the game's in ``games``. Standings are numbered before incomplete rows are dropped. If
    ``repartition`` partitions by ``game_position``, the home and away joins share one shuffle.
    """
    games = number_rows(games, [ROW_NO], name=GAME_POSITION)
    columns = ("team_id", "standingsdate", *RECORD_FIELDS)
    flagged = ranking.select(
        ROW_NO, *columns, is_complete(ranking.schema).alias("complete")
    )
    records = asof_lookup(
        _explode_team_ids(games, GAME_POSITION),
        number_rows(flagged, [ROW_NO]).filter("complete").select(ORDINAL, *columns),
        key="team_id",
        probe_time=GAME_POSITION,
        snapshot_time=ORDINAL,
        span=POSITIONS_PER_BUCKET,
    ).drop(ORDINAL)
    return join_both_teams(repartition(games), repartition(records), GAME_POSITION, how)


def _explode_team_ids(games: DataFrame, time_col: str) -> DataFrame:
    return games.select(F.explode(F.array(*TEAM_KEYS)).alias("team_id"), time_col)


def team_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both teams' capacity, founding year and conference to clean games (null if unknown)."""
    games = clean_games(read_input(spark, data_dir, "games"))
    teams = clean_teams(read_input(spark, data_dir, "teams"))
    return join_both_teams(games.select(ROW_NO, "game_id", *TEAM_KEYS), teams)


def standings_before_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' latest standings strictly before each clean game's date (null if none)."""
    games = games_with_standings(
        read_input(spark, data_dir, "games"), read_input(spark, data_dir, "ranking")
    )
    return games.select(ROW_NO, "game_id", GAME_DATE, *STANDINGS_COLUMNS)


def standings_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join standings by row position; ``leaks`` flags those dated on or after the game date."""
    games = drop_incomplete(read_input(spark, data_dir, "games"))
    joined = join_standings_by_position(
        games.select(ROW_NO, "game_id", GAME_DATE, *TEAM_KEYS),
        read_input(spark, data_dir, "ranking"),
    )
    latest_standings_date = F.greatest(
        *(f"standingsdate{side.suffix}" for side in SIDES)
    )
    has_leakage = F.coalesce(latest_standings_date >= F.col(GAME_DATE), F.lit(False))
    return joined.select(
        ROW_NO, "game_id", GAME_POSITION, *STANDINGS_COLUMNS, has_leakage.alias("leaks")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, weekday, month, and weekend and playoff flags for every raw game."""
    return (
        read_input(spark, data_dir, "games")
        .select(ROW_NO, GAME_DATE, serial_to_date(F.col(GAME_DATE)).alias("game_date"))
        .withColumns(calendar_columns(F.col("game_date")))
    )
