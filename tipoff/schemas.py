"""Input table schemas and column definitions shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()

ROW_NO = "row_no"
LABEL = "home_team_wins"
GAME_DATE = "game_date_est"

# Points; field goal, free throw and three-point percentages; assists; rebounds.
STATISTICS = ("pts", "fg_pct", "ft_pct", "fg3_pct", "ast", "reb")
TEAM_ATTRIBUTES = ("arenacapacity", "yearfounded", "conference")
# Season-to-date games, wins, losses and win percentage.
RECORD_FIELDS = ("g", "w", "l", "w_pct")


@dataclass(frozen=True)
class Side:
    """The home or away side of a game and the columns that describe it.

    ``team_key`` is the join key for teams and standings. ``box_score_key`` identifies the box
    score's team; for the away side it is a second copy of the id and can differ from ``team_key``.
    """

    name: str
    team_key: str
    box_score_key: str

    @property
    def suffix(self) -> str:
        """The suffix of lookup columns joined for this side."""
        return f"_{self.name}team"


HOME = Side("home", team_key="home_team_id", box_score_key="home_team_id")
AWAY = Side("away", team_key="visitor_team_id", box_score_key="team_id_away")
SIDES = (HOME, AWAY)
BOX_SCORE_COLUMNS = (
    *(side.box_score_key for side in SIDES),
    *(f"{statistic}_{side.name}" for side in SIDES for statistic in STATISTICS),
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GAME_FIELDS = {
    "game_date_est": INT,
    "game_id": BIGINT,
    "game_status_text": STRING,
    "home_team_id": BIGINT,
    "visitor_team_id": BIGINT,
    "season": INT,
    "team_id_home": BIGINT,
    **{f"{statistic}_home": DOUBLE for statistic in STATISTICS},
    "team_id_away": BIGINT,
    **{f"{statistic}_away": DOUBLE for statistic in STATISTICS},
    "home_team_wins": INT,
}

GAME_SCHEMA = _build_schema(**_GAME_FIELDS)
GAME_COLUMNS = tuple(_GAME_FIELDS)

INPUT_SCHEMAS = {
    "games": _build_schema(row_no=BIGINT, **_GAME_FIELDS),
    "games_recent": GAME_SCHEMA,
    "game_updates": _build_schema(
        update_id=BIGINT, sent_at=TimestampNTZType(), **_GAME_FIELDS
    ),
    "game_lines": _build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING),
    "teams": _build_schema(
        team_id=BIGINT,
        league_id=BIGINT,
        min_year=INT,
        max_year=INT,
        abbreviation=STRING,
        nickname=STRING,
        yearfounded=INT,
        city=STRING,
        arena=STRING,
        arenacapacity=INT,
        owner=STRING,
        generalmanager=STRING,
        headcoach=STRING,
        dleagueaffiliation=STRING,
        conference=INT,
    ),
    "ranking": _build_schema(
        row_no=BIGINT,
        team_id=BIGINT,
        league_id=BIGINT,
        season_id=INT,
        standingsdate=INT,
        conference=STRING,
        team=STRING,
        g=INT,
        w=INT,
        l=INT,
        w_pct=DOUBLE,
        home_record=STRING,
        road_record=STRING,
    ),
    "upcoming_games": _build_schema(
        game_id=BIGINT,
        game_date_est=INT,
        home_team_id=BIGINT,
        visitor_team_id=BIGINT,
        season=INT,
    ),
    "forecasts": _build_schema(
        game_id=BIGINT, forecaster=STRING, issued_at=TimestampNTZType(), score=DOUBLE
    ),
}
