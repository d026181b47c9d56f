"""DuckDB SQL for team attributes, standings and calendar features."""

from tipoff.plans.loads_sql import (
    CLEAN_GAMES,
    CLEAN_STANDINGS,
    CLEAN_TEAMS,
    complete_rows_sql,
    row_is_complete_sql,
)

_STANDINGS_PROJECTION = ", ".join(
    f"{side}.{column} AS {column}_{side}team"
    for side in ("home", "away")
    for column in ("standingsdate", "g", "w", "l", "w_pct")
)


def standings_before_sql(games_subquery: str) -> str:
    """Build a query for both teams' latest standings before each game in ``games_subquery``."""
    return f"""
    WITH records AS (
        SELECT * FROM ({CLEAN_STANDINGS})
        QUALIFY row_no = max(row_no) OVER (PARTITION BY team_id, standingsdate)
    )
    SELECT game.row_no, game_id, game_date_est, {_STANDINGS_PROJECTION}
    FROM {games_subquery} game
    ASOF LEFT JOIN records home
        ON home.team_id = home_team_id AND game_date_est > home.standingsdate
    ASOF LEFT JOIN records away
        ON away.team_id = visitor_team_id AND game_date_est > away.standingsdate
    """


TEAM_ATTRIBUTES = f"""
SELECT row_no, game_id, home_team_id, visitor_team_id,
    home.arenacapacity AS arenacapacity_hometeam,
    home.yearfounded AS yearfounded_hometeam,
    home.conference AS conference_hometeam,
    away.arenacapacity AS arenacapacity_awayteam,
    away.yearfounded AS yearfounded_awayteam,
    away.conference AS conference_awayteam
FROM ({CLEAN_GAMES})
LEFT JOIN ({CLEAN_TEAMS}) home ON home.team_id = home_team_id
LEFT JOIN ({CLEAN_TEAMS}) away ON away.team_id = visitor_team_id
"""

STANDINGS_BEFORE_GAME = standings_before_sql(f"({CLEAN_GAMES})")

STANDINGS_BY_POSITION = f"""
WITH game AS (
    SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS game_position FROM {complete_rows_sql("games")}
), records AS (
    SELECT * FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS place FROM ranking)
    WHERE {row_is_complete_sql("ranking")}
)
SELECT game.row_no, game_id, game_position, {_STANDINGS_PROJECTION},
    (home.standingsdate >= game_date_est OR away.standingsdate >= game_date_est) IS TRUE AS leaks
FROM game
ASOF LEFT JOIN records home ON home.team_id = home_team_id AND game_position > home.place
ASOF LEFT JOIN records away ON away.team_id = visitor_team_id AND game_position > away.place
"""


def calendar_features_sql(relation: str) -> str:
    """Build a query that adds calendar columns derived from ``game_date_est`` to ``relation``."""
    return f"""
    SELECT *,
        DATE '1899-12-30' + if(game_date_est BETWEEN 1 AND 2958465, game_date_est, NULL)
            AS game_date,
        (isodow(game_date) - 1)::INT AS weekday,
        (isodow(game_date) >= 6)::INT AS weekend_game,
        month(game_date)::INT AS month_num,
        (month(game_date) IN (4, 5, 6))::INT AS playoff_game
    FROM {relation}
    """


CALENDAR_FEATURES = calendar_features_sql("(SELECT row_no, game_date_est FROM games)")
