"""DuckDB SQL for the data quality reports on the source tables."""

from tipoff.plans.game_context_sql import STANDINGS_BEFORE_GAME, TEAM_ATTRIBUTES
from tipoff.plans.holdout_sql import ORDERED_HOLDOUT
from tipoff.plans.loads_sql import (
    CLEAN_GAMES,
    CLEAN_TEAMS,
    has_value_sql,
    row_is_complete_sql,
)
from tipoff.schemas import GAME_COLUMNS, INPUT_SCHEMAS


def _missing_cells_sql(table: str) -> str:
    columns = [name for name in INPUT_SCHEMAS[table].names if name != "row_no"]
    flags = ", ".join(f"(NOT {has_value_sql(table, name)})::INT" for name in columns)
    return f"""
    SELECT '{table}' AS table_name, unnest({columns}) AS column_name,
        unnest(flags) AS missing, list_sum(flags) AS missing_in_row
    FROM (SELECT [{flags}] AS flags FROM {table})
    UNION ALL SELECT '{table}', unnest({columns}), NULL, NULL
    """


MISSING_VALUE_REPORT = f"""
SELECT table_name, column_name,
    count(missing) AS total_rows,
    count(*) FILTER (missing = 1) AS missing_rows,
    count(*) FILTER (missing = 1 AND missing_in_row = 1) AS sole_missing_rows
FROM ({" UNION ALL ".join(map(_missing_cells_sql, ("games", "games_recent", "teams", "ranking")))})
GROUP BY ALL
"""

REPEATED_GAMES_REPORT = f"""
SELECT game_id,
    count(*) AS row_count,
    count(DISTINCT ({", ".join(GAME_COLUMNS)})) AS versions,
    min(row_no) AS first_row_no,
    max(row_no) AS last_row_no,
    count(DISTINCT home_team_wins) > 1 AS label_conflict
FROM games
WHERE game_id IS NOT NULL
GROUP BY game_id
HAVING count(*) > 1
"""

_INCOMPLETE_TEAMS = (
    f"SELECT team_id FROM teams EXCEPT SELECT team_id FROM ({CLEAN_TEAMS})"
)
_VIOLATION_CONDITIONS = {
    "home_unknown": "home_team_id NOTNULL AND home_team_id NOT IN (SELECT team_id FROM teams)",
    "visitor_unknown": (
        "visitor_team_id NOTNULL AND visitor_team_id NOT IN (SELECT team_id FROM teams)"
    ),
    "home_incomplete": f"home_team_id IN ({_INCOMPLETE_TEAMS})",
    "visitor_incomplete": f"visitor_team_id IN ({_INCOMPLETE_TEAMS})",
    "home_copy_differs": "team_id_home != home_team_id",
    "visitor_copy_differs": "team_id_away != visitor_team_id",
    "same_team": "home_team_id = visitor_team_id",
    "label_differs": (
        "NOT isnan(pts_home) AND NOT isnan(pts_away) "
        "AND home_team_wins != if(pts_home > pts_away, 1, 0)"
    ),
}

GAME_KEY_CHECK = " UNION ALL ".join(
    f"SELECT row_no, game_id, '{violation}' AS fault FROM games WHERE {condition}"
    for violation, condition in _VIOLATION_CONDITIONS.items()
)

ROW_LOSS_FUNNEL = f"""
WITH known AS (
    SELECT row_no, conference_hometeam NOTNULL AND conference_awayteam NOTNULL AS has_teams
    FROM ({TEAM_ATTRIBUTES})
)
SELECT season,
    count(*) AS read_rows,
    count(*) FILTER (complete) AS complete_rows,
    count(has_teams) AS distinct_rows,
    count(*) FILTER (has_teams) AS with_teams,
    count(g_hometeam) FILTER (has_teams) AS with_home_standings,
    count(g_awayteam) FILTER (has_teams AND g_hometeam NOTNULL) AS with_both_standings,
    count(ordinal) AS usable_rows
FROM (SELECT row_no, season, {row_is_complete_sql("games")} AS complete FROM games)
LEFT JOIN known USING (row_no)
LEFT JOIN ({STANDINGS_BEFORE_GAME}) USING (row_no)
LEFT JOIN ({ORDERED_HOLDOUT}) USING (row_no)
GROUP BY season
"""

STANDINGS_STALENESS = f"""
WITH ages AS (
    SELECT season, unnest(['home', 'away']) AS side,
        game_date_est::BIGINT - unnest([standingsdate_hometeam, standingsdate_awayteam]) AS age
    FROM ({STANDINGS_BEFORE_GAME}) JOIN (SELECT row_no, season FROM ({CLEAN_GAMES})) USING (row_no)
)
SELECT season, side, count(*) AS games, count(*) - count(age) AS unmatched,
    avg(age) AS mean_age_days, max(age) AS max_age_days
FROM ages
GROUP BY ALL
"""
