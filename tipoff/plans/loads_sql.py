"""DuckDB SQL for the clean tables. The other ``*_sql`` modules build on these."""

from tipoff.schemas import DOUBLE, INPUT_SCHEMAS, STRING


def has_value_sql(table: str, column: str) -> str:
    """Build a predicate checking that ``column`` is not null, NaN or an empty string."""
    data_type = INPUT_SCHEMAS[table][column].dataType
    predicate = {DOUBLE: f"NOT isnan({column})", STRING: f"{column} != ''"}.get(
        data_type
    )
    return f"coalesce({predicate}, false)" if predicate else f"({column} IS NOT NULL)"


def row_is_complete_sql(table: str) -> str:
    """Build a predicate checking that a row has no missing values."""
    return " AND ".join(
        has_value_sql(table, column) for column in INPUT_SCHEMAS[table].names
    )


def complete_rows_sql(table: str) -> str:
    """Build a subquery that selects the complete rows of an input table."""
    return f"(SELECT * FROM {table} WHERE {row_is_complete_sql(table)})"


CLEAN_GAMES = f"""
SELECT * EXCLUDE (game_status_text, team_id_home)
FROM (SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM {complete_rows_sql("games")} GROUP BY ALL)
"""

CLEAN_RECENT_GAMES = f"""
SELECT * EXCLUDE (game_status_text, team_id_home)
FROM (SELECT DISTINCT * FROM {complete_rows_sql("games_recent")})
"""

CLEAN_TEAMS = f"""
SELECT team_id, arenacapacity, yearfounded, conference FROM {complete_rows_sql("teams")}
"""

CLEAN_STANDINGS = f"""
SELECT row_no, team_id, standingsdate, g, w, l, w_pct FROM {complete_rows_sql("ranking")}
"""
