"""DuckDB reference queries for the 60 features of played and upcoming games."""

from collections.abc import Sequence

from tipoff.operators.team_means import MEAN_COLUMNS, MeanColumnNames
from tipoff.plans.features import (
    FEATURES,
    HISTORY_MEAN_NAMES,
    ID_FEATURES,
    RECENT_MEAN_NAMES,
)
from tipoff.plans.game_context_sql import (
    STANDINGS_BEFORE_GAME,
    STANDINGS_BY_POSITION,
    calendar_features_sql,
    standings_before_sql,
)
from tipoff.plans.loads_sql import (
    CLEAN_GAMES,
    CLEAN_RECENT_GAMES,
    CLEAN_TEAMS,
    complete_rows_sql,
)
from tipoff.schemas import STATISTICS, TEAM_ATTRIBUTES


def team_means_sql(games_relation: str, extra_keys: Sequence[str] = ()) -> str:
    """Build a query for home and away means by team and ``extra_keys`` from a table or subquery."""
    return " UNION ALL ".join(f"""
        SELECT {", ".join([f"{team_col} AS team_id", *extra_keys])}, '{side}' AS side, count(*) AS games,
            {", ".join(f"avg({name}_{side}) AS mean_{name}" for name in STATISTICS)}
        FROM {games_relation} GROUP BY ALL
        """ for side, team_col in (("home", "home_team_id"), ("away", "team_id_away")))


def with_means(
    games_query: str,
    means_query: str,
    output_names: MeanColumnNames,
    join_condition: str = "true",
) -> str:
    """Build a query joining both sides' means; ``{0}`` in ``join_condition`` is the side alias."""
    home_cols, away_cols = (
        [f"{side}.{mean_col}" for mean_col in MEAN_COLUMNS] for side in ("home", "away")
    )
    value_exprs = [*home_cols, *away_cols, *map(" - ".join, zip(home_cols, away_cols))]
    return f"""
    SELECT game.*, {", ".join(map(" AS ".join, zip(value_exprs, output_names.columns)))}
    FROM ({games_query}) game
    LEFT JOIN (FROM ({means_query}) WHERE side = 'home') home
        ON home.team_id = home_team_id AND {join_condition.format("home")}
    LEFT JOIN (FROM ({means_query}) WHERE side = 'away') away
        ON away.team_id = team_id_away AND {join_condition.format("away")}
    """


def _matched_games_sql(games_relation: str, standings_query: str) -> str:
    attribute_exprs = (
        f"{side}.{c} AS {c}_{side}team"
        for side in ("home", "away")
        for c in TEAM_ATTRIBUTES
    )
    return f"""
    SELECT game.*, records.* EXCLUDE (row_no, game_id), {", ".join(attribute_exprs)}
    FROM {games_relation} game
    JOIN (SELECT row_no, game_id, COLUMNS('team$') FROM ({standings_query})) records USING (row_no)
    JOIN ({CLEAN_TEAMS}) home ON home.team_id = home_team_id
    JOIN ({CLEAN_TEAMS}) away ON away.team_id = visitor_team_id
    WHERE g_hometeam IS NOT NULL AND g_awayteam IS NOT NULL
    """


def _game_features_sql(games_query: str, history_query: str, recent_query: str) -> str:
    return calendar_features_sql(
        f"({with_means(with_means(games_query, history_query, HISTORY_MEAN_NAMES), recent_query, RECENT_MEAN_NAMES)})"
    )


_TYPED_FEATURES = ", ".join(
    f if f in ID_FEATURES else f"{f}::DOUBLE AS {f}" for f in FEATURES
)

MATCHED_GAMES = _matched_games_sql(f"({CLEAN_GAMES})", STANDINGS_BEFORE_GAME)
HISTORY_MEANS = (
    f"WITH matched AS MATERIALIZED ({MATCHED_GAMES}) {team_means_sql('matched')}"
)
RECENT_MEANS = team_means_sql(f"({CLEAN_RECENT_GAMES})")

MATCHUP_FEATURES = f"""
WITH matched AS MATERIALIZED ({MATCHED_GAMES})
SELECT row_no, {_TYPED_FEATURES}, home_team_wins
FROM ({_game_features_sql("FROM matched", team_means_sql("matched"), RECENT_MEANS)})
"""

MATCHUP_FEATURES_BY_POSITION = f"""
WITH matched AS MATERIALIZED ({_matched_games_sql(complete_rows_sql("games"), STANDINGS_BY_POSITION)})
SELECT row_no, {_TYPED_FEATURES}, home_team_wins
FROM ({_game_features_sql("FROM matched", team_means_sql("matched"), team_means_sql(complete_rows_sql("games_recent")))})
"""

UPCOMING_FEATURES = f"""
WITH planned AS MATERIALIZED (
    SELECT *, visitor_team_id AS team_id_away, row_number() OVER () AS row_no
    FROM (SELECT DISTINCT * FROM {complete_rows_sql("upcoming_games")})
), history AS MATERIALIZED ({HISTORY_MEANS})
SELECT {_TYPED_FEATURES}
FROM ({_game_features_sql(_matched_games_sql("planned", standings_before_sql("planned")), "FROM history", RECENT_MEANS)})
"""
