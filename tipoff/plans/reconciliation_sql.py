"""DuckDB SQL for reconciling the published standings against game results."""

from tipoff.plans.loads_sql import complete_rows_sql

STANDINGS_RECONCILIATION = f"""
WITH last_rows AS (
    SELECT * FROM {complete_rows_sql("games")}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_no DESC) = 1
), results AS (
    SELECT season, game_date_est, home.league_id AS home_league, away.league_id AS away_league,
           unnest([home_team_id, visitor_team_id]) AS team,
           unnest([home_team_wins, 1 - home_team_wins]) AS won
    FROM last_rows
    LEFT JOIN teams home ON home.team_id = home_team_id
    LEFT JOIN teams away ON away.team_id = visitor_team_id
    WHERE home_team_id != visitor_team_id AND home_team_wins IN (0, 1)
), recounted AS (
    SELECT row_no, team_id, league_id, season_id, standingsdate, g, w, l,
           count(*) FILTER (won = 1) AS counted_w, count(*) FILTER (won = 0) AS counted_l
    FROM {complete_rows_sql("ranking")}
    LEFT JOIN results ON results.team = team_id AND season = season_id
        AND game_date_est <= standingsdate AND league_id IN (home_league, away_league)
    GROUP BY ALL
)
SELECT *, CASE WHEN counted_w + counted_l < g THEN 'games_missing'
               WHEN counted_w + counted_l > g THEN 'games_extra'
               WHEN counted_w != w OR counted_l != l THEN 'results_differ'
               ELSE 'agrees' END AS status
FROM recounted
"""
