"""DuckDB SQL for the expected table contents after the full result feed is applied."""

from tipoff.plans.features_sql import team_means_sql
from tipoff.plans.loads_sql import CLEAN_RECENT_GAMES, complete_rows_sql


def _latest_messages_sql(condition: str) -> str:
    return f"""
    SELECT * FROM {complete_rows_sql("game_updates")} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY sent_at DESC, update_id DESC) = 1
    """


LATEST_RESULTS = _latest_messages_sql("true")

MERGED_GAME_RESULTS = f"""
WITH exported AS (
    SELECT * EXCLUDE (row_no) FROM {complete_rows_sql("games")}
    QUALIFY row_no = max(row_no) OVER (PARTITION BY game_id)
), newest AS ({LATEST_RESULTS})
SELECT *, NULL::BIGINT AS update_id, 'kept' AS merge_action
FROM exported ANTI JOIN newest USING (game_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at),
    if(game_id IN (SELECT game_id FROM exported), 'updated', 'inserted') AS merge_action
FROM newest
"""

REFRESHED_RECENT_MEANS = f"""
WITH newest AS ({_latest_messages_sql("season = 2019")}), merged AS (
    FROM ({CLEAN_RECENT_GAMES}) ANTI JOIN newest USING (game_id)
    UNION ALL BY NAME FROM newest
)
{team_means_sql("merged")}
"""
