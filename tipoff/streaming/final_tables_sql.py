"""DuckDB SQL for the expected contents of each stream's table after all input is processed."""

from tipoff.plans.features_sql import team_means_sql
from tipoff.plans.forecasts_sql import FORECAST_CASES, auc_sql
from tipoff.plans.game_context_sql import standings_before_sql
from tipoff.plans.loads_sql import complete_rows_sql
from tipoff.plans.result_feed_sql import LATEST_RESULTS

DISTINCT_COMPLETE_GAMES = (
    f"SELECT DISTINCT * EXCLUDE (row_no) FROM {complete_rows_sql('games')}"
)

SEASON_MEANS_OF_FEED = team_means_sql(f"({LATEST_RESULTS})", ["season"])

CURRENT_STANDINGS = f"""
SELECT team_id, row_no, standingsdate, g, w, l, w_pct FROM {complete_rows_sql("ranking")}
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY standingsdate DESC, row_no DESC) = 1
"""

STANDINGS_OF_COMPLETE_GAMES = standings_before_sql(complete_rows_sql("games"))

_DATED_CASES = f"""
SELECT *, date_trunc('month', issued_at)::DATE AS month_start
FROM ({FORECAST_CASES}) WHERE issued_at IS NOT NULL
"""

MONTHLY_FORECAST_AUC = auc_sql(_DATED_CASES, "forecaster, month_start")
