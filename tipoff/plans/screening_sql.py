"""DuckDB SQL for feature correlations and univariate AUC."""

from tipoff.plans.forecasts_sql import auc_sql
from tipoff.plans.game_context_sql import STANDINGS_BEFORE_GAME
from tipoff.plans.holdout_sql import FEATURE_VALUES

_TRAIN_VALUES = f"FROM ({FEATURE_VALUES}) WHERE split_name = 'train'"

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED ({_TRAIN_VALUES})
SELECT a.feature AS feature_a, b.feature AS feature_b,
    if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
        AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature_idx < b.feature_idx
GROUP BY ALL
"""

_FEATURE_CASES = (
    f"SELECT *, round(value, 9) AS score, home_team_wins AS label {_TRAIN_VALUES}"
)

SINGLE_FEATURE_AUC = f"""
SELECT feature_idx, feature, auc FROM ({auc_sql(_FEATURE_CASES, "feature_idx, feature")})
"""

_WIN_SHARE_CASES = f"""
SELECT season, round(w_pct_hometeam - w_pct_awayteam, 9) AS score, home_team_wins AS label
FROM ({STANDINGS_BEFORE_GAME}) JOIN games USING (row_no)
WHERE score IS NOT NULL AND label IN (0, 1)
"""

STANDINGS_BASELINE_AUC = f"""
SELECT season, positives + negatives AS games, positives / games AS home_win_rate, auc
FROM ({auc_sql(_WIN_SHARE_CASES, "season")})
"""
