"""DuckDB SQL for team means without target leakage."""

from tipoff.plans.features import HISTORY_MEAN_NAMES
from tipoff.plans.features_sql import team_means_sql, with_means
from tipoff.plans.holdout_sql import ORDERED_HOLDOUT
from tipoff.plans.loads_sql import CLEAN_GAMES
from tipoff.plans.team_form import PREVIOUS_SEASON_MEAN_NAMES
from tipoff.schemas import STATISTICS

TRAIN_ONLY_MEANS = f"""
WITH split AS MATERIALIZED (
    SELECT * FROM ({CLEAN_GAMES})
    JOIN (SELECT row_no, split_name FROM ({ORDERED_HOLDOUT})) USING (row_no)
), train AS (FROM split WHERE split_name = 'train')
SELECT row_no, game_id, split_name, {", ".join(HISTORY_MEAN_NAMES.columns)}
FROM ({with_means("FROM split", team_means_sql("train"), HISTORY_MEAN_NAMES)})
"""

_RUNNING_MEANS = [
    *(
        f"avg({name}_{side}) OVER {side}"
        for side in ("home", "away")
        for name in STATISTICS
    ),
    *map(" - ".join, zip(HISTORY_MEAN_NAMES.home, HISTORY_MEAN_NAMES.away)),
]
_EARLIER_DAYS_WINDOW = (
    "ORDER BY game_date_est::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_MEANS = f"""
SELECT row_no, game_id,
    count(*) OVER home AS earlier_hometeam,
    count(*) OVER away AS earlier_awayteam,
    {", ".join(map(" AS ".join, zip(_RUNNING_MEANS, HISTORY_MEAN_NAMES.columns)))}
FROM ({CLEAN_GAMES})
WINDOW home AS (PARTITION BY home_team_id {_EARLIER_DAYS_WINDOW}),
    away AS (PARTITION BY team_id_away {_EARLIER_DAYS_WINDOW})
"""

_PREVIOUS_SEASON_CONDITION = "{0}.season::BIGINT + 1 = game.season"

PREVIOUS_SEASON_MEANS = f"""
WITH clean AS MATERIALIZED ({CLEAN_GAMES})
SELECT row_no, game_id, season, {", ".join(PREVIOUS_SEASON_MEAN_NAMES.columns)}
FROM ({with_means("FROM clean", team_means_sql("clean", ["season"]), PREVIOUS_SEASON_MEAN_NAMES, _PREVIOUS_SEASON_CONDITION)})
"""
