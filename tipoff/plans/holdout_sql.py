"""DuckDB SQL for chronological game ordering, the holdout split, folds and scaled features."""

from tipoff.plans.features import FEATURES
from tipoff.plans.features_sql import MATCHUP_FEATURES
from tipoff.plans.loads_sql import CLEAN_GAMES

GAME_ORDINALS = f"""
SELECT row_no, game_id, game_date_est,
    row_number() OVER (ORDER BY game_date_est, game_id, row_no) - 1 AS ordinal
FROM ({CLEAN_GAMES})
"""

SPLIT_FEATURES = f"""
SELECT *,
    row_number() OVER (ORDER BY game_date_est, game_id, row_no) - 1 AS ordinal,
    if(ordinal < count(*) OVER () - (3 * count(*) OVER () + 9) // 10, 'train', 'test') AS split_name
FROM ({MATCHUP_FEATURES})
WHERE home_team_wins IN (0, 1) AND {" AND ".join(f"isfinite({f}::DOUBLE)" for f in FEATURES)}
"""

ORDERED_HOLDOUT = f"""
SELECT row_no, game_id, game_date_est::INT AS game_date_est, home_team_wins, ordinal, split_name
FROM ({SPLIT_FEATURES})
"""

STRATIFIED_FOLDS = f"""
SELECT row_no, home_team_wins,
    row_number() OVER (PARTITION BY home_team_wins ORDER BY ordinal) - 1 AS label_ordinal,
    (5 * label_ordinal // count(*) OVER (PARTITION BY home_team_wins))::INT AS fold
FROM ({SPLIT_FEATURES})
"""

FEATURE_VALUES = f"""
SELECT row_no, split_name, home_team_wins,
    unnest(range({len(FEATURES)}))::INT AS feature_idx,
    unnest({list(FEATURES)}) AS feature,
    unnest([{", ".join(f"{name}::DOUBLE" for name in FEATURES)}]) AS value
FROM ({SPLIT_FEATURES})
"""

SCALED_FEATURE_MATRIX = f"""
WITH cells AS MATERIALIZED (
    SELECT * REPLACE (value - median(value) OVER (PARTITION BY feature) AS value)
    FROM ({FEATURE_VALUES})
), train AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation,
        min(value) < max(value) AS varies
    FROM cells WHERE split_name = 'train' GROUP BY feature
)
SELECT row_no, split_name, home_team_wins,
    list(if(varies, (value - mean) / deviation, 0) ORDER BY feature_idx) AS features
FROM cells JOIN train USING (feature)
GROUP BY ALL
"""
