"""DuckDB reference queries for forecasters' exact ROC curves and AUCs."""


def auc_sql(cases_query: str, group_by: str) -> str:
    """Build a query for the AUC per group of cases with ``score`` and ``label`` columns.

    Uses the sum of the positives' mid-ranks (Mann-Whitney U), unlike the Spark implementation.
    """
    return f"""
    SELECT {group_by},
        count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM ({cases_query})
    )
    GROUP BY {group_by}
    """


FORECAST_CASES = """
SELECT forecasts.*, home_team_id, home_team_wins AS label
FROM forecasts
JOIN (
    SELECT * FROM games WHERE home_team_wins IN (0, 1)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY game_id)
) USING (game_id)
WHERE forecaster IS NOT NULL AND NOT isnan(score)
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT forecaster, score, count(*) FILTER (label = 0) AS fp, count(*) FILTER (label = 1) AS tp
    FROM ({FORECAST_CASES}) GROUP BY ALL
), points AS (
    SELECT forecaster, score AS threshold,
        (sum(fp) OVER falling)::BIGINT AS false_positives,
        (sum(tp) OVER falling)::BIGINT AS true_positives
    FROM steps
    WINDOW falling AS (PARTITION BY forecaster ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1 OR lead((fp, tp)) OVER falling IS DISTINCT FROM (fp, tp)
    UNION ALL SELECT DISTINCT forecaster, NULL, 0, 0 FROM steps
)
SELECT *,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY forecaster), 0) AS fpr,
    true_positives / nullif(max(true_positives) OVER (PARTITION BY forecaster), 0) AS tpr
FROM points
"""

ROC_AUC = f"""
SELECT *, (row_number() OVER (ORDER BY auc DESC NULLS LAST, forecaster))::INT AS auc_rank
FROM ({auc_sql(FORECAST_CASES, "forecaster")})
"""

AUC_BY_HOME_TEAM = auc_sql(FORECAST_CASES, "forecaster, home_team_id")

_FOLDED_CASES = f"""
SELECT *, 5 * (row_number() OVER (stratum ORDER BY game_id, score) - 1) // count(*) OVER stratum
    AS fold
FROM ({FORECAST_CASES})
WINDOW stratum AS (PARTITION BY forecaster, label)
"""

FOLD_AUC_SUMMARY = f"""
SELECT forecaster, list(auc ORDER BY fold) AS cv_scores, avg(auc) AS avg_score,
    stddev_pop(auc) AS std_dev, std_dev / 2 AS std_err, 2.570582 * std_err AS ci_bound
FROM ({auc_sql(_FOLDED_CASES, "forecaster, fold")})
GROUP BY forecaster
HAVING sum(positives) >= 5 AND sum(negatives) >= 5
"""
