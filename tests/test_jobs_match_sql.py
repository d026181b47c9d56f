"""Tests that every job expressible in SQL matches its DuckDB reference query."""

import pytest

from tests.compare import assert_matches_sql
from tests.league import write_tables
from tipoff.jobs import JOBS
from tipoff.plans import (
    csv_exports_sql,
    features_sql,
    forecasts_sql,
    game_context_sql,
    holdout_sql,
    loads_sql,
    quality_sql,
    reconciliation_sql,
    result_feed_sql,
    screening_sql,
    team_form_sql,
)
from tipoff.schemas import INPUT_SCHEMAS

SQL = {
    "load_games": loads_sql.CLEAN_GAMES,
    "load_recent_games": loads_sql.CLEAN_RECENT_GAMES,
    "load_teams": loads_sql.CLEAN_TEAMS,
    "load_standings": loads_sql.CLEAN_STANDINGS,
    "ingest_game_csv": csv_exports_sql.ACCEPTED_GAME_LINES,
    "csv_file_audit": csv_exports_sql.CSV_FILE_AUDIT,
    "cast_all_double": csv_exports_sql.GAME_LINES_AS_DOUBLES,
    "upsert_game_results": result_feed_sql.MERGED_GAME_RESULTS,
    "refresh_recent_means": result_feed_sql.REFRESHED_RECENT_MEANS,
    "team_attributes": game_context_sql.TEAM_ATTRIBUTES,
    "standings_before_game": game_context_sql.STANDINGS_BEFORE_GAME,
    "standings_by_position": game_context_sql.STANDINGS_BY_POSITION,
    "calendar_features": game_context_sql.CALENDAR_FEATURES,
    "matchup_features": features_sql.MATCHUP_FEATURES,
    "matchup_features_by_position": features_sql.MATCHUP_FEATURES_BY_POSITION,
    "upcoming_features": features_sql.UPCOMING_FEATURES,
    "history_means": features_sql.HISTORY_MEANS,
    "recent_means": features_sql.RECENT_MEANS,
    "train_only_means": team_form_sql.TRAIN_ONLY_MEANS,
    "point_in_time_means": team_form_sql.POINT_IN_TIME_MEANS,
    "previous_season_means": team_form_sql.PREVIOUS_SEASON_MEANS,
    "game_ordinals": holdout_sql.GAME_ORDINALS,
    "ordered_holdout": holdout_sql.ORDERED_HOLDOUT,
    "stratified_folds": holdout_sql.STRATIFIED_FOLDS,
    "scaled_feature_matrix": holdout_sql.SCALED_FEATURE_MATRIX,
    "feature_correlations": screening_sql.FEATURE_CORRELATIONS,
    "single_feature_auc": screening_sql.SINGLE_FEATURE_AUC,
    "standings_baseline_auc": screening_sql.STANDINGS_BASELINE_AUC,
    "missing_value_report": quality_sql.MISSING_VALUE_REPORT,
    "repeated_games_report": quality_sql.REPEATED_GAMES_REPORT,
    "game_key_check": quality_sql.GAME_KEY_CHECK,
    "row_loss_funnel": quality_sql.ROW_LOSS_FUNNEL,
    "standings_staleness": quality_sql.STANDINGS_STALENESS,
    "standings_reconciliation": reconciliation_sql.STANDINGS_RECONCILIATION,
    "roc_curve": forecasts_sql.ROC_CURVE,
    "roc_auc": forecasts_sql.ROC_AUC,
    "auc_by_home_team": forecasts_sql.AUC_BY_HOME_TEAM,
    "fold_auc_summary": forecasts_sql.FOLD_AUC_SUMMARY,
}
# DuckDB's correlations lose a few digits of precision due to running means of IDs near 7.4e9.
TOLERANCES = {"feature_correlations": 1e-6}
JOBS_REQUIRING_TRAIN_ROWS = {
    "scaled_feature_matrix",
    "feature_correlations",
    "single_feature_auc",
}


@pytest.mark.parametrize("job", SQL)
def test_matches_sql_on_edge_cases_across_partitions(
    spark, league_dir, many_partitions, job
):
    result_df = JOBS[job](spark, league_dir)
    assert_matches_sql(result_df, SQL[job], league_dir, TOLERANCES.get(job, 1e-9))


@pytest.mark.parametrize("job", SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    result_df = JOBS[job](spark, sample_dir)
    assert_matches_sql(result_df, SQL[job], sample_dir, TOLERANCES.get(job, 1e-9))


@pytest.mark.parametrize("job", sorted(SQL.keys() - JOBS_REQUIRING_TRAIN_ROWS))
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    data_dir = write_tables(tmp_path, dict.fromkeys(INPUT_SCHEMAS, ()))
    assert_matches_sql(JOBS[job](spark, data_dir), SQL[job], data_dir)
