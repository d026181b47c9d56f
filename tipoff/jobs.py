"""Registry of the jobs available from the command line, grouped by topic."""

from tipoff.plans import (
    classifiers,
    csv_exports,
    feature_search,
    features,
    forecasts,
    game_context,
    holdout,
    leaderboard,
    loads,
    model_service,
    outlook,
    quality,
    reconciliation,
    result_feed,
    scoring,
    screening,
    studies,
    team_form,
    training,
)
from tipoff.streaming import predictions, results, standings

JOBS_BY_TOPIC = {
    "Training": (
        training.train_and_select,
        training.train_and_select_as_coded,
        training.tree_feature_search,
        leaderboard.model_leaderboard,
        leaderboard.refit_best_model,
        feature_search.forward_selection,
        feature_search.refit_best_subset,
        feature_search.final_model_importance,
        scoring.score_upcoming_games,
        model_service.retrain_and_promote,
        outlook.season_outlook,
    ),
    "Loading": (
        loads.load_games,
        loads.load_recent_games,
        loads.load_teams,
        loads.load_standings,
        csv_exports.ingest_game_csv,
        csv_exports.cast_all_double,
        result_feed.upsert_game_results,
        result_feed.refresh_recent_means,
    ),
    "Data quality": (
        csv_exports.csv_file_audit,
        quality.missing_value_report,
        quality.repeated_games_report,
        quality.game_key_check,
        quality.row_loss_funnel,
        quality.standings_staleness,
        reconciliation.standings_reconciliation,
    ),
    "Features": (
        features.matchup_features,
        features.matchup_features_by_position,
        features.upcoming_features,
        game_context.team_attributes,
        game_context.standings_before_game,
        game_context.standings_by_position,
        game_context.calendar_features,
        team_form.history_means,
        team_form.recent_means,
        team_form.train_only_means,
        team_form.point_in_time_means,
        team_form.previous_season_means,
        team_form.team_strength_ratings,
    ),
    "Splits and screening": (
        holdout.game_ordinals,
        holdout.ordered_holdout,
        holdout.stratified_folds,
        holdout.scaled_feature_matrix,
        screening.feature_correlations,
        screening.single_feature_auc,
        screening.standings_baseline_auc,
        screening.approx_feature_quantiles,
    ),
    "Classifiers": (
        classifiers.clf_extra_tree,
        classifiers.clf_decision_tree,
        classifiers.clf_mlp,
        classifiers.clf_knn,
        classifiers.clf_adaboost,
        classifiers.clf_bagging,
        classifiers.clf_random_forest,
        classifiers.clf_linear_discriminant,
        classifiers.clf_logistic,
        classifiers.clf_logistic_cv,
        classifiers.clf_nu_svc,
        classifiers.clf_svc,
        classifiers.clf_boosted_trees,
        classifiers.approx_nearest_games,
    ),
    "Model studies": (
        studies.stratified_cv,
        studies.logistic_cv_grid,
        studies.tree_feature_importance,
        studies.permutation_importance,
        feature_search.selection_on_train_only,
        studies.leakage_gap,
        studies.season_backtest,
        studies.per_league_models,
        model_service.holdout_calibration,
    ),
    "Outside forecasts": (
        forecasts.roc_curve,
        forecasts.roc_auc,
        forecasts.auc_by_home_team,
        forecasts.fold_auc_summary,
        forecasts.model_vs_forecasters,
        forecasts.approx_roc_auc,
        forecasts.approx_roc_curve,
    ),
    "Streams": (
        results.stream_clean_games,
        results.stream_latest_results,
        results.stream_team_means,
        standings.stream_current_standings,
        standings.stream_standings_lookup,
        predictions.stream_score_upcoming,
        predictions.stream_forecast_auc,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
