"""Evaluate third-party forecasts against actual game outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml.catalog import Classifier
from tipoff.ml.stages import PROBABILITY
from tipoff.operators.joins import lookup_join
from tipoff.operators.ordering import number_rows, add_exclusive_running_sums
from tipoff.operators.roc import (
    sum_counts,
    area_under_roc,
    auc_from_counts,
    compare_aucs,
    roc_points,
)
from tipoff.operators.splits import FOLD, NUM_FOLDS, fold_statistics
from tipoff.operators.summaries import estimate_auc, estimate_roc, summarise_scores
from tipoff.plans.classifiers import fit_and_score
from tipoff.plans.holdout import split_features
from tipoff.schemas import LABEL, ROW_NO
from tipoff.sources.inputs import read_input

FORECASTER, SCORE = "forecaster", "score"
ROC_CHART_POINTS = 100
# Two-sided 95% quantile of the normal distribution.
NORMAL_QUANTILE = 1.96


def game_outcomes(games: DataFrame) -> DataFrame:
    """Return the label and home team from each game's last row with a valid result."""
    labelled_games = games.filter(F.col(LABEL).isin(0, 1))
    return labelled_games.groupBy("game_id").agg(
        *(F.max_by(name, ROW_NO).alias(name) for name in (LABEL, "home_team_id"))
    )


def forecast_cases(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner-join forecasts that have a forecaster and score to outcomes, keeping duplicates."""
    valid_forecasts = forecasts.dropna(subset=[FORECASTER, SCORE, "game_id"])
    return lookup_join(valid_forecasts, outcomes, ["game_id"], how="inner")


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = game_outcomes(read_input(spark, data_dir, "games"))
    return forecast_cases(read_input(spark, data_dir, "forecasts"), outcomes)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's exact ROC curve, dropping points between identical steps."""
    return roc_points(_read_cases(spark, data_dir), [FORECASTER], SCORE, LABEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters by exact AUC; those with only one label class rank last."""
    aucs = area_under_roc(_read_cases(spark, data_dir), [FORECASTER], SCORE, LABEL)
    ranked = number_rows(aucs, [F.desc_nulls_last("auc"), FORECASTER], name="auc_rank")
    return ranked.withColumn("auc_rank", F.expr("int(auc_rank + 1)"))


def auc_by_home_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC for each forecaster and home team."""
    return area_under_roc(
        _read_cases(spark, data_dir), [FORECASTER, "home_team_id"], SCORE, LABEL
    )


def fold_auc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each forecaster's AUC variability across five stratified folds in game order.

    Forecasters with too few cases to have both labels in every fold are excluded.
    """
    fold_keys = [FORECASTER, FOLD]
    counts = sum_counts(
        _count_cases_by_fold(_read_cases(spark, data_dir)), [*fold_keys, SCORE]
    )
    fold_aucs = [
        F.max(F.when(F.col(FOLD) == fold, F.col("auc"))) for fold in range(NUM_FOLDS)
    ]
    return (
        auc_from_counts(counts, fold_keys)
        .groupBy(FORECASTER)
        .agg(F.array(*fold_aucs).alias("cv_scores"))
        .filter(F.forall("cv_scores", F.isnotnull))
        .withColumns(fold_statistics(F.col("cv_scores")))
    )


def _count_cases_by_fold(cases: DataFrame) -> DataFrame:
    """Count cases by forecaster, fold and score.

    Identical cases are run-length encoded into a single row. A run that spans a fold boundary is
    split between the folds according to its overlap with each.
    """
    stratum_keys = [FORECASTER, LABEL]
    runs = cases.groupBy(*stratum_keys, "game_id", SCORE).agg(
        F.count("*").alias("length")
    )
    runs = add_exclusive_running_sums(
        runs, {"start": "length"}, ["game_id", SCORE], stratum_keys
    )
    stratum_sizes = runs.groupBy(*stratum_keys).agg(F.sum("length").alias("size"))
    folds = f"sequence({NUM_FOLDS} * start div size, {NUM_FOLDS} * (start + length - 1) div size)"
    fold_start = f"({FOLD} * size + {NUM_FOLDS - 1}) div {NUM_FOLDS}"
    fold_stop = f"(({FOLD} + 1) * size + {NUM_FOLDS - 1}) div {NUM_FOLDS}"
    overlap = F.expr(
        f"least(start + length, {fold_stop}) - greatest(start, {fold_start})"
    )
    return (
        lookup_join(runs, stratum_sizes, stratum_keys)
        .withColumn(FOLD, F.explode(F.expr(folds)))
        .withColumn("positives", overlap * F.col(LABEL))
        .withColumn("negatives", overlap * (1 - F.col(LABEL)))
    )


def model_vs_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the logistic model's holdout AUC differs significantly from each forecaster's.

    Both are evaluated on the games that the forecaster covered, using the latest forecast per game.
    """
    predictions = fit_and_score(Classifier("logistic"), split_features(spark, data_dir))
    return compare_with_tips(predictions, read_input(spark, data_dir, "forecasts"))


def compare_with_tips(predictions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compare the model's AUC with each forecaster's.

    Returns both AUCs, the standard error of their difference, and a verdict at 5% significance.
    """
    game_predictions = predictions.groupBy("game_id").agg(
        F.max_by(LABEL, ROW_NO).alias(LABEL),
        F.max_by(PROBABILITY, ROW_NO).alias("model"),
    )
    latest_forecasts = (
        forecasts.dropna(subset=[FORECASTER, SCORE, "game_id"])
        .groupBy(FORECASTER, "game_id")
        .agg(F.max(F.struct("issued_at", SCORE))[SCORE].alias("tip"))
    )
    cases = lookup_join(latest_forecasts, game_predictions, ["game_id"], how="inner")
    auc_diff = F.col("model_auc") - F.col("tip_auc")
    margin_of_error = NORMAL_QUANTILE * F.col("std_err")
    verdict = F.when(auc_diff > margin_of_error, "model").when(
        -auc_diff > margin_of_error, "forecaster"
    )
    return compare_aucs(cases, [FORECASTER], ("model", "tip"), LABEL).select(
        FORECASTER,
        F.col("cases").alias("games"),
        "model_auc",
        F.col("tip_auc").alias("forecaster_auc"),
        "std_err",
        verdict.otherwise("undecided").alias("verdict"),
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each forecaster's AUC to within 0.002, using summaries to avoid a full sort."""
    summaries = summarise_scores(
        _read_cases(spark, data_dir), [FORECASTER], SCORE, LABEL
    )
    return estimate_auc(summaries, [FORECASTER])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 100-point ROC curve per forecaster for plotting."""
    summaries = summarise_scores(
        _read_cases(spark, data_dir), [FORECASTER], SCORE, LABEL
    )
    return estimate_roc(summaries, [FORECASTER], ROC_CHART_POINTS)
