"""Scoring model lifecycle: calibration checks, retraining and promotion."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml.catalog import Classifier, predict
from tipoff.ml.stages import PROBABILITY
from tipoff.ml.tasks import run_concurrently
from tipoff.operators.cleaning import drop_incomplete
from tipoff.operators.joins import lookup_join
from tipoff.operators.roc import area_under_roc
from tipoff.operators.splits import train_rows
from tipoff.plans.classifiers import clf_logistic
from tipoff.plans.features import FEATURES, SourceTables, LeagueHistory
from tipoff.plans.holdout import split_history, filter_usable_rows
from tipoff.plans.result_feed import GAME_KEY, get_latest_results
from tipoff.plans.scoring import UPCOMING_GAME_SCHEMA
from tipoff.schemas import LABEL
from tipoff.sources.inputs import read_input
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.outputs import (
    current_paths,
    load_model,
    save_model,
    write_csv_report,
)
from tipoff.sources.scratch import materialize, output_folder

NUM_BINS = 10
INCUMBENT, CHALLENGER = "incumbent", "challenger"


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's predicted and observed home-win rates in ten probability bins.

    Every row also includes the overall ``accuracy`` and the ``calibration_error``, which is the
    mean absolute difference between the two rates, weighted by game count.
    """
    probability = F.col(PROBABILITY)
    label = F.col(LABEL)
    bin_index = F.least(F.floor(NUM_BINS * probability), F.lit(NUM_BINS - 1))
    is_correct = (probability > 0.5) == (label == 1)
    bin_rows = (
        clf_logistic(spark, data_dir)
        .groupBy(bin_index)
        .agg(F.count("*"), F.avg(probability), F.avg(label), F.count_if(is_correct))
        .collect()
    )
    bins = {
        idx: (count, predicted, observed)
        for idx, count, predicted, observed, _ in bin_rows
    }
    total = sum(count for count, _, _ in bins.values())
    accuracy = sum(num_correct for *_, num_correct in bin_rows) / total
    error = (
        sum(
            count * abs(predicted - observed)
            for count, predicted, observed in bins.values()
        )
        / total
    )
    return create_local_dataframe(
        spark,
        (
            (idx, *bins.get(idx, (0, None, None)), accuracy, error)
            for idx in range(NUM_BINS)
        ),
        "band int, games bigint, mean_probability double, home_win_rate double, "
        "accuracy double, calibration_error double",
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a challenger on all exported games and promote it if its AUC on new games is higher.

    The incumbent is the logistic model trained on the earliest 70% of games. Both models are saved
    and evaluated on games found only in the feed. The winner is published as ``live_model`` in the
    final step, so an interrupted run leaves the previous model live.
    """
    output = output_folder(spark, output_dir)
    sources = SourceTables.read(spark, data_dir)
    history = LeagueHistory.of(sources)
    split_df = split_history(history)
    new_games = _build_new_game_features(
        history, sources.games, read_input(spark, data_dir, "game_updates")
    )
    train_sets = {INCUMBENT: train_rows(split_df), CHALLENGER: split_df}

    def fit_and_evaluate(role: str) -> tuple:
        save_model(
            Classifier("logistic").fit(train_sets[role], FEATURES),
            output / f"{role}_model",
        )
        model = load_model(output / f"{role}_model")
        if role == INCUMBENT and not current_paths(output / "live_model"):
            save_model(model, output / "live_model")
        return role, train_sets[role].count(), *_evaluate_model(model, new_games)

    results = run_concurrently(spark, fit_and_evaluate, train_sets)
    old_auc, new_auc = (auc for *_, auc, _ in results)
    live_role = CHALLENGER if new_auc is not None and new_auc > old_auc else INCUMBENT
    comparison = create_local_dataframe(
        spark,
        ((role, *metrics, role == live_role) for role, *metrics in results),
        "model_role string, train_rows bigint, judged_games bigint, auc double, brier double, "
        "is_live boolean",
    )
    write_csv_report(comparison, output / "model_comparison")
    save_model(load_model(output / f"{live_role}_model"), output / "live_model")
    return comparison


def _build_new_game_features(
    history: LeagueHistory, source_games: DataFrame, feed: DataFrame
) -> DataFrame:
    """Build labelled pre-game features for feed games with no complete row in ``source_games``."""
    existing_keys = drop_incomplete(source_games).select(*GAME_KEY).distinct()
    new_results = materialize(
        lookup_join(get_latest_results(feed), existing_keys, GAME_KEY, how="left_anti")
    )
    features = history.describe(new_results.select(*UPCOMING_GAME_SCHEMA.names))
    labelled = lookup_join(features, new_results.select(*GAME_KEY, LABEL), GAME_KEY)
    return materialize(filter_usable_rows(labelled))


def _evaluate_model(
    model: PipelineModel, games: DataFrame
) -> tuple[int, float | None, float | None]:
    """Return the number of games and the model's AUC and Brier score on them."""
    scores = predict(model, games, [LABEL]).withColumn("model", F.lit(model.uid))
    count, brier = scores.agg(
        F.count("*"), F.avg((F.col(PROBABILITY) - F.col(LABEL)) ** 2)
    ).first()
    auc = (
        area_under_roc(scores, ["model"], PROBABILITY, LABEL).first().auc
        if count
        else None
    )
    return count, auc, brier
