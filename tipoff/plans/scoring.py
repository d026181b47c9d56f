"""Batch scoring of upcoming games with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tipoff.ml.catalog import Classifier, predict_or_null
from tipoff.operators.cleaning import drop_incomplete
from tipoff.operators.splits import train_rows
from tipoff.plans.features import FEATURES, SourceTables, LeagueHistory
from tipoff.plans.holdout import split_history
from tipoff.schemas import INPUT_SCHEMAS
from tipoff.sources.folders import Folder
from tipoff.sources.inputs import read_input
from tipoff.sources.outputs import StoredTable, load_model, save_model
from tipoff.sources.scratch import output_folder

UPCOMING_GAME_SCHEMA = INPUT_SCHEMAS["upcoming_games"]


def fit_and_save(
    classifier: Classifier, history: LeagueHistory, model_folder: Folder
) -> None:
    """Fit ``classifier`` on all features of the earliest 70% of played games and save the model."""
    save_model(
        classifier.fit(train_rows(split_history(history)), FEATURES), model_folder
    )


def score_planned(
    model: PipelineModel, history: LeagueHistory, upcoming_games: DataFrame
) -> DataFrame:
    """Add ``probability`` to distinct, complete ``upcoming_games``; null if any feature is null."""
    scores = predict_or_null(
        model, history.describe(upcoming_games), UPCOMING_GAME_SCHEMA.names
    )
    return scores.withColumns(
        {f.name: scores[f.name].cast(f.dataType) for f in UPCOMING_GAME_SCHEMA}
    )


def score_upcoming_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the home win probability of each upcoming game to ``upcoming_predictions``.

    The model is loaded from ``model_dir``. If it is not given, a logistic model is first fitted
    and saved as ``upcoming_model``.
    """
    output = output_folder(spark, output_dir)
    history = LeagueHistory.of(SourceTables.read(spark, data_dir))
    model_folder = (
        Folder(spark, str(model_dir)) if model_dir else output / "upcoming_model"
    )
    if not model_dir:
        fit_and_save(Classifier("logistic"), history, model_folder)
    upcoming_games = drop_incomplete(
        read_input(spark, data_dir, "upcoming_games")
    ).distinct()
    predictions = score_planned(load_model(model_folder), history, upcoming_games)
    return StoredTable(output / "upcoming_predictions").replace(predictions)
