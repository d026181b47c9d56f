"""Chronological game ordering, the train/test holdout split and cross-validation folds."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.missing import all_finite
from tipoff.ml.stages import FEATURE_VECTOR
from tipoff.ml.standardiser import feature_stages
from tipoff.operators.ordering import number_rows
from tipoff.operators.splits import (
    FOLD,
    LABEL_ORDINAL,
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    assign_folds,
    ordered_train_test_split,
    train_rows,
)
from tipoff.plans.features import (
    FEATURES_TO_VALIDATE,
    FEATURES,
    SourceTables,
    LeagueHistory,
    select_feature_table,
    matchup_features,
)
from tipoff.plans.loads import clean_games
from tipoff.schemas import GAME_DATE, LABEL, ROW_NO
from tipoff.sources.folders import Folder
from tipoff.sources.inputs import read_input
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.outputs import write_csv_report
from tipoff.sources.scratch import output_folder

logger = logging.getLogger(__name__)

TIME_ORDER = (GAME_DATE, "game_id", ROW_NO)


def filter_usable_rows(
    games: DataFrame, feature_cols: Sequence[str] = FEATURES_TO_VALIDATE
) -> DataFrame:
    """Keep games that are valid for training: finite ``feature_cols`` and a label of 0 or 1."""
    return games.filter(all_finite(feature_cols) & F.col(LABEL).isin(0, 1))


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable feature rows with their chronological ``ordinal`` and ``split_name``."""
    return split_history(LeagueHistory.of(SourceTables.read(spark, data_dir)))


def split_history(history: LeagueHistory) -> DataFrame:
    """Compute the same split as ``split_features`` from an existing ``LeagueHistory``."""
    games = filter_usable_rows(select_feature_table(history.played()))
    return history.arranged(games, lambda df: ordered_train_test_split(df, TIME_ORDER))


def build_feature_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable feature rows with their chronological ``label_ordinal`` and ``fold``."""
    history = LeagueHistory.of(SourceTables.read(spark, data_dir))
    games = filter_usable_rows(select_feature_table(history.played()))
    return history.arranged(games, lambda df: assign_folds(df, LABEL, TIME_ORDER))


def report_split(features: DataFrame, split_df: DataFrame, output: Folder) -> None:
    """Log the number of dropped rows and write the split's row counts to ``split_report``."""
    counts = dict(split_df.groupBy(SPLIT_COLUMN).count().collect())
    num_total = features.count()
    num_train = counts.get(TRAIN, 0)
    num_test = counts.get(TEST, 0)
    num_unusable = num_total - num_train - num_test
    logger.log(
        logging.WARNING if num_unusable else logging.INFO,
        "%d of %d games were dropped for a null or infinite feature or a bad label",
        num_unusable,
        num_total,
    )
    report = create_local_dataframe(
        output.spark,
        [(num_total, num_unusable, num_train, num_test)],
        "feature_rows bigint, unusable_rows bigint, train_rows bigint, test_rows bigint",
    )
    write_csv_report(report, output / "split_report")


def game_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number clean games consecutively from 0, ordered by date, game id and source row number."""
    games = clean_games(read_input(spark, data_dir, "games"))
    return number_rows(games.select(ROW_NO, "game_id", GAME_DATE), TIME_ORDER)


def ordered_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split usable games chronologically into train (the first 70%) and test (the rest)."""
    features = matchup_features(spark, data_dir)
    games = filter_usable_rows(features).select(
        ROW_NO, "game_id", F.col(GAME_DATE).cast("int"), LABEL
    )
    split_df = ordered_train_test_split(games, TIME_ORDER)
    report_split(features, split_df, output_folder(spark, output_dir))
    return split_df


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable game to one of five chronological folds, stratified by label."""
    games = filter_usable_rows(matchup_features(spark, data_dir)).select(
        *TIME_ORDER, LABEL
    )
    return assign_folds(games, LABEL, TIME_ORDER).select(
        ROW_NO, LABEL, LABEL_ORDINAL, FOLD
    )


def standardise(split_df: DataFrame) -> DataFrame:
    """Add the ``features`` vector, centred and scaled using training set statistics."""
    return (
        Pipeline(stages=feature_stages(FEATURES, True))
        .fit(train_rows(split_df))
        .transform(split_df)
    )


def scaled_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable game's label and 60-feature array, standardised on the training set."""
    scaled = standardise(split_features(spark, data_dir))
    return scaled.select(
        ROW_NO, SPLIT_COLUMN, LABEL, vector_to_array(FEATURE_VECTOR).alias("features")
    )
