"""Feature screening before model training: correlation, univariate AUC and drift."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.functions.arrays import feature_array
from tipoff.ml.blocks import BlockScan
from tipoff.ml.moments import Moments
from tipoff.operators.roc import (
    COUNT_COLUMNS,
    sum_counts,
    area_under_roc,
    auc_from_counts,
    count_by_score,
)
from tipoff.operators.splits import SPLIT_COLUMN, train_rows
from tipoff.operators.summaries import estimate_percentiles, summarise_quantiles
from tipoff.plans.features import (
    FEATURES,
    HISTORY_MEAN_NAMES,
    RECENT_MEAN_NAMES,
    SourceTables,
    LeagueHistory,
)
from tipoff.plans.game_context import games_with_standings
from tipoff.plans.holdout import split_features, split_history
from tipoff.schemas import LABEL, SIDES
from tipoff.sources.inputs import read_input
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.scratch import materialize

# Round scores so that mathematically equal means and differences tie despite floating-point error.
TIE_DECIMALS = 9
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations on the training set; null for constant features."""
    scan = BlockScan(
        train_rows(split_features(spark, data_dir)), feature_array(FEATURES)
    )
    moments = scan.total(lambda block: Moments.of(block.features))
    matrix = (
        moments.correlations() if moments else np.full((len(FEATURES),) * 2, np.nan)
    )
    pairs = combinations(range(len(FEATURES)), 2)
    return create_local_dataframe(
        spark,
        ((FEATURES[a], FEATURES[b], matrix[a, b]) for a, b in pairs),
        "feature_a string, feature_b string, correlation double",
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's AUC on the training set; below 0.5 means an inverse relationship."""
    history = LeagueHistory.of(SourceTables.read(spark, data_dir))
    counts = _count_feature_values(history, train_rows(split_history(history)))
    rounded = counts.withColumn("score", F.round("score", TIE_DECIMALS))
    feature_aucs = auc_from_counts(
        sum_counts(rounded, ["feature_idx", "score"]), ["feature_idx"]
    )
    return feature_aucs.select("feature_idx", _feature_name(), "auc")


def _count_feature_values(history: LeagueHistory, games: DataFrame) -> DataFrame:
    """Compute partial ``COUNT_COLUMNS`` per ``feature_idx`` and feature value (``score``).

    Means depend only on the two teams, so games are pre-aggregated by matchup before the join.
    """
    home_key, away_key = (side.box_score_key for side in SIDES)
    matchups = count_by_score(games, [home_key], away_key, LABEL).withColumnRenamed(
        "score", away_key
    )
    matchups = history.with_means(materialize(matchups))
    game_features = [
        name
        for name in FEATURES
        if name not in HISTORY_MEAN_NAMES.columns + RECENT_MEAN_NAMES.columns
    ]
    partial_counts = [
        count_by_score(
            games.select(_explode_feature_scores(game_features), LABEL),
            ["feature_idx"],
            "score",
            LABEL,
        ),
        matchups.select(
            _explode_feature_scores(
                HISTORY_MEAN_NAMES.difference + RECENT_MEAN_NAMES.difference
            ),
            *COUNT_COLUMNS,
        ),
    ]
    for mean_columns in (
        HISTORY_MEAN_NAMES.home + RECENT_MEAN_NAMES.home,
        HISTORY_MEAN_NAMES.away + RECENT_MEAN_NAMES.away,
    ):
        partial_counts.append(
            sum_counts(matchups, mean_columns).select(
                _explode_feature_scores(mean_columns), *COUNT_COLUMNS
            )
        )
    return reduce(DataFrame.unionByName, partial_counts)


def _explode_feature_scores(features: Sequence[str]) -> Column:
    """Explode ``features`` into one row each, with ``feature_idx`` and the value as ``score``."""
    struct_exprs = (
        f"struct({FEATURES.index(f)} AS feature_idx, double({f}) AS score)"
        for f in features
    )
    return F.expr(f"inline(array({', '.join(struct_exprs)}))")


def standings_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline AUC per season, using only the difference in win percentage."""
    games = games_with_standings(
        read_input(spark, data_dir, "games"), read_input(spark, data_dir, "ranking")
    )
    win_pct_diff = F.col("w_pct_hometeam") - F.col("w_pct_awayteam")
    valid_games = games.filter(win_pct_diff.isNotNull() & F.col(LABEL).isin(0, 1))
    valid_games = valid_games.withColumn("gap", F.round(win_pct_diff, TIE_DECIMALS))
    return area_under_roc(valid_games, ["season"], "gap", LABEL).selectExpr(
        "season",
        "positives + negatives AS games",
        "positives / (positives + negatives) AS home_win_rate",
        "auc",
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each feature in the train and test splits to detect drift."""
    values = split_features(spark, data_dir).select(
        SPLIT_COLUMN, _explode_feature_values()
    )
    group_columns = [SPLIT_COLUMN, "feature_idx"]
    return (
        estimate_percentiles(
            summarise_quantiles(values, group_columns, "value"), group_columns
        )
        .filter(F.col("pct").isin(*PERCENTILES))
        .select(
            SPLIT_COLUMN, _feature_name(), "pct", F.col("value").alias("quantile_value")
        )
    )


def _explode_feature_values() -> Column:
    return F.posexplode(feature_array(FEATURES)).alias("feature_idx", "value")


def _feature_name() -> Column:
    return F.lit(list(FEATURES))[F.col("feature_idx")].alias("feature")
