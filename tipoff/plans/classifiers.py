"""One job per classifier: fit it on the earlier 70% of games and score the later 30%.

Each returns ``row_no``, ``game_id``, the label, and the ``probability`` of a home win.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.ml.catalog import Classifier, predict
from tipoff.ml.neighbours import NearestNeighbours
from tipoff.operators.splits import holdout_rows, train_rows
from tipoff.plans.features import FEATURES
from tipoff.plans.holdout import split_features, standardise
from tipoff.schemas import LABEL, ROW_NO
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.outputs import write_csv_report
from tipoff.sources.scratch import output_folder

logger = logging.getLogger(__name__)

# Leave headroom above the 90% recall that the approximate search guarantees.
TARGET_RECALL = 0.96
ROWS_PER_PROBED_CELL = 1_024


def score_holdout(model: PipelineModel, split_df: DataFrame) -> DataFrame:
    """Predict the probability of a home win for each holdout row of ``split_df``."""
    return predict(model, holdout_rows(split_df), [ROW_NO, "game_id", LABEL])


def fit_and_score(classifier: Classifier, split_df: DataFrame) -> DataFrame:
    """Fit ``classifier`` on the training set using all features, then score the holdout set."""
    return score_holdout(classifier.fit(train_rows(split_df), FEATURES), split_df)


def clf_extra_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with a fully grown extra tree (seven random features and thresholds per node)."""
    return fit_and_score(Classifier("extra_tree"), split_features(spark, data_dir))


def clf_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with a fully grown decision tree that splits on Gini impurity."""
    return fit_and_score(Classifier("decision_tree"), split_features(spark, data_dir))


def clf_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with an MLP (one hidden layer of 100 units) on standardised features."""
    return fit_and_score(Classifier("mlp"), split_features(spark, data_dir))


def clf_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each game by the home win rate of its five exact nearest training neighbours."""
    return fit_and_score(Classifier("knn"), split_features(spark, data_dir))


def clf_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with an AdaBoost ensemble of 50 decision stumps."""
    return fit_and_score(Classifier("adaboost"), split_features(spark, data_dir))


def clf_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with 10 fully grown trees, each fitted on its own bootstrap sample."""
    return fit_and_score(Classifier("bagging"), split_features(spark, data_dir))


def clf_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with 100 fully grown bootstrapped trees that sample seven features per node."""
    return fit_and_score(Classifier("random_forest"), split_features(spark, data_dir))


def clf_linear_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with linear discriminant analysis that handles collinear features."""
    return fit_and_score(
        Classifier("linear_discriminant"), split_features(spark, data_dir)
    )


def clf_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with L2-regularised logistic regression (``C = 1``)."""
    return fit_and_score(Classifier("logistic"), split_features(spark, data_dir))


def clf_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with logistic regression, tuning C (``chosen_c``) by cross-validated accuracy."""
    split_df = split_features(spark, data_dir)
    model = Classifier("logistic_cv").fit(train_rows(split_df), FEATURES)
    return score_holdout(model, split_df).withColumn(
        "chosen_c", F.lit(model.stages[-1]["strength"])
    )


def clf_nu_svc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score games with an RBF-kernel nu-SVC that has at most half the training rows in its margin.

    The fractions of training rows strictly inside and on the margin are saved as ``margin_shares``.
    """
    split_df = split_features(spark, data_dir)
    model = Classifier("nu_svc").fit(train_rows(split_df), FEATURES)
    margin_shares = model.stages[-1]["insideShare"], model.stages[-1]["onMarginShare"]
    logger.info(
        "Of the train rows, %.4f lie strictly inside the margin and %.4f on it",
        *margin_shares,
    )
    report = create_local_dataframe(
        spark, [margin_shares], "inside_margin double, on_margin double"
    )
    write_csv_report(report, output_folder(spark, output_dir) / "margin_shares")
    return score_holdout(model, split_df)


def clf_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with an RBF-kernel SVC (``C = 1``) with calibrated probabilities."""
    return fit_and_score(Classifier("svc"), split_features(spark, data_dir))


def clf_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with 100 gradient-boosted trees of depth six."""
    return fit_and_score(Classifier("boosted_trees"), split_features(spark, data_dir))


def approx_nearest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest training games per holdout game, with at least 90% recall."""
    scaled = standardise(split_features(spark, data_dir))
    knn = NearestNeighbours(
        labelCol=LABEL, idCol=ROW_NO, rowsPerCell=ROWS_PER_PROBED_CELL
    )
    index = knn.fit(train_rows(scaled))
    return index.approximate_neighbours(holdout_rows(scaled), TARGET_RECALL).select(
        F.col("id").alias(ROW_NO),
        "neighbour_rank",
        F.col("neighbour_id").alias("neighbour_row_no"),
        "distance",
        "neighbour_label",
    )
