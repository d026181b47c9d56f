"""Ordered train/test splits, stratified folds and summary statistics for fold scores."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.operators.ordering import ORDINAL, number_rows

SPLIT_COLUMN = "split_name"
TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(3, 10)

FOLD, LABEL_ORDINAL = "fold", "label_ordinal"
NUM_FOLDS = 5
# Two-sided 95% quantile of Student's t with NUM_FOLDS degrees of freedom.
T_QUANTILE = 2.570582


def ordered_train_test_split(
    df: DataFrame,
    order_cols: Sequence[str],
    within: Sequence[str] = (),
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Add ``ordinal`` and ``split_name``; the last ``test_fraction`` (rounded up) is for testing."""
    rows_after = F.col("_size") - F.col(ORDINAL) - 1
    is_test = (
        rows_after * test_fraction.denominator
        < F.col("_size") * test_fraction.numerator
    )
    return (
        number_rows(df, order_cols, within, size="_size")
        .withColumn(SPLIT_COLUMN, F.when(is_test, TEST).otherwise(TRAIN))
        .drop("_size")
    )


def is_holdout() -> Column:
    """Return a predicate matching the test rows from ``ordered_train_test_split``."""
    return F.col(SPLIT_COLUMN) == TEST


def train_rows(df: DataFrame) -> DataFrame:
    """Return the training rows from the output of ``ordered_train_test_split``."""
    return df.filter(~is_holdout())


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the test rows from the output of ``ordered_train_test_split``."""
    return df.filter(is_holdout())


def assign_folds(df: DataFrame, label_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Add ``label_ordinal`` and ``fold``, splitting each class evenly into contiguous folds."""
    return (
        number_rows(
            df, order_cols, within=[label_col], name=LABEL_ORDINAL, size="_size"
        )
        .withColumn(FOLD, F.expr(f"int({NUM_FOLDS} * {LABEL_ORDINAL} div _size)"))
        .drop("_size")
    )


def fold_start(df: DataFrame, label_col: str, order_col: str) -> Column:
    """Return the minimum ``label_ordinal`` of each row's fold, as assigned by ``assign_folds``.

    Only ``label_col`` and ``order_col``, which must be unique, are sorted. This avoids shuffling
    wide rows.
    """
    folds = assign_folds(df.select(label_col, order_col), label_col, [order_col])
    fold_bounds = (
        folds.groupBy(label_col, FOLD)
        .agg(F.min(order_col), F.min(LABEL_ORDINAL))
        .collect()
    )
    start = F.lit(0)
    for label, _, lower_bound, ordinal in sorted(
        fold_bounds, key=lambda row: row[FOLD]
    ):
        in_or_after_fold = F.col(label_col).eqNullSafe(label) & (
            F.col(order_col) >= lower_bound
        )
        start = F.when(in_or_after_fold, ordinal).otherwise(start)
    return start.cast("bigint")


def fold_statistics(scores: Column) -> dict[str, Column]:
    """Summarise an array of fold scores.

    Returns the mean, population standard deviation, standard error and 95% CI half-width.
    """
    mean = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score) / NUM_FOLDS
    sum_of_squares = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + (score - mean) ** 2
    )
    std_dev = F.sqrt(sum_of_squares / NUM_FOLDS)
    std_err = std_dev / (NUM_FOLDS - 1) ** 0.5
    return {
        "avg_score": mean,
        "std_dev": std_dev,
        "std_err": std_err,
        "ci_bound": std_err * T_QUANTILE,
    }
