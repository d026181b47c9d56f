"""Per-group logistic regression, for any number of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.arrays import feature_array
from tipoff.ml.blocks import Block, CachedBlocks, as_matrix
from tipoff.ml.logistic import fit_logistic_coefficients
from tipoff.ml.row_sets import RowSet, all_rows, keys_equal
from tipoff.ml.rule_auc import pairs_won, rule_aucs
from tipoff.ml.tasks import ship_package
from tipoff.operators.joins import lookup_join
from tipoff.operators.ordering import number_rows
from tipoff.operators.partitioning import Step, as_they_are, task_count
from tipoff.operators.splits import is_holdout
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.scratch import materialize

ROWS_PER_TASK = 100_000
MODELS_PER_PASS = 128


def holdout_aucs(
    blocks: CachedBlocks, splits: Sequence[tuple[RowSet, RowSet]]
) -> list[float]:
    """Fit a standardised logistic model for each (train, test) split and return the test AUCs."""
    aucs: list[float] = []
    for start in range(0, len(splits), MODELS_PER_PASS):
        train_sets, test_sets = zip(*splits[start : start + MODELS_PER_PASS])
        aucs.extend(
            rule_aucs(
                blocks, test_sets, fit_logistic_coefficients(blocks, train_sets)
            ).ravel()
        )
    return aucs


def auc_per_group(
    split_df: DataFrame,
    group_col: str,
    features: Sequence[str],
    label_col: str,
    rows_per_task: int = ROWS_PER_TASK,
    derive_features: Step = as_they_are,
) -> DataFrame:
    """Fit one model per group and return its ``train_rows``, ``test_rows`` and holdout ``auc``.

    Groups of up to ``rows_per_task`` rows are fitted in a single task. Larger groups stay
    distributed and train in shared passes. ``auc`` is null if the train or test set lacks a class.
    ``derive_features`` computes the features missing from ``split_df``, after all shuffles.
    """

    def with_features(df: DataFrame) -> DataFrame:
        other_cols = df.drop("x").columns
        features_df = derive_features(
            df.select("x.*", *(F.col(name).alias(f"_{name}") for name in other_cols))
        )
        restored_cols = (F.col(f"_{name}").alias(name) for name in other_cols)
        return features_df.select(*restored_cols, feature_array(features).alias("x"))

    # Materialize because the train/test split ends in a join on the group key, and Spark applies
    # skew join optimisation to neither of two consecutive joins on that key.
    rows = materialize(
        split_df.select(
            F.col(group_col).alias("group"),
            F.struct(*(name for name in features if name in split_df.columns)).alias(
                "x"
            ),
            F.col(label_col).alias("label"),
            is_holdout().cast("int").alias("held_out"),
        )
    )
    strata = (
        F.expr(f"held_out = {held_out} AND label = {y}")
        for held_out in (0, 1)
        for y in (0, 1)
    )
    counts_df = materialize(
        rows.groupBy("group").agg(
            F.sum(1 - F.col("held_out")).alias("train_rows"),
            F.sum("held_out").alias("test_rows"),
            (F.least(*map(F.count_if, strata)) > 0).alias("has_labels"),
        )
    )
    is_small = F.col("train_rows") + F.col("test_rows") <= rows_per_task
    eligible_df = counts_df.filter("has_labels")
    small_df, large_df = (
        eligible_df.filter(cond).select("group") for cond in (is_small, ~is_small)
    )
    auc_df = _fit_small_groups(rows, small_df, with_features)
    if not large_df.isEmpty():
        auc_df = auc_df.unionByName(_fit_large_groups(rows, large_df, with_features))
    result_df = lookup_join(
        counts_df.drop("has_labels"), auc_df, ["group"], match_nulls=True
    )
    return result_df.withColumnRenamed("group", group_col)


def _fit_small_groups(
    rows: DataFrame, groups_df: DataFrame, with_features: Step
) -> DataFrame:
    ship_package(rows.sparkSession)
    schema = groups_df.withColumn("auc", F.lit(0.0)).schema
    matched_df = lookup_join(
        rows, groups_df, ["group"], how="left_semi", match_nulls=True
    )
    matched_df = matched_df.repartition(
        task_count(rows.sparkSession, rows.count()), "group"
    )
    return with_features(matched_df).groupBy("group").applyInArrow(_fit_group, schema)


def _fit_group(rows: pa.Table) -> pa.Table:
    block = Block(
        as_matrix(rows["x"]), rows["label"].to_numpy(), rows["held_out"].to_numpy()
    )
    train = block.take(block.keys == 0)
    test = block.take(block.keys == 1)
    (model,) = fit_logistic_coefficients(train, [all_rows])
    u_statistic = pairs_won(model.log_odds(test.features)[0], 2 * test.labels - 1)
    auc = u_statistic / np.bincount(test.labels).prod()
    return pa.table({"group": rows["group"][:1], "auc": [auc]})


def _fit_large_groups(
    rows: DataFrame, groups_df: DataFrame, with_features: Step
) -> DataFrame:
    indexed_df = number_rows(groups_df, ["group"], name="place")
    matched_df = lookup_join(rows, indexed_df, ["group"], how="inner", match_nulls=True)
    matched_df = matched_df.withColumn("key", 2 * F.col("place") + F.col("held_out"))
    train_keys = range(0, 2 * indexed_df.count(), 2)
    with CachedBlocks(with_features(matched_df), F.col("x"), "label", "key") as blocks:
        aucs = holdout_aucs(
            blocks, [(keys_equal(key), keys_equal(key + 1)) for key in train_keys]
        )
    auc_df = create_local_dataframe(
        rows.sparkSession, enumerate(aucs), "place bigint, auc double"
    )
    return indexed_df.join(auc_df, "place").drop("place")
