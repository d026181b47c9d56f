"""Fixed-size quantile summaries for estimating percentiles and ROC curves.

A summary holds an exact row count and ``NUM_QUANTILES`` evenly spaced quantiles of the values.
Weighting each quantile equally gives a relative rank error of at most
``0.5 / NUM_QUANTILES + 1 / PERCENTILE_ACCURACY`` = 0.0006, regardless of ties or value scale.
Each label contributes at most that much error to an AUC estimate.

Summaries are merged with ``union``. The merged error never exceeds that of the worst summary, so
the bound holds for any number of batches. Large inputs are summarised in groups of partitions, so
that no single task has to merge the sketches from every partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.arrays import literal_array
from tipoff.operators.joins import lookup_join
from tipoff.operators.ordering import add_exclusive_running_sums
from tipoff.operators.roc import (
    COUNT_COLUMNS,
    sum_counts,
    auc_from_counts,
    with_counts_above,
)

NUM_QUANTILES = 1_000
PERCENTILE_ACCURACY = 10_000
PARTITIONS_PER_SUMMARY = 256


def summarise_quantiles(
    df: DataFrame, group_cols: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Return one or more summaries per group, each with a ``cases`` count and ``quantiles``."""
    midpoints = literal_array(
        (index + 0.5) / NUM_QUANTILES for index in range(NUM_QUANTILES)
    )
    quantiles = F.percentile_approx(value_col, midpoints, PERCENTILE_ACCURACY)
    return (
        df.withColumn("_part", F.floor(F.spark_partition_id() / PARTITIONS_PER_SUMMARY))
        .groupBy(*group_cols, "_part")
        .agg(F.count("*").alias("cases"), quantiles.alias("quantiles"))
        .drop("_part")
    )


def summarise_scores(
    cases: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Build quantile summaries of ``score_col`` for each group and label."""
    return summarise_quantiles(
        cases, [*group_cols, F.col(label_col).alias("label")], score_col
    )


def estimate_percentiles(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return an observed ``value`` approximating each percentile ``pct`` (1 to 100) per group."""
    weighted = (
        summaries.select(*group_cols, "cases", F.explode("quantiles").alias("value"))
        .groupBy(*group_cols, "value")
        .agg(F.sum("cases").alias("weight"))
    )
    cumulative = add_exclusive_running_sums(
        weighted, {"below": "weight"}, ["value"], group_cols
    )
    totals = cumulative.groupBy(*group_cols).agg(F.sum("weight").alias("total"))
    return lookup_join(cumulative, totals, group_cols, match_nulls=True).select(
        *group_cols,
        _explode_quantile_points("below", "weight", "total", 100).alias("pct"),
        "value",
    )


def estimate_auc(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``approx_auc`` and exact ``positives`` and ``negatives`` counts for each group."""
    return auc_from_counts(
        _weighted_score_counts(summaries, group_cols), group_cols
    ).selectExpr(
        *group_cols,
        *(f"{name} div {NUM_QUANTILES} AS {name}" for name in COUNT_COLUMNS),
        "auc AS approx_auc",
    )


def estimate_roc(
    summaries: DataFrame, group_cols: Sequence[str], num_points: int
) -> DataFrame:
    """Estimate ROC points at ``num_points`` evenly spaced quantiles per group with both labels."""
    cumulative = with_counts_above(
        _weighted_score_counts(summaries, group_cols), group_cols
    )
    cumulative = lookup_join(
        cumulative,
        sum_counts(cumulative, group_cols),
        group_cols,
        suffix="_total",
        match_nulls=True,
    )
    weight_above, row_weight, total_weight = (
        f"(positives{suffix} + negatives{suffix})"
        for suffix in ("_above", "", "_total")
    )
    return cumulative.filter("positives_total > 0 AND negatives_total > 0").select(
        *group_cols,
        _explode_quantile_points(
            weight_above, row_weight, total_weight, num_points
        ).alias("point_no"),
        F.col("score").alias("threshold"),
        F.expr("(negatives_above + negatives) / negatives_total").alias("fpr"),
        F.expr("(positives_above + positives) / positives_total").alias("tpr"),
    )


def _explode_quantile_points(
    preceding_weight: str, row_weight: str, total_weight: str, num_points: int
) -> Column:
    """Explode the quantile indices (1 to ``num_points``) in this row's cumulative weight range."""
    first = F.expr(f"int({num_points} * {preceding_weight} div {total_weight}) + 1")
    last = F.expr(
        f"int({num_points} * ({preceding_weight} + {row_weight}) div {total_weight})"
    )
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _weighted_score_counts(
    summaries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return label counts per distinct score, scaled by ``NUM_QUANTILES`` to keep them integers."""
    weighted = summaries.selectExpr(
        *group_cols,
        "explode(quantiles) AS score",
        "if(label = 1, cases, 0) AS positives",
        "if(label = 0, cases, 0) AS negatives",
    )
    return sum_counts(weighted, [*group_cols, "score"])
