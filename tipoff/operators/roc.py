"""Exact ROC curves and AUCs for any number of groups of any size.

Cases are first counted per distinct score, which combines ties and duplicates before the shuffle.
Cumulative counts then come from ``add_exclusive_running_sums``, which distributes a large group
across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.joins import lookup_join
from tipoff.operators.ordering import add_exclusive_running_sums
from tipoff.sources.scratch import materialize

COUNT_COLUMNS = ("positives", "negatives")


def count_by_score(
    cases: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Count ``positives`` (label 1) and ``negatives`` (label 0) per group and ``score``."""
    return cases.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )


def sum_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum ``positives`` and ``negatives`` for each value of the ``by`` columns."""
    return counts.groupBy(*by).agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


def with_counts_above(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``positives_above`` and ``negatives_above``: per-group counts of higher-scoring cases."""
    return add_exclusive_running_sums(
        counts, {f"{name}_above": name for name in COUNT_COLUMNS}, [F.desc("score")], by
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group, given one row per score."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    # Pair counts are doubles because they overflow 64-bit integers at a few billion cases.
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_above") + F.col("positives") / 2)
    )
    return (
        with_counts_above(counts, by)
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def area_under_roc(
    cases: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute AUC: the fraction of positive-negative pairs ranked correctly, ties counting half.

    Returns ``positives``, ``negatives`` and ``auc`` per group. ``auc`` is null unless both classes
    are present.
    """
    return auc_from_counts(count_by_score(cases, by, score, label), by)


def compare_aucs(
    cases: DataFrame, by: Sequence[str], score_cols: tuple[str, str], label: str
) -> DataFrame:
    """Compute two paired AUCs per group, and the standard error of their difference.

    Returns ``cases``, a ``<score>_auc`` column per score, and ``std_err`` (DeLong, 1988). The AUCs
    and standard error are null unless the group has at least two cases of each class.
    """
    placements = cases.select(*by, *score_cols, label)
    for score in score_cols:
        placements = _with_placement_values(materialize(placements), by, score, label)
    diff = F.col(score_cols[0]) - F.col(score_cols[1])
    is_label = [F.col(label) == y for y in (0, 1)]
    variance = sum(
        F.try_divide(F.var_samp(F.when(y, diff)), F.count_if(y)) for y in is_label
    )
    aucs = {
        f"{score}_auc": F.avg(F.when(is_label[1], F.col(score))) for score in score_cols
    }
    return placements.groupBy(*by).agg(
        F.count("*").alias("cases"),
        *(F.when(variance.isNotNull(), auc).alias(name) for name, auc in aucs.items()),
        F.sqrt(variance).alias("std_err"),
    )


def _with_placement_values(
    cases: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Replace ``score`` with the fraction of opposite-class cases ranked correctly against it."""
    counts = with_counts_above(count_by_score(cases, by, score, label), by)
    totals = sum_counts(counts, by)
    placements = lookup_join(
        counts, totals, by, suffix="_in_all", match_nulls=True
    ).selectExpr(
        *by,
        "score",
        "1 - try_divide(negatives_above + negatives / 2, negatives_in_all) AS _if_won",
        "try_divide(positives_above + positives / 2, positives_in_all) AS _if_lost",
    )
    joined = lookup_join(
        cases, placements, {**dict(zip(by, by)), score: "score"}, match_nulls=True
    )
    placement = F.when(F.col(label) == 1, F.col("_if_won")).otherwise(F.col("_if_lost"))
    return joined.withColumn(score, placement).drop("_if_won", "_if_lost")


def roc_points(
    cases: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute each group's ROC curve: ``threshold``, false and true positives, ``fpr`` and ``tpr``.

    An intermediate point is dropped if its incoming and outgoing steps are equal. The curve
    starts at the origin, with a null threshold.
    """
    steps = with_counts_above(count_by_score(cases, by, score, label), by)
    steps = materialize(
        steps.withColumn("_from", F.col("positives_above") + F.col("negatives_above"))
    )
    # Each step ends where the next starts, so an equi-join finds the next across partitions.
    steps_with_end = steps.withColumn(
        "_to",
        F.when(
            F.col("_from") > 0, F.col("_from") + F.col("positives") + F.col("negatives")
        ),
    )
    join_keys = {name: name for name in (*by, *COUNT_COLUMNS)}
    vertices = lookup_join(
        steps_with_end,
        steps.select(*join_keys, "_from"),
        {**join_keys, "_to": "_from"},
        how="left_anti",
        match_nulls=True,
    ).select(
        *by,
        F.col("score").alias("threshold"),
        (F.col("negatives_above") + F.col("negatives")).alias("false_positives"),
        (F.col("positives_above") + F.col("positives")).alias("true_positives"),
    )
    totals = sum_counts(steps, by)
    origins = totals.select(*by, F.lit(None), F.lit(0), F.lit(0))
    return lookup_join(vertices.union(origins), totals, by, match_nulls=True).select(
        *vertices.columns,
        F.try_divide("false_positives", "negatives").alias("fpr"),
        F.try_divide("true_positives", "positives").alias("tpr"),
    )
