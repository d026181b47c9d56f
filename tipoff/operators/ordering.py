"""Row numbers and running totals that never sort a whole table or group in one task.

Rows are range-partitioned by the sort key. Each partition is processed independently, then offset
by the totals of the preceding partitions. Spark samples the range boundaries, so the partitioned
rows are materialized first to give all later steps and task retries the same partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.joins import lookup_join
from tipoff.sources.scratch import materialize

ORDINAL = "ordinal"

# monotonically_increasing_id() puts the row number in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = ORDINAL,
    size: str | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row number as ``name``, and optionally the row count as ``size``.

    Both are computed per ``within`` group, or over all rows if ``within`` is empty. Rows are
    sorted by ``order``, which should be unique within a group.
    """
    sort_key = [*within, *order]
    partitioned = materialize(
        rows.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn(name, F.monotonically_increasing_id())
    )
    partition_expr = f"shiftright({name}, {_ROW_BITS})"
    row_counts = dict(partitioned.groupBy(F.expr(partition_expr)).count().collect())
    partition_ids = range(max(row_counts, default=0) + 1)
    *offsets, total = accumulate(
        (row_counts.get(index, 0) for index in partition_ids), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[int({partition_expr})]"
    )
    numbered = partitioned.withColumn(
        name, F.expr(f"{offset_expr} + {name} % {1 << _ROW_BITS}")
    )
    if not within:
        return (
            numbered.withColumn(size, F.lit(total).cast("bigint")) if size else numbered
        )

    size_aggs = [F.count("*").alias(size)] if size else []
    # Materialize so the planner can see whether this table is small before shuffling all rows.
    groups = materialize(
        numbered.groupBy(*within).agg(F.min(name).alias("_start"), *size_aggs)
    )
    return (
        lookup_join(numbered, groups, within, match_nulls=True)
        .withColumn(name, F.col(name) - F.col("_start"))
        .drop("_start")
    )


def add_exclusive_running_sums(
    rows: DataFrame,
    sum_cols: Mapping[str, str],
    order: Sequence[str | Column],
    within: Sequence[str],
) -> DataFrame:
    """Add per-group running sums that exclude the current row; a group's first row gets 0.

    ``sum_cols`` maps each output column to its source column. ``order`` must be unique within a
    group. Only a partition's first group can start in an earlier partition, so the broadcast
    offsets have at most one row per shuffle partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*within, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    segment_keys = ["_range", *within]
    frame = (Window.unboundedPreceding, -1)
    offset_window = Window.partitionBy(*within).orderBy("_range").rowsBetween(*frame)
    local_window = Window.partitionBy(*segment_keys).orderBy(*order).rowsBetween(*frame)

    offset_cols = {name: f"_carried_{name}" for name in sum_cols}
    offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(*(F.sum(source).alias(name) for name, source in sum_cols.items()))
        .select(
            *segment_keys,
            *(
                F.sum(name).over(offset_window).alias(offset_cols[name])
                for name in sum_cols
            ),
        )
        .dropna(subset=list(offset_cols.values()))
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(source).over(local_window) for name, source in sum_cols.items()}
    )
    return (
        lookup_join(local_sums, F.broadcast(offsets), segment_keys, match_nulls=True)
        .withColumns(
            {
                name: F.zeroifnull(name) + F.zeroifnull(offset_cols[name])
                for name in sum_cols
            }
        )
        .drop("_range", *offset_cols.values())
    )
