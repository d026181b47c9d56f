"""Operators for dropping incomplete, duplicate and superseded rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.missing import is_complete


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any ``subset`` column (all columns by default)."""
    return df.filter(is_complete(df.schema[name] for name in subset or df.columns))


def deduplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the row with its lowest value.

    Uses an aggregation, so any number of duplicates are combined map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name != order_col]
    return (
        df.groupBy(*value_cols)
        .agg(F.min(order_col).alias(order_col))
        .selectExpr(*df.columns)
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``. Supports streaming DataFrames.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_latest")
    )
    return latest.selectExpr(
        *(
            f"`{name}`" if name in key_cols else f"_latest.`{name}`"
            for name in df.columns
        )
    )
