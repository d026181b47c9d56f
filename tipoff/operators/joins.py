"""Lookup and as-of joins for skewed fact tables, where one key can hold a third of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    *,
    suffix: str = "",
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, which must have one row per join key.

    ``on`` lists the join keys, or maps their names in ``facts`` to those in ``lookup``. ``suffix``
    is appended to the added column names. Null keys never match unless ``match_nulls`` is set.

    There is no broadcast hint because lookup tables grow with the data: Spark broadcasts them if
    they are small enough, and otherwise splits skewed partitions at runtime. Skew join handling
    requires a dedicated shuffle on both sides, which a lookup just aggregated by the same key
    would lack. Null-safe equality hashes keys differently, which forces that shuffle. Only the
    first key needs it, so an existing partitioning by any other key can still be reused.
    """
    join_keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    if not match_nulls:
        lookup = lookup.filter(
            " AND ".join(f"`{name}` IS NOT NULL" for name in join_keys.values())
        )
    value_aliases = {
        name: name + suffix for name in lookup.columns if name not in join_keys.values()
    }
    key_aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    condition = " AND ".join(
        f"`{fact_key}` {'<=>' if match_nulls or not index else '='} `{key_aliases[lookup_key]}`"
        for index, (fact_key, lookup_key) in enumerate(join_keys.items())
    )
    renamed = lookup.selectExpr(
        *(f"`{old}` AS `{new}`" for old, new in (key_aliases | value_aliases).items())
    )
    return facts.join(renamed, F.expr(condition), how).drop(*key_aliases.values())


def asof_lookup(
    probes: DataFrame,
    snapshots: DataFrame,
    *,
    key: str,
    probe_time: str,
    snapshot_time: str,
    tie_break: Sequence[str] = (),
    span: int | None = None,
) -> DataFrame:
    """Find the latest strictly earlier snapshot for each distinct ``(key, probe_time)``.

    Returns those two columns plus the remaining snapshot columns; unmatched probes are dropped.
    Ties on snapshot time are resolved by the highest ``tie_break``. Join the result back to the
    fact table with ``lookup_join``, once for each foreign key that references ``key``.

    Both inputs are deduplicated by key and time before they are sorted together, so at daily
    granularity a key's window is bounded by the number of days, regardless of skew. For finer
    integer timestamps, pass ``span``: each timeline is then split into buckets of that length,
    and each bucket is seeded with the latest snapshot from the preceding ones.
    """
    value_cols = [name for name in snapshots.columns if name != key]
    probe_events = probes.select(key, F.col(probe_time).alias("_time")).dropna()
    snapshot_events = (
        snapshots.dropna(subset=[key, snapshot_time])
        .groupBy(key, F.col(snapshot_time).alias("_time"))
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(snapshot_time, *tie_break)).alias(
                "_snapshot"
            )
        )
    )
    timeline = probe_events.distinct().unionByName(
        snapshot_events, allowMissingColumns=True
    )
    partition_cols = [key]
    if span:
        timeline, probe_events, snapshot_events = (
            df.withColumn("_stretch", F.expr(f"_time div {span}"))
            for df in (timeline, probe_events, snapshot_events)
        )
        carried_forward = _carry_forward_snapshots(probe_events, snapshot_events, key)
        timeline = timeline.unionByName(carried_forward, allowMissingColumns=True)
        partition_cols.append("_stretch")
    is_probe = F.col("_snapshot").isNull()
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.col("_time").asc_nulls_first(), is_probe.desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_match", F.last("_snapshot", ignorenulls=True).over(window)
        )
        .filter(is_probe & F.col("_match").isNotNull())
        .select(key, F.col("_time").alias(probe_time), "_match.*")
    )


def _carry_forward_snapshots(
    probe_events: DataFrame, snapshot_events: DataFrame, key: str
) -> DataFrame:
    """Return the latest snapshot before each time bucket (``_stretch``), without a ``_time``.

    Selecting a snapshot requires a sort, so probes are first reduced to one row per key and bucket.
    """
    probe_buckets = probe_events.select(key, "_stretch").distinct()
    timeline = probe_buckets.unionByName(snapshot_events, allowMissingColumns=True)
    latest_per_bucket = timeline.groupBy(key, "_stretch").agg(
        F.max_by(
            "_snapshot", F.when(F.col("_snapshot").isNotNull(), F.col("_time"))
        ).alias("_last")
    )
    window = (
        Window.partitionBy(key)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return latest_per_bucket.select(
        key,
        "_stretch",
        F.last("_last", ignorenulls=True).over(window).alias("_snapshot"),
    ).filter(F.col("_snapshot").isNotNull())
