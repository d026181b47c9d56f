"""A join-based version of the ``item_index`` search, for benchmarks too large to broadcast.

The LSH tables are built on the executors as a single table of keys. Text windows are joined to it
by key, then the span around each match is joined to its item for exact verification. The corpus is
read twice regardless of benchmark size. Keys, spans and results match the scan-based search.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.batches import MAX_SLICE_BYTES, make_row_udf, slice_by_bytes
from tipoff.llm.cgk import bounded_distance
from tipoff.llm.frames import ROW_KEY, prefiltered_join
from tipoff.llm.item_index import MAX_WINDOW, START_RUN_BYTES, Item, Scheme, Windows


def join_items(
    texts: DataFrame, items: DataFrame, schemes: Mapping[int, Scheme]
) -> DataFrame:
    """Return ``ROW_KEY``, ``item_id`` and the verified ``edit_distance`` of each item found in a text.

    ``texts`` must have ``ROW_KEY`` and a normalised ``text``. ``items`` must be materialized, with
    ``item_id``, the ``Item`` fields and a ``kind`` column that is a key of ``schemes``.
    """
    item_start = F.col("text_offset") - F.col("item_offset")
    candidates_df = (
        prefiltered_join(_text_keys(texts, schemes), _item_keys(items, schemes), "key")
        .groupBy(
            "text_hash", "item_hash", F.floor(item_start / START_RUN_BYTES).alias("run")
        )
        .agg(F.min(item_start).alias("first"), F.max(item_start).alias("last"))
        .join(items, F.col("item_hash") == F.xxhash64("body"))
    )
    padding = F.col("edits") + MAX_WINDOW
    span_start = F.greatest(F.col("first") - padding, F.lit(0))
    span = F.substr(
        "text", span_start + 1, F.col("last") + F.length("body") + padding - span_start
    )
    distance_udf = make_row_udf(texts.sparkSession, bounded_distance, "int")
    return (
        prefiltered_join(texts, candidates_df, "text_hash")
        .withColumn("distance", distance_udf(F.col("body"), span, F.col("edits")))
        .groupBy(*ROW_KEY, "item_id", "item_hash")
        .agg(F.min("distance").alias("edit_distance"))
        .dropna(subset="edit_distance")
        .drop("item_hash")
    )


def _text_keys(texts: DataFrame, schemes: Mapping[int, Scheme]) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            bodies = chunk["text"].to_pylist()
            for scheme in schemes.values():
                yield from _keys(
                    chunk["text_hash"], scheme, scheme.text_windows(bodies)
                )

    return texts.select("text_hash", "text").mapInArrow(
        generate_keys, "key long, text_hash long, text_offset int"
    )


def _item_keys(items: DataFrame, schemes: Mapping[int, Scheme]) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, scheme in schemes.items():
                kind_batch = batch.filter(pc.field("kind") == kind)
                for row_slice in slice_by_bytes(
                    kind_batch["body"], MAX_SLICE_BYTES // scheme.window
                ):
                    chunk = list(
                        map(
                            Item,
                            *(
                                kind_batch[name][row_slice].to_pylist()
                                for name in Item._fields
                            ),
                        )
                    )
                    yield from _keys(
                        kind_batch["item_hash"][row_slice],
                        scheme,
                        scheme.item_windows(chunk),
                    )

    distinct_df = items.select(
        F.xxhash64("body").alias("item_hash"), *Item._fields, "kind"
    ).distinct()
    return distinct_df.mapInArrow(
        generate_keys, "key long, item_hash long, item_offset int"
    )


def _keys(
    source_hashes: pa.Array, scheme: Scheme, window_data: Windows
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per walk with each window's key, source text or item hash, and offset."""
    windows, source_ids, offsets = window_data
    location_columns = [source_hashes.take(source_ids), offsets.astype(np.int32)]
    for walk in scheme.walks:
        yield pa.record_batch(
            [walk.keys(windows), *location_columns], ["key", "name", "offset"]
        )
