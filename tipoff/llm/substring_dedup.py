"""Exact substring deduplication using prefix-partitioned suffix trees.

The corpus suffix tree is partitioned into subtrees by variable-length prefixes (Mansour et al.,
2011): a prefix is extended until its subtree is small enough. Subtrees are assigned to groups that
fit in a task's memory, and repeats are extracted from the deep nodes of each group. See
``suffix_tree`` for how suffixes are selected as leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tipoff.llm.batches import (
    prepare_workers,
    ragged_range,
    make_row_udf,
    slice_by_bytes,
)
from tipoff.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    bind,
    row_key,
    temp_column_name,
    utf8_bytes,
    with_struct_fields,
)
from tipoff.llm.suffix_tree import anchored_suffixes, maximal_repeats, prefix_lengths
from tipoff.ml.hashing import uniform
from tipoff.sources.scratch import materialize

GROUP_BYTES = 16 << 20
GROUPS_PER_TASK = 8
MAX_HEAVY_PREFIXES = 1 << 23
# Prefix weights are measured in units of group_bytes / UNITS_PER_GROUP.
UNITS_PER_GROUP = 64

_BATCH_TEXT_BYTES = 4 << 20
_LEAF_FIELDS = (*ROW_KEY, "first", "lead", "size")
_PACKED_LEAVES_SCHEMA = (
    "group int, stretches binary, doc_id array<long>, text_hash array<long>, "
    "first array<int>, lead array<smallint>, size array<smallint>"
)
_SPANS_SCHEMA = "doc_id long, text_hash long, start int, end int"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan: the group count and sorted hashes of prefixes too large for one group."""

    n_groups: int
    heavy: np.ndarray

    def groups(self, prefix_hashes: np.ndarray) -> np.ndarray:
        """Assign each suffix a group by its shortest non-heavy prefix, or -1 if all are heavy."""
        left, right = (
            self.heavy.searchsorted(prefix_hashes, side) for side in ("left", "right")
        )
        is_light = left == right
        partition_keys = prefix_hashes[
            is_light.argmax(axis=0), np.arange(is_light.shape[1])
        ]
        return np.where(is_light.any(axis=0), partition_keys % self.n_groups, -1)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove repeated spans from ``text``; add ``repeated_spans``, ``n_words`` and ``n_removed``.

    Every occurrence is removed along with its trailing whitespace; other formatting is preserved.
    Null texts become empty strings, and long texts are never truncated. Each input row produces
    one output row, so empty input gives empty output. Existing columns with the same names as the
    three added columns are overwritten.
    """
    temp_col = temp_column_name(docs)
    joined_df = join_by_row_key(
        docs, repeated_spans(docs, window_words, group_bytes), temp_col
    )
    spans = F.coalesce(
        F.col(temp_col)["spans"], F.array().cast("array<struct<start: int, end: int>>")
    )
    remove_spans_udf = make_row_udf(
        docs.sparkSession, _cut, "text binary, n_words long, n_removed long"
    )
    return (
        with_struct_fields(
            joined_df, remove_spans_udf(utf8_bytes(), spans["start"], spans["end"])
        )
        .withColumns({"text": F.col("text").cast("string"), "repeated_spans": spans})
        .drop(temp_col)
    )


def repeated_spans(
    docs: DataFrame, window_words: int = 35, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the ``ROW_KEY`` and ``[start, end)`` word ``spans`` of each text with repeats.

    Words are delimited by ASCII whitespace. A span is a maximal run of words covered by windows
    of ``window_words`` that also occur elsewhere, either in the same text or in any other row,
    including duplicate rows and rows without an ID. The result is exact for any ``group_bytes``.
    """
    if not 1 <= window_words <= 10_000:
        raise ValueError("window_words must be from 1 to 10,000")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts_df = docs.select(*row_key(), utf8_bytes().alias("body"))
    plan = plan_prefixes(texts_df, window_words, group_bytes)
    broadcast_plan = spark.sparkContext.broadcast(plan)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["body"], _BATCH_TEXT_BYTES):
                yield _pack_leaves(batch[row_slice], broadcast_plan.value, window_words)

    n_tasks = max(_shuffle_partitions(texts_df), plan.n_groups // GROUPS_PER_TASK)
    spans_df = (
        texts_df.mapInArrow(pack_partition, _PACKED_LEAVES_SCHEMA)
        .repartitionById(n_tasks, "group")
        .sortWithinPartitions("group")
        .mapInArrow(partial(_find_repeats_by_group, window_words), _SPANS_SCHEMA)
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return spans_df.groupBy(*ROW_KEY).agg(
        bind(sorted_spans, _merge_spans).alias("spans")
    )


def plan_prefixes(texts_df: DataFrame, window: int, group_bytes: int) -> PrefixPlan:
    """Estimate the data size under each prefix and mark those exceeding half a group as heavy.

    The threshold is raised if more than ``MAX_HEAVY_PREFIXES`` could exceed it. Tasks
    stochastically round weights to whole units, which keeps the sums unbiased and the many rare
    prefixes out of the shuffle. The plan only affects load balancing, never the results.
    """

    def estimate_prefix_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["body"], _BATCH_TEXT_BYTES):
                suffixes = anchored_suffixes(
                    batch["body"][row_slice].to_pylist(), window
                )
                sizes = (
                    suffixes.word_offsets[suffixes.ends]
                    - suffixes.word_offsets[suffixes.firsts]
                )
                prefixes, inverse = np.unique(
                    suffixes.prefix_hashes.ravel(), return_inverse=True
                )
                prefix_bytes = np.bincount(
                    inverse, np.tile(sizes, len(suffixes.prefix_hashes))
                )
                dither = uniform(xxh3_64_intdigest(suffixes.text) >> 1, prefixes)
                units = (prefix_bytes * UNITS_PER_GROUP / group_bytes + dither).astype(
                    np.int64
                )
                yield pa.record_batch([prefixes, units], ["prefix", "units"]).filter(
                    units > 0
                )

    estimates_df = texts_df.select("body").mapInArrow(
        estimate_prefix_weights, "prefix long, units long"
    )
    weights_df = materialize(
        estimates_df.groupBy("prefix").agg(F.sum("units").alias("units"))
    )
    total_units = weights_df.agg(F.sum("units")).first()[0] or 0
    text_units = total_units / len(prefix_lengths(window))
    n_groups = max(
        math.ceil(text_units / UNITS_PER_GROUP), _shuffle_partitions(texts_df)
    )
    threshold = max(text_units / n_groups / 2, total_units / MAX_HEAVY_PREFIXES, 1)
    heavy_df = weights_df.filter(F.col("units") > threshold).select("prefix")
    return PrefixPlan(n_groups, np.sort(heavy_df.toArrow()["prefix"].to_numpy()))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _pack_leaves(
    batch: pa.RecordBatch, plan: PrefixPlan, window: int
) -> pa.RecordBatch:
    """Pack the suffix tree leaves of a batch of texts into one compressed row per group."""
    suffixes = anchored_suffixes(batch["body"].to_pylist(), window)
    groups = plan.groups(suffixes.prefix_hashes)
    contexts = _clear_redundant_contexts(
        suffixes.spell(suffixes.firsts, suffixes.ends), {}
    )

    # If even the longest prefix is heavy, emit one leaf per window, keyed by the whole window.
    unassigned = (groups < 0) & (contexts != b"")
    counts = np.where(unassigned, suffixes.ends - suffixes.firsts - window + 1, 1)
    starts = ragged_range(suffixes.firsts, counts)
    groups, contexts, is_split = (
        np.repeat(a, counts) for a in (groups, contexts, unassigned)
    )
    ends = np.where(is_split, starts + window, np.repeat(suffixes.ends, counts))
    contexts[is_split] = _clear_redundant_contexts(
        suffixes.spell(starts[is_split], ends[is_split]), {}
    )
    groups[is_split] = [
        xxh3_64_intdigest(context) % plan.n_groups for context in contexts[is_split]
    ]
    # Cleared duplicates need no tree lookup, so distribute them evenly across groups.
    duplicate_indices = np.flatnonzero(contexts == b"")
    groups[duplicate_indices] = (duplicate_indices + len(suffixes.text)) % plan.n_groups

    order = np.argsort(groups, kind="stable")
    group_ids, group_starts = np.unique(groups[order], return_index=True)
    text_indices = suffixes.text_starts.searchsorted(starts, side="right") - 1
    fields = [
        *(batch[name].take(text_indices) for name in ROW_KEY),
        pa.array(starts - suffixes.text_starts[text_indices], pa.int32()),
        pa.array(np.repeat(suffixes.anchors, counts) - starts, pa.int16()),
        pa.array(ends - starts, pa.int16()),
    ]
    offsets = pa.array(np.append(group_starts, len(order)), pa.int32())
    compress = zstandard.ZstdCompressor().compress
    packed = [
        compress(b"\n".join(part))
        for part in np.split(contexts[order], group_starts)[1:]
    ]
    return pa.record_batch(
        [pa.array(group_ids, pa.int32()), pa.array(packed, pa.binary())]
        + [pa.ListArray.from_arrays(offsets, field.take(order)) for field in fields],
        ["group", "stretches", *_LEAF_FIELDS],
    )


def _clear_redundant_contexts(
    contexts: Iterable[bytes], seen_counts: dict[bytes, int]
) -> np.ndarray:
    """Replace contexts already seen twice with empty bytes; two copies suffice to find a repeat."""

    def clear_if_redundant(context: bytes) -> bytes:
        count = seen_counts[context] = seen_counts.get(context, 0) + 1
        return context if count <= 2 else b""

    return np.fromiter(map(clear_if_redundant, contexts), object)


def _find_repeats_by_group(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans one group at a time. Known duplicates are streamed, not buffered."""
    for _, group_batches in groupby(
        _split_batches_by_group(batches), key=lambda batch: batch["group"][0].as_py()
    ):
        seen_counts: dict[bytes, int] = {}
        buffered_leaves, buffered_contexts = [], []
        for batch in group_batches:
            leaves = pa.record_batch(
                {name: pc.list_flatten(batch[name]) for name in _LEAF_FIELDS}
            )
            unpacked = b"\n".join(
                map(zstandard.decompress, batch["stretches"].to_pylist())
            )
            contexts = _clear_redundant_contexts(unpacked.split(b"\n"), seen_counts)
            is_duplicate = contexts == b""
            duplicates = leaves.filter(is_duplicate)
            yield _build_span_batch(duplicates, 0, duplicates["size"].to_numpy())
            buffered_leaves.append(leaves.filter(~is_duplicate))
            buffered_contexts.extend(contexts[~is_duplicate])
        if buffered_contexts:
            leaves = pa.concat_batches(buffered_leaves)
            leaf_indices, starts, ends = maximal_repeats(
                buffered_contexts, leaves["lead"].to_numpy(), window
            )
            yield _build_span_batch(leaves.take(leaf_indices), starts, ends)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, counts = np.unique(
            batch["group"], return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, counts)


def _build_span_batch(
    leaves: pa.RecordBatch, starts: np.ndarray | int, ends: np.ndarray
) -> pa.RecordBatch:
    context_starts = leaves["first"].to_numpy()
    bounds = [
        pa.array(context_starts + offsets, pa.int32()) for offsets in (starts, ends)
    ]
    return pa.record_batch(
        [*leaves.select(ROW_KEY).columns, *bounds], [*ROW_KEY, "start", "end"]
    )


def _merge_spans(pieces: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Both starts and ends are in ascending order, so comparing neighbouring spans is sufficient.
    """

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(pieces, lambda span, i: has_gap(F.get(pieces, i - 1), span))
    last_spans = F.filter(pieces, lambda span, i: has_gap(span, F.get(pieces, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _cut(body: bytes, starts: list[int], ends: list[int]) -> tuple[bytes, int, int]:
    is_space = _IS_SPACE[np.frombuffer(b" " + body, np.uint8)]
    offsets = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(body))
    retained_slices = map(slice, [0, *offsets[ends]], [*offsets[starts], len(body)])
    return (
        b"".join(body[part] for part in retained_slices),
        len(offsets) - 1,
        sum(ends) - sum(starts),
    )
