"""Benchmark decontamination: find documents containing exact or near-duplicate benchmark items.

The benchmark is the query set. It is indexed in blocks of bounded size, and the documents are
scanned once per block, so the search does not shuffle text. A benchmark that would need too many
scans stays on the executors and is matched using the joins in ``item_join``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import ItemsView, Iterator, Mapping
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.batches import make_row_udf, make_batch_udf
from tipoff.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    materialise_lookup_table,
    row_key,
    temp_column_name,
    utf8_bytes,
)
from tipoff.llm.item_index import (
    CALIBRATION_COPIES,
    MAX_WINDOW,
    Item,
    ItemIndex,
    Scheme,
)
from tipoff.llm.item_join import join_items
from tipoff.sources.scratch import materialize

BLOCK_BYTES = 256 << 10
MAX_SCANS = 8
# Core spans exclude phrases of this length found in more than this many items, e.g. instructions.
PHRASE_BYTES, SHARING_ITEMS = 16, 4

_PUNCTUATION_TO_SPACE = bytes(
    b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and their minimum ``edit_distance``.

    Clean documents have no ids and a null distance. ``options`` are passed to
    ``find_benchmark_items``. Each input row produces one output row, and existing columns with the
    same names are overwritten.
    """
    matches_df = (
        find_benchmark_items(docs, benchmark, **options)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("edit_distance").alias("edit_distance"),
        )
    )
    temp_name = temp_column_name(docs)
    match_col = F.col(temp_name)
    output_columns = {
        "contaminated": match_col.isNotNull(),
        "item_ids": F.coalesce(match_col["item_ids"], F.array()),
        "edit_distance": match_col["edit_distance"],
    }
    return (
        join_by_row_key(docs, matches_df, temp_name)
        .withColumns(output_columns)
        .drop(temp_name)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_items`` and return the rest unchanged."""
    temp_name = temp_column_name(docs)
    matched_keys = (
        find_benchmark_items(docs, benchmark, **options).select(*ROW_KEY).distinct()
    )
    return (
        join_by_row_key(docs, matched_keys, temp_name)
        .filter(F.col(temp_name).isNull())
        .drop(temp_name)
    )


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    target_recall: float = 0.9,
    min_edited_bytes: int = 16,
    block_bytes: int = BLOCK_BYTES,
    max_scans: int = MAX_SCANS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document-item match: ``ROW_KEY``, ``item_id`` and ``edit_distance``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Both sides are compared after ``normalise``.
    An item matches a document if some substring is within ``max_edit_rate`` edits per byte of the
    item. Every match is verified, every exact copy is found, and copies with the maximum number of
    edits are found with probability ``target_recall``, averaged over the items. If the CGK walks
    cannot achieve that recall, an exact search is used instead.

    Items shorter than ``min_edited_bytes`` must match exactly and on word boundaries. Null or empty
    items and documents never match. Texts are searched in full, regardless of length. Ids on either
    side may be null or duplicated, no other column is read, and the result is empty if either input
    is empty.

    A benchmark larger than ``max_scans`` blocks of ``block_bytes`` is matched with joins instead of
    scans, with the same result.
    """
    if not (
        0 <= max_edit_rate < 0.5
        and 0 < target_recall <= 1
        and 0 < min_edited_bytes < 126
    ):
        raise ValueError(
            "Expected a rate below 0.5, a recall up to 1 and a size from 1 to 125"
        )
    items = materialize(_items(benchmark, max_edit_rate, min_edited_bytes))
    bytes_by_kind = dict(items.groupBy("kind").agg(F.sum(F.length("body"))).collect())
    schemes = {
        kind: _build_scheme(items, kind, target_recall, seed) for kind in bytes_by_kind
    }
    if sum(bytes_by_kind.values()) <= max_scans * block_bytes:
        return _scan_per_block(docs, items, schemes, block_bytes)
    text = make_row_udf(docs.sparkSession, _normalise_and_pad, "binary")(utf8_bytes())
    return join_items(docs.select(*row_key(), text.alias("text")), items, schemes)


def normalise(body: bytes) -> bytes:
    """Case-fold UTF-8 text and collapse runs of ASCII punctuation and whitespace to one space."""
    casefolded = body.decode(errors="replace").casefold().encode()
    return b" ".join(casefolded.translate(_PUNCTUATION_TO_SPACE).split())


def _normalise_and_pad(body: bytes) -> bytes:
    """Normalise text and pad both ends with a space, so that every word is space-delimited."""
    return b" " + normalise(body) + b" "


def _items(
    benchmark: DataFrame, max_edit_rate: float, min_edited_bytes: int
) -> DataFrame:
    """Return the deduplicated benchmark items with ``item_id``, the ``Item`` fields and ``kind``.

    ``kind`` is the largest power of two such that the shortest copy of the core span contains a
    full window of that size. Short items are space-padded, and their kind is their negated length.
    """

    def normalise_item(text: bytes) -> bytes:
        body = normalise(text)
        return _normalise_and_pad(text) if 0 < len(body) < min_edited_bytes else body

    body = make_row_udf(benchmark.sparkSession, normalise_item, "binary")(utf8_bytes())
    bodies = materialize(benchmark.select("item_id", body.alias("body")).distinct())
    size = F.length("body")
    core_size = F.col("core_end") - F.col("core_start")
    is_short = F.substring("body", 1, 1) == F.lit(b" ")
    half_core = F.floor((core_size - F.floor(max_edit_rate * core_size) + 1) / 2)
    window_sizes = (MAX_WINDOW >> shift for shift in range(MAX_WINDOW.bit_length()))
    window_size = F.coalesce(
        *(F.when(half_core >= width, width) for width in window_sizes)
    )
    max_edits = F.floor(F.round(max_edit_rate * size, 6))
    return _with_core_spans(bodies.filter(size > 0)).withColumns(
        {
            "edits": F.when(is_short, 0).otherwise(max_edits).cast("int"),
            "kind": F.when(is_short, -size).otherwise(window_size),
        }
    )


def _with_core_spans(items: DataFrame) -> DataFrame:
    """Add ``core_start`` and ``core_end``, the bounds of the longest span without a common phrase.

    Falls back to the whole item if that span is shorter than ``PHRASE_BYTES``.
    """
    phrases = (
        items.select("body")
        .filter(F.length("body") >= PHRASE_BYTES)
        .selectExpr(
            "xxhash64(body) AS item_hash",
            f"""posexplode(transform(sequence(1, length(body) - {PHRASE_BYTES} + 1),
                start -> xxhash64(substr(body, start, {PHRASE_BYTES})))) AS (start, phrase)""",
        )
    )
    phrase_counts = phrases.groupBy("phrase").agg(
        F.count_distinct("item_hash").alias("items")
    )
    common_phrase_starts = (
        phrases.join(
            materialise_lookup_table(
                phrase_counts.filter(F.col("items") > SHARING_ITEMS)
            ),
            "phrase",
        )
        .groupBy("item_hash")
        .agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )
    widest_gap = F.expr(
        f"""array_max(zip_with(
            array_prepend(transform(starts, start -> start + {PHRASE_BYTES}), 0),
            array_append(starts, length(body)),
            (start, end) -> named_struct('size', end - start, 'start', start, 'end', end)))"""
    )
    core_span = F.when(widest_gap["size"] >= PHRASE_BYTES, widest_gap)
    return items.join(
        common_phrase_starts, F.xxhash64("body") == F.col("item_hash"), "left"
    ).select(
        *items.columns,
        F.coalesce(core_span["start"], F.lit(0)).alias("core_start"),
        F.coalesce(core_span["end"], F.length("body")).alias("core_end"),
    )


def _build_scheme(
    items: DataFrame, kind: int, target_recall: float, seed: int
) -> Scheme:
    """Build the hashing scheme for one kind, calibrated on up to ``CALIBRATION_COPIES`` items."""
    rng = np.random.default_rng([seed, abs(kind), kind < 0])
    kind_items = items.filter(f"kind = {kind}")
    if kind < 0:
        return Scheme.exact(-kind, rng, at_words=True)
    sample = (
        kind_items.select(*Item._fields)
        .orderBy(F.xxhash64("body"))
        .limit(CALIBRATION_COPIES)
    )
    if scheme := Scheme.calibrated(
        kind, [Item(*r) for r in sample.collect()], target_recall, rng
    ):
        return scheme
    min_exact_bytes = kind_items.agg(
        F.min(F.expr("length(body) div (edits + 1)"))
    ).first()[0]
    return Scheme.exact(min(min_exact_bytes, MAX_WINDOW), rng)


def _scan_per_block(
    docs: DataFrame, items: DataFrame, schemes: Mapping[int, Scheme], block_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    match_schema = f"item_id: {dict(items.dtypes)['item_id']}, edit_distance: int"
    null_match = F.lit(None).cast(f"struct<{match_schema}>").alias("match")
    results = [docs.select(*row_key(), null_match).limit(0)]
    for block in _iter_item_blocks(items, block_bytes):
        indexes = [
            (ItemIndex([*ids], schemes[kind]), [*ids.values()]) for kind, ids in block
        ]
        broadcast = spark.sparkContext.broadcast(indexes)
        search_udf = make_batch_udf(
            spark, partial(_search, broadcast), f"array<struct<{match_schema}>>"
        )
        doc_matches = docs.select(*row_key(), search_udf(utf8_bytes()).alias("matches"))
        matches = doc_matches.select(
            *ROW_KEY, F.explode_outer("matches").alias("match")
        )
        results.append(materialize(matches.filter(F.col("match").isNotNull())))
        broadcast.unpersist()
    return reduce(DataFrame.union, results).select(*ROW_KEY, "match.*")


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[ItemsView[int, dict[Item, list]]]:
    """Yield blocks of item ids grouped by kind. A block may exceed ``block_bytes`` by one item."""
    block, size = defaultdict(dict), 0
    rows = items.select("kind", "item_id", *Item._fields).collect()
    for kind, item_id, *fields in sorted(rows, key=lambda row: (row.kind, row.body)):
        block[kind].setdefault(item := Item(*fields), []).append(item_id)
        size += len(item.body)
        if size >= block_bytes:
            yield block.items()
            block, size = defaultdict(dict), 0
    if block:
        yield block.items()


def _search(shared: Broadcast, bodies: list[bytes]) -> list[list[tuple]]:
    texts = list(map(_normalise_and_pad, bodies))
    matches: list[list[tuple]] = [[] for _ in texts]
    for index, item_ids in shared.value:
        for text_idx, item_idx, distance in index.search(texts):
            matches[text_idx] += [(item_id, distance) for item_id in item_ids[item_idx]]
    return matches
