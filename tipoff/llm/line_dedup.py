"""Line-level deduplication of boilerplate across documents, such as notices and navigation."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm import bloom
from tipoff.llm.batches import make_row_udf
from tipoff.llm.frames import (
    ROW_KEY,
    join_by_row_key,
    bind,
    fits_broadcast,
    row_key,
    temp_column_name,
    utf8_bytes,
    text_or_empty,
    with_struct_fields,
)
from tipoff.sources.scratch import materialize

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds, and null or empty text counts as one empty line. The deduplication
    key is the line with surrounding ASCII whitespace stripped and A-Z lower-cased. If a key has at
    least ``min_chars`` code points and occurs in at least ``min_documents`` distinct ids, its lines
    are dropped from all but the smallest (``keep="first"``) or largest (``"last"``) of those ids.

    Rows with the same id count as one document. So do all rows with a null id, which never retain
    a duplicate line. Bloom filters select candidate duplicates; only those are shuffled, and they
    are compared on their full keys, so the result is exact.

    Text is never truncated. Each input row yields exactly one output row, so empty input gives
    empty output. Existing ``n_lines`` and ``n_dropped`` columns are overwritten.
    """
    if min_documents < 2 or keep not in _KEEP_AGGREGATES:
        raise ValueError("min_documents must be at least 2, and keep 'first' or 'last'")
    candidates = materialize(find_candidate_duplicate_lines(docs, min_chars))
    duplicate_keys = (
        candidates.groupBy("key")
        .agg(
            F.count_distinct(F.struct("doc_id")).alias("n_documents"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    lines_to_drop = (
        candidates.join(materialize(duplicate_keys), "key")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*ROW_KEY)
        .agg(F.flatten(F.collect_set("places")).alias("places"))
    )
    temp_col = temp_column_name(docs)
    drop_indices = F.coalesce(F.col(temp_col)["places"], F.array().cast("array<int>"))
    deduplicated = bind(
        F.split(text_or_empty(), "\n"), lambda lines: _remove_lines(lines, drop_indices)
    )
    return with_struct_fields(
        join_by_row_key(docs, lines_to_drop, temp_col), deduplicated
    ).drop(temp_col)


def find_candidate_duplicate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each line ``key`` that may also occur in another row, with its indices (``places``)."""
    docs = docs.select("doc_id", "text")
    lines = _keyed_lines(docs, min_chars, F.lit(None).cast("array<int>"))
    hashes = materialize(lines.drop("key"))
    n_blocks = bloom.block_count(hashes.count())
    duplicate_filter = materialize(bloom.build_duplicate_filter(hashes, n_blocks))
    if fits_broadcast(duplicate_filter):
        return bloom.filter_candidate_duplicates(
            lines, F.broadcast(duplicate_filter), n_blocks
        ).drop("hash")
    # The Bloom filter is too large to broadcast, so shuffle the line hashes to it instead.
    candidate_indices = (
        bloom.filter_candidate_duplicates(hashes, duplicate_filter, n_blocks)
        .groupBy(*ROW_KEY)
        .agg(F.flatten(F.collect_set("places")).alias("places"))
    )
    candidate_docs = join_by_row_key(docs, candidate_indices, "wanted").filter(
        F.col("wanted").isNotNull()
    )
    return _keyed_lines(candidate_docs, min_chars, F.col("wanted.places")).drop("hash")


def _keyed_lines(docs: DataFrame, min_chars: int, places: Column) -> DataFrame:
    line_keys_udf = make_row_udf(
        docs.sparkSession,
        partial(_extract_long_line_keys, min_chars),
        "array<struct<key: binary, places: array<int>>>",
    )
    keyed_docs = docs.select(
        *row_key(), line_keys_udf(utf8_bytes(), places).alias("keys")
    )
    # A plain inline() would let the optimizer evaluate the UDF twice, once to filter empty arrays.
    lines = keyed_docs.select(*ROW_KEY, F.inline_outer("keys")).filter(
        F.col("key").isNotNull()
    )
    return lines.withColumn("hash", F.xxhash64("key"))


def _extract_long_line_keys(
    min_chars: int, body: bytes, places: list[int] | None
) -> list[tuple]:
    """Return the distinct keys of at least ``min_chars`` characters, with their line indices.

    Only the line indices in ``places`` are checked, or all lines if it is None.
    """
    lines = body.lower().split(b"\n")
    indices_by_key: dict[bytes, list[int]] = {}
    for idx in range(len(lines)) if places is None else places:
        key = lines[idx].strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            indices_by_key.setdefault(key, []).append(idx)
    return list(indices_by_key.items())


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_indices)
    return F.struct(
        F.array_join(F.transform(keep_indices, lambda idx: lines[idx]), "\n").alias(
            "text"
        ),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(drop_indices).cast("long").alias("n_dropped"),
    )
