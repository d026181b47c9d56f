"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.sieve import BloomFilter
from tipoff.sources.scratch import materialize

ROW_KEY = ("doc_id", "text_hash")

BROADCAST_BYTES_CONFIG_KEY = "spark.tipoff.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 << 20
_HASH_ENTRY_BYTES = 48


def text_or_empty(name: str = "text") -> Column:
    """Return the named column as a string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Return the named string column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def row_key() -> tuple[Column, Column]:
    """Return the ``ROW_KEY`` columns, used to join derived results back to their source row."""
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty()
    ).alias("text_hash")


def temp_column_name(rows: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is neither in ``rows`` nor in ``reserved``."""
    used_names = {name.lower() for name in (*rows.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in used_names
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns of the same names.

    The struct is passed through ``explode`` so that downstream filters do not re-evaluate it.
    """
    name = temp_column_name(rows)
    struct_df = rows.select("*", F.explode(F.array(struct)).alias(name))
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check a materialized table's measured size against the ``BROADCAST_BYTES_CONFIG_KEY`` limit."""
    max_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_ENTRY_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def materialise_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table with one row per join key, and broadcast it if it fits.

    Otherwise the join shuffles two plain scans, a plan shape that lets adaptive query execution
    split skewed partitions on the other side.
    """
    lookup_df = materialize(rows)
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def prefiltered_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join on an integer ``key``, optimized for the case where few ``rows`` have a match.

    ``right_df`` is broadcast if it fits. Otherwise a Bloom filter of its keys is broadcast, and only
    rows that pass it are shuffled. If the keys exceed the filter's capacity, all rows are shuffled.
    """
    lookup_df = materialize(right_df)
    key_hash = F.xxhash64(F.col(key).cast("long"))
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key)
    if bloom_filter := BloomFilter.of(lookup_df, key_hash):
        rows, _ = bloom_filter.split(rows, key_hash, temp_column_name(rows))
    return rows.join(lookup_df.hint("merge"), key)


def join_by_row_key(docs: DataFrame, right_df: DataFrame, name: str) -> DataFrame:
    """Left join ``right_df`` on ``ROW_KEY`` as the struct column ``name`` (null if unmatched).

    ``right_df`` is broadcast if it fits. Otherwise a Bloom filter of its keys is broadcast, and only
    documents that pass it are shuffled, at the cost of a second scan. If the keys exceed the
    filter's capacity, all documents are shuffled.
    """
    lookup_df = materialize(right_df)
    struct_df = lookup_df.select(F.struct("*").alias(name))
    # Put the join key in its own column so the text is shuffled only if a later step reads it.
    key_name = temp_column_name(docs, name)
    keyed_df = docs.withColumn(key_name, F.struct(*row_key()))
    key = F.col(key_name)
    right = F.col(name)
    condition = key["doc_id"].eqNullSafe(right["doc_id"]) & (
        key["text_hash"] == right["text_hash"]
    )
    if fits_broadcast(lookup_df):
        joined_df = keyed_df.join(F.broadcast(struct_df), condition, "left")
    elif bloom_filter := BloomFilter.of(lookup_df, F.xxhash64(*ROW_KEY)):
        key_hash = F.xxhash64(*(key[field] for field in ROW_KEY))
        candidates_df, unmatched_df = bloom_filter.split(keyed_df, key_hash, name)
        joined_df = candidates_df.join(struct_df, condition, "left").union(
            unmatched_df.withColumn(name, F.lit(None))
        )
    else:
        joined_df = keyed_df.join(struct_df, condition, "left")
    return joined_df.drop(key_name)
