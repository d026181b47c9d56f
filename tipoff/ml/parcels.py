"""Utilities for shuffling NumPy records in bulk.

All records in a block that share a key are packed into one Spark row. Shuffling packed rows
only copies their bytes, whereas one row per record would require a sort and a conversion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.hashing import uniform

PACKED_RECORDS_SCHEMA = "key bigint, records binary"


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the rest."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary row per distinct key."""
    if np.any(keys[1:] < keys[:-1]):
        order = np.argsort(keys, kind="stable")
        keys, records = keys[order], records.take(order)
    starts = run_starts(keys)
    offsets = np.append(starts, len(keys)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch({"key": keys[starts].astype(np.int64), "records": payloads})


def unpack_records(packed_rows: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise ``packed_rows`` into a single structured array."""
    return np.frombuffer(b"".join(packed_rows["records"].to_pylist()), dtype)


def cogroup_with_model(
    blocks: CachedBlocks,
    model_df: DataFrame,
    *,
    host_count: int,
    route: Callable[[Block], Iterator[tuple[np.ndarray, np.ndarray]]],
    meet: Callable[[int, pa.Table, pa.Table], Mapping[str, np.ndarray]],
    schema: str,
    visitors_per_task: int,
) -> DataFrame:
    """Cogroup input rows with the partitions of a model that is too large to broadcast.

    ``model_df`` holds packed rows with partition keys below ``host_count``. For each block,
    ``route`` yields partition keys and the records to send there, which must have an ``id``.
    ``meet`` takes a key and its packed model and input rows, and returns columns of ``schema``.

    Records are counted per key first to detect skew. A key with more than ``visitors_per_task``
    is salted: its model rows are replicated per salt, and its records are hashed across the salts.
    """

    def count_by_key(block: Block) -> np.ndarray:
        counts = np.zeros(host_count, np.int64)
        for keys, _ in route(block):
            np.add.at(counts, keys, 1)
        return counts

    key_counts = blocks.total(count_by_key)
    salt_counts = (
        np.zeros(host_count, np.int64)
        if key_counts is None
        else -(-key_counts // visitors_per_task)
    )

    def salt_and_pack(block: Block) -> Iterator[pa.RecordBatch]:
        for keys, records in route(block):
            salt = (uniform(keys, records["id"]) * salt_counts[keys]).astype(np.int64)
            yield pack_records(keys + salt * host_count, records)

    def process_cogroup(
        salted_key: tuple[pa.Scalar, ...], model_rows: pa.Table, input_rows: pa.Table
    ) -> pa.Table:
        return pa.table(
            meet(salted_key[0].as_py() % host_count, model_rows, input_rows)
        )

    salt_counts_df = blocks.spark.createDataFrame(
        pa.table({"key": np.arange(host_count), "lanes": salt_counts})
    )
    salted_model_df = (
        model_df.join(salt_counts_df.filter("lanes > 0"), "key")
        .withColumn("lane", F.explode(F.expr("sequence(0, lanes - 1)")))
        .withColumn("key", F.col("key") + F.col("lane") * host_count)
        .drop("lane", "lanes")
    )
    salted_input_df = blocks.map(salt_and_pack, PACKED_RECORDS_SCHEMA)
    return (
        salted_model_df.groupBy("key")
        .cogroup(salted_input_df.groupBy("key"))
        .applyInArrow(process_cogroup, schema)
    )
