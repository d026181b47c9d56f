"""A pair of Bloom filters for detecting candidate duplicate hashes.

Both are blocked Bloom filters: a hash sets ``BITS_PER_HASH`` bits of one 64-bit block. A bit is
set in the ``twice`` filter when it is set again in the ``once`` filter. Partial pairs can be merged
in any order, and each filter is stored as a table of blocks, so it scales with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 4
HASHES_PER_BLOCK = 2

_LANE_WIDTH = 64 // BITS_PER_HASH
_LANE_BITS = _LANE_WIDTH.bit_length() - 1
_BLOCKS_SCHEMA = "block long, once long, twice long"


def block_count(n_hashes: int) -> int:
    """Return the number of blocks that gives a false positive rate of about 0.1%."""
    return max(1, n_hashes // HASHES_PER_BLOCK)


def build_duplicate_filter(df: DataFrame, n_blocks: int) -> DataFrame:
    """Build the ``twice`` filter for the ``hash`` column, keeping only blocks that could match.

    Each task pre-aggregates its own hashes, so a hot key is shuffled only once per batch.
    """
    masks_df = df.select(
        _block_index(n_blocks).alias("block"),
        _mask().alias("once"),
        F.lit(0).cast("long").alias("twice"),
    )
    return (
        masks_df.mapInArrow(_merge_batches, _BLOCKS_SCHEMA)
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_batches, _BLOCKS_SCHEMA)
        .filter(F.bit_count("twice") >= BITS_PER_HASH)
        .select("block", "twice")
    )


def filter_candidate_duplicates(
    df: DataFrame, blocks_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Keep rows whose ``hash`` is in the ``twice`` filter: all duplicates plus false positives."""
    bits_match = F.col("twice").bitwiseAND(_mask()) == _mask()
    return df.join(
        blocks_df, (F.col("block") == _block_index(n_blocks)) & bits_match, "left_semi"
    )


def _block_index(n_blocks: int) -> Column:
    return F.shiftrightunsigned("hash", BITS_PER_HASH * _LANE_BITS) % n_blocks


def _mask() -> Column:
    """Build a bitmask with one bit per lane of the block, chosen by the low bits of the hash."""
    bit_positions = (
        f"{lane * _LANE_WIDTH} + int(shiftright(hash, {lane * _LANE_BITS}) & {_LANE_WIDTH - 1})"
        for lane in range(BITS_PER_HASH)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge blocks by index within each batch and, if the input is sorted, across batches."""
    column_names = ["block", "once", "twice"]
    last_block = np.empty((3, 0), np.int64)
    for batch in batches:
        merged = _merge(
            np.hstack([last_block, [column.to_numpy() for column in batch.columns]])
        )
        last_block = merged[:, -1:]
        yield pa.record_batch(list(merged[:, :-1]), column_names)
    yield pa.record_batch(list(last_block), column_names)


def _merge(blocks: np.ndarray) -> np.ndarray:
    """Merge blocks with the same index pairwise until each index is unique."""
    blocks = blocks[:, np.argsort(blocks[0])]
    while True:
        block_ids, once, twice = blocks
        offset_in_group = np.arange(len(block_ids)) - np.searchsorted(
            block_ids, block_ids
        )
        right_idx = np.flatnonzero(offset_in_group % 2)
        if not len(right_idx):
            return blocks
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        blocks = np.delete(blocks, right_idx, axis=1)
