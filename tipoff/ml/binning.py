"""Candidate split thresholds for tree models, with at most ``BINS`` bins per feature.

Thresholds are computed from a mergeable summary of all rows. The merged summary is independent of
how the data is partitioned, and so are the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tipoff.ml.blocks import CachedBlocks
from tipoff.ml.parcels import run_starts
from tipoff.ml.row_sets import RowSet, all_rows, members
from tipoff.ml.shards import BlockTransform, Shards
from tipoff.ml.stages import require_labels
from tipoff.operators.partitioning import task_count

BINS = 32
SUMMARY_RANGES = 1_024
# Below this row count, task startup takes longer than aggregating the binned rows.
ROWS_PER_LIGHT_TASK = 24_000

Edges = list[list[float]]


@dataclass(frozen=True)
class ValueRanges:
    """Mergeable summary of one feature: the minimum, maximum and count of each non-empty range.

    Doubles share a range if they differ only in their lowest ``ignored_bits`` bits. The fewest
    bits are ignored that yield at most ``SUMMARY_RANGES`` ranges, so features with fewer distinct
    values are counted exactly.
    """

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray
    ignored_bits: int

    @classmethod
    def of(cls, values: np.ndarray) -> ValueRanges:
        """Build a summary from an array of finite values."""
        distinct, counts = np.unique(values + 0.0, return_counts=True)
        return cls._joined(distinct, distinct, counts, 0)

    def __add__(self, other: ValueRanges) -> ValueRanges:
        lows = np.append(self.lows, other.lows)
        order = lows.argsort()
        highs = np.append(self.highs, other.highs)
        counts = np.append(self.counts, other.counts)
        ignored_bits = max(self.ignored_bits, other.ignored_bits)
        return self._joined(lows[order], highs[order], counts[order], ignored_bits)

    def edges(self) -> list[float]:
        """Return bin edges: all midpoints for low-cardinality features, and quantiles otherwise.

        A dominant value gets its own bin, and the remaining rows are divided among the other
        bins. Values that differ only by rounding error are treated as equal.
        """
        gaps = self.lows[1:] - self.highs[:-1]
        magnitudes = np.abs(self.lows)
        is_distinct = self.highs[1:] - self.lows[:-1] > 1e-12 * np.maximum(
            magnitudes[1:], np.median(magnitudes)
        )
        midpoints = (self.highs[:-1] + gaps / 2)[is_distinct]
        if len(midpoints) < BINS:
            return midpoints.tolist()
        counts = np.add.reduceat(
            self.counts, np.flatnonzero(np.append(True, is_distinct))
        )
        is_dominant = counts * BINS > 2 * counts.sum()
        dominant_splits = np.flatnonzero(is_dominant[:-1] | is_dominant[1:])
        cum_counts = np.cumsum(counts * ~is_dominant)
        n_quantiles = BINS - len(dominant_splits)
        quantile_splits = cum_counts.searchsorted(
            cum_counts[-1] * np.arange(1, n_quantiles) / n_quantiles
        )
        return midpoints[
            np.union1d(dominant_splits, np.minimum(quantile_splits, len(midpoints) - 1))
        ].tolist()

    @classmethod
    def _joined(
        cls, lows: np.ndarray, highs: np.ndarray, counts: np.ndarray, ignored_bits: int
    ) -> ValueRanges:
        bits = lows.view(np.uint64)
        if len(bits) > SUMMARY_RANGES:
            max_merged_xor = np.sort(bits[1:] ^ bits[:-1])[-SUMMARY_RANGES]
            ignored_bits = max(ignored_bits, int(max_merged_xor).bit_length())
        starts = run_starts(bits >> np.uint64(ignored_bits))
        highs = np.maximum.reduceat(highs, starts)
        counts = np.add.reduceat(counts, starts)
        return cls(lows[starts], highs, counts, ignored_bits)


def bin_edges(
    rows: CachedBlocks, row_sets: Sequence[RowSet] = (all_rows,)
) -> list[Edges]:
    """Compute per-feature bin edges for each row set in one pass. Row sets must be non-empty."""
    summaries = rows.total(
        lambda block: {
            index: tuple(map(ValueRanges.of, subset.features.T))
            for index, subset in members(block, row_sets)
        },
        together=16,
    )
    return [
        [ranges.edges() for ranges in summaries[index]]
        for index in range(len(row_sets))
    ]


@contextmanager
def binned_blocks(
    rows: DataFrame, features: str, label: str, key: str
) -> Iterator[tuple[Edges, CachedBlocks]]:
    """Yield the bin edges and binned training rows. Both labels must be present."""
    with CachedBlocks(rows, features, label, key) as raw:
        edges, encode = _fit_binning(raw)
        binned = raw.mapped(encode, together=32)
    with binned:
        yield edges, binned


@contextmanager
def binned_shards(
    rows: DataFrame, features: str, label: str, key: str, large_groups: bool = False
) -> Iterator[tuple[Edges, Shards]]:
    """Like ``binned_blocks``, but yield shards for training that makes many lightweight passes.

    With ``large_groups``, group size depends on the number of cores, so use it only when the
    training sums are exact.
    """
    with CachedBlocks(rows, features, label, key) as raw:
        edges, encode = _fit_binning(raw)
        rows_per_group = ROWS_PER_LIGHT_TASK
        if large_groups:
            rows_per_group = max(
                rows_per_group, raw.count // task_count(raw.spark, raw.count)
            )
        binned = Shards.dealt(raw, 2 * rows_per_group, rows_per_group, encode)
    with binned:
        yield edges, binned


def _fit_binning(raw: CachedBlocks) -> tuple[Edges, BlockTransform]:
    require_labels(raw.label_counts)
    (edges,) = bin_edges(raw)
    return edges, lambda block: block._replace(features=to_bins(edges, block.features))


def to_bins(edges: Sequence[Sequence[float]], features: np.ndarray) -> np.ndarray:
    """Map values to bin indices: for feature ``f``, ``bin <= b`` iff ``value <= edges[f][b]``."""
    bins = np.zeros((len(edges), len(features)), np.uint8)
    # With so few thresholds, comparing against all of them is faster than a branching search.
    for feature_bins, thresholds, values in zip(bins, edges, features.T):
        is_below = np.ascontiguousarray(values) <= np.array(thresholds)[:, None]
        feature_bins[:] = len(thresholds) - is_below.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return np.ascontiguousarray(bins[: features.shape[1]].T)


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Pack each row's bin indices into 16-bit words, three per word."""
    padded = np.pad(bins, ((0, 0), (0, -bins.shape[1] % 3))).astype(np.uint16)
    low, middle, high = np.hsplit(padded, 3)
    return low + BINS * (middle + BINS * high)


def unpack_bins(packed: np.ndarray, width: int) -> np.ndarray:
    """Unpack the output of ``pack_bins`` into ``width`` bin indices per row."""
    chunks = [
        (packed // BINS**position).astype(np.uint8) & (BINS - 1)
        for position in range(3)
    ]
    return np.hstack(chunks)[:, :width]
