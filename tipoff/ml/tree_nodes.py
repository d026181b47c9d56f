"""Level-wise decision tree splitting from label histograms per (node, feature, bin).

Histograms are additive, so the same code works whether a node's rows are distributed across the
cluster or local to one task. Random choices depend only on a node's path, so both cases produce
the same tree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from tipoff.ml.binning import BINS
from tipoff.ml.hashing import uniform
from tipoff.ml.parcels import make_records, run_starts

# A path is tree index * TREE_STRIDE + heap index (1 for the root; node i has children 2i, 2i + 1).
TREE_STRIDE = 2**32
# Number of (row, feature) pairs per batch, sized to fit in the CPU cache.
CELLS_PER_STEP = 1 << 16
# Number of levels between copies of a subtree's rows into node order.
LEVELS_PER_COPY = 5

# ``left`` is the index of the left child, or 0 for a leaf. The right child is at ``left + 1``.
ROUTING_FIELDS = [
    ("feature", "i2"),
    ("threshold", "u1"),
    ("left", "i4"),
    ("share", "f8"),
]
NODE_DTYPE = np.dtype(
    [*ROUTING_FIELDS, ("path", "i8"), ("weight", "i8"), ("gain", "f8")]
)

RoutingTable = np.ndarray | dict[str, np.ndarray]


class Level(NamedTuple):
    """The indices of the nodes to split next, and the candidate features for each."""

    nodes: np.ndarray
    features: np.ndarray

    def places(self, node_count: int) -> np.ndarray:
        """Return each node's position in this level, or -1 if it is not in the level."""
        positions = np.full(node_count, -1)
        positions[self.nodes] = np.arange(len(self.nodes))
        return positions


class WeightedSample(NamedTuple):
    """Binned features, labels and per-row sample counts for one tree. Counts must be below 128."""

    bins: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class SparseHistogram(NamedTuple):
    """Row weights by ascending ``cell``, the flat index of (node position, feature slot, bin)."""

    cell: np.ndarray
    weight: np.ndarray
    positives: np.ndarray


class Splits(NamedTuple):
    """The best split for each splittable node; ``place`` is the node's position in the level."""

    place: np.ndarray
    slot: np.ndarray
    threshold: np.ndarray
    left_weight: np.ndarray
    left_positives: np.ndarray
    right_weight: np.ndarray
    right_positives: np.ndarray


def route_to_leaves(
    nodes: np.ndarray, node_ids: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Route each row from its current node to a leaf, updating ``node_ids`` in place."""
    nodes = _build_routing_table(nodes, len(node_ids))
    left = nodes["left"]
    bins = np.ascontiguousarray(bins)
    active_rows = np.flatnonzero(left[node_ids])
    current = node_ids[active_rows]
    while len(active_rows):
        node_ids[active_rows] = current = _route_to_children(
            nodes, current, bins, active_rows
        )
        internal = np.flatnonzero(left[current] > 0)
        if len(internal) < len(active_rows):
            active_rows = active_rows[internal]
            current = current[internal]
    return node_ids


def build_histogram(
    features: np.ndarray, sample: WeightedSample, rows: np.ndarray, place: np.ndarray
) -> SparseHistogram:
    """Build a label histogram of the sampled ``rows`` over each node's candidate ``features``.

    ``place`` holds the position of each row's node. Large nodes are counted in a dense array.
    Small nodes leave most cells empty, so they use sort-based aggregation instead.
    """
    slots = features.shape[1]
    size = features.size * BINS
    labels = sample.labels[rows]
    draws = sample.draws[rows]
    if size <= 2 * len(rows) * slots:
        sums = np.zeros(2 * size)
        batch_size = max(CELLS_PER_STEP, size) // slots + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            cell = _histogram_indices(
                features, sample.bins, rows[batch], place[batch], np.intp
            )
            cell += labels[batch, None] * np.intp(size)
            sums += np.bincount(
                cell.ravel(), draws[batch].astype(float).repeat(slots), 2 * size
            )
        weight = sums[:size] + sums[size:]
        nonzero = np.flatnonzero(weight > 0)
        return SparseHistogram(
            nonzero,
            weight[nonzero].astype(np.int64),
            sums[size:][nonzero].astype(np.int64),
        )
    # Pack the weight and label into the low byte, because a plain sort is much faster than argsort.
    dtype = np.int32 if size < 1 << 23 else np.int64
    packed = _histogram_indices(features, sample.bins, rows, place, dtype) << 8
    packed += (draws.astype(dtype) * 2 + labels)[:, None]
    packed = np.sort(packed, axis=None)
    cell, weight = packed >> 8, (packed & 255) >> 1
    ends = np.flatnonzero(np.diff(cell, append=dtype(size)) > 0)
    totals = (values.cumsum()[ends] for values in (weight, weight * (packed & 1)))
    return SparseHistogram(
        cell[ends].astype(np.int64), *(np.diff(total, prepend=0) for total in totals)
    )


@dataclass(frozen=True)
class SplitRule:
    """Splits nodes by Gini impurity, sampling ``slots`` of the ``width`` features per node."""

    width: int
    slots: int
    random_thresholds: bool
    max_depth: int
    seed: int

    def best_splits(self, cells: SparseHistogram, paths: np.ndarray) -> Splits:
        """Choose splits from complete node histograms; ``paths`` is indexed by node position."""
        column = cells.cell // BINS
        bins = cells.cell - column * BINS
        is_cut = column[:-1] == column[1:]
        cuts = np.flatnonzero(is_cut)
        if not len(cuts):
            return Splits(*np.zeros((len(Splits._fields), 0), np.int64))
        # A run holds the cells of one (node, feature) column. A candidate cut point follows
        # every cell except the last.
        edges = np.concatenate([[0], np.flatnonzero(~is_cut) + 1, [len(column)]])
        run = cuts - np.arange(len(cuts))
        if self.random_thresholds:
            node_pos, slot = np.divmod(column[edges[:-1]], self.slots)
            low, high = bins[edges[:-1]], bins[edges[1:] - 1]
            draw = uniform(self.seed, paths[node_pos], -1 - slot)
            sampled_bins = (low + (draw * (high - low)).astype(np.int64))[run]
            selected = np.flatnonzero(
                (bins[cuts] <= sampled_bins) & (sampled_bins < bins[cuts + 1])
            )
            cuts = cuts[selected]
            run = run[selected]
            sampled_bins = sampled_bins[selected]

        left, right = [], []
        for counts in cells[1:]:
            prefix_sums = np.append(0, np.cumsum(counts))
            cut_sums = prefix_sums[1:][cuts]
            edge_sums = prefix_sums[edges]
            left.append(cut_sums - edge_sums[run])
            right.append(edge_sums[1:][run] - cut_sums)
        node_pos = column[cuts] // self.slots
        best = _argmax_per_group(_purity(*left) + _purity(*right), node_pos)
        cut = cuts[best]
        counts = (values[best] for values in (*left, *right))
        threshold = (
            sampled_bins[best]
            if self.random_thresholds
            else (bins[cut] + bins[cut + 1]) // 2
        )
        return Splits(node_pos[best], column[cut] % self.slots, threshold, *counts)

    def grow_from(self, root: np.ndarray, sample: WeightedSample) -> np.ndarray:
        """Grow the full subtree under ``root``. ``sample`` must contain all its sampled rows.

        Rows stay sorted by node, so each level can be split in small batches of nodes with good
        memory locality.
        """
        rows, node_ids = np.arange(len(sample.bins)), np.zeros(
            len(sample.bins), np.intp
        )
        level_counter = count(1)

        def find_splits(nodes: np.ndarray, level: Level) -> Splits:
            nonlocal rows, node_ids, sample
            routes = _build_routing_table(nodes, len(node_ids))
            node_ids = np.where(
                routes["left"][node_ids] > 0,
                _route_to_children(routes, node_ids, sample.bins, rows),
                node_ids,
            )
            packed = np.sort(level.places(len(nodes))[node_ids] << 32 | rows)
            packed = packed[packed.searchsorted(0) :]
            node_pos, rows = packed >> 32, packed & (2**32 - 1)
            if next(level_counter) % LEVELS_PER_COPY == 0:
                sample, rows = WeightedSample(
                    *(x.take(rows, axis=0) for x in sample)
                ), np.arange(len(rows))
            node_ids, paths, batch_splits = (
                level.nodes[node_pos],
                nodes["path"][level.nodes],
                [],
            )
            batch_bounds = [
                *np.unique(node_pos[:: CELLS_PER_STEP // self.slots + 1]),
                len(paths),
            ]
            for start, stop in pairwise(batch_bounds):
                batch = slice(*node_pos.searchsorted([start, stop]))
                features = level.features[start:stop]
                histogram = build_histogram(
                    features, sample, rows[batch], node_pos[batch] - start
                )
                splits = self.best_splits(histogram, paths[start:stop])
                batch_splits.append(splits._replace(place=splits.place + start))
            return Splits(*map(np.concatenate, zip(*batch_splits)))

        return self.grow(root, find_splits)

    def grow(
        self,
        nodes: np.ndarray,
        find_splits: Callable[[np.ndarray, Level], Splits],
        weight_threshold: int = 0,
    ) -> np.ndarray:
        """Split ``nodes`` and their descendants while impure and above ``weight_threshold``.

        If a node's candidate features are all constant, new ones are sampled until every feature
        has been tried.
        """
        pending = np.arange(len(nodes))
        num_tried = np.zeros(len(nodes), np.int64)
        while True:
            positive_rate = nodes["share"][pending]
            path = nodes["path"][pending]
            can_split = (
                (0 < positive_rate)
                & (positive_rate < 1)
                & (nodes["weight"][pending] > weight_threshold)
            )
            can_split &= (path % TREE_STRIDE < 2**self.max_depth) & (
                num_tried < self.width
            )
            if not can_split.any():
                return nodes
            pending = pending[can_split]
            num_tried = num_tried[can_split]
            level = Level(pending, self._draw_features(path[can_split], num_tried))
            splits = find_splits(nodes, level)
            children = len(nodes) + np.arange(2 * len(splits.place))
            nodes = _apply_splits(nodes, level, splits)
            pending = np.append(np.delete(pending, splits.place), children)
            num_tried = np.append(
                np.delete(num_tried, splits.place) + self.slots, np.zeros_like(children)
            )

    def _draw_features(self, paths: np.ndarray, num_tried: np.ndarray) -> np.ndarray:
        features = (num_tried[:, None] + np.arange(self.slots)) % self.width
        for start in range(
            0, len(paths), batch_size := CELLS_PER_STEP // (4 * self.width) + 1
        ):
            batch = slice(start, start + batch_size)
            order = uniform(
                self.seed, paths[batch, None], np.arange(self.width)
            ).argsort(axis=1)
            features[batch] = np.take_along_axis(order, features[batch], axis=1)
        return features


def _build_routing_table(nodes: np.ndarray, rows: int) -> RoutingTable:
    """Copy the routing fields into columnar arrays for faster reads if ``rows`` outnumber nodes."""
    if rows <= len(nodes):
        return nodes
    dtypes = {"feature": np.intp, "threshold": np.uint8, "left": np.intp}
    return {name: nodes[name].astype(dtype) for name, dtype in dtypes.items()}


def _route_to_children(
    nodes: RoutingTable, node_ids: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the child index for each of ``rows``, given its current node in ``node_ids``."""
    values = bins.take(rows * bins.shape[1] + nodes["feature"][node_ids])
    return np.add(
        nodes["left"][node_ids], values > nodes["threshold"][node_ids], dtype=np.intp
    )


def _histogram_indices(
    features: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    place: np.ndarray,
    kind: type,
) -> np.ndarray:
    """Return each row's cell indices, unordered. Reads whole rows when all features are sampled."""
    slots = features.shape[1]
    num_features = bins.shape[1]
    if slots == num_features:
        slot = np.empty_like(features)
        values = bins.take(rows, axis=0)
        np.put_along_axis(slot, features, np.arange(slots), axis=1)
    else:
        slot = np.arange(slots)
        values = bins.take(
            features.take(place, axis=0) + (rows * num_features)[:, None]
        )
    offsets = (np.arange(len(features))[:, None] * slots + slot) * BINS
    cells = offsets.astype(kind).take(place, axis=0)
    cells += values
    return cells


def _purity(weight: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the split-dependent term of a node's weighted Gini impurity, negated and halved."""
    return positives * (positives / weight)


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each run of equal ``groups``."""
    starts = run_starts(groups)
    group_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(groups))
    )
    max_indices = np.flatnonzero(values == group_max)
    return max_indices[run_starts(groups[max_indices])]


def _apply_splits(nodes: np.ndarray, level: Level, splits: Splits) -> np.ndarray:
    parents = level.nodes[splits.place]
    weight = np.column_stack([splits.left_weight, splits.right_weight])
    positives = np.column_stack([splits.left_positives, splits.right_positives])
    path = nodes["path"][parents, None]
    children = make_records(
        NODE_DTYPE,
        path=(path + path % TREE_STRIDE + [0, 1]).ravel(),
        weight=weight.ravel(),
        share=(positives / weight).ravel(),
    )
    all_nodes = np.concatenate([nodes.view(np.uint8), children.view(np.uint8)]).view(
        NODE_DTYPE
    )
    all_nodes["feature"][parents] = level.features[splits.place, splits.slot]
    all_nodes["threshold"][parents] = splits.threshold
    all_nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    gain = _purity(weight, positives).sum(1) - _purity(weight.sum(1), positives.sum(1))
    all_nodes["gain"][parents] = np.maximum(gain, 0)
    return all_nodes
