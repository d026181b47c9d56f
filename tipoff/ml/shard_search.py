"""Exact k-nearest-neighbour search within one shard, with bounding-box pruning.

Rows that share the grouping features, such as games between the same two teams, usually share many
other features, so the group's bounding box has zero width in those dimensions. A query scans only
the boxes within its search radius. One matrix product computes its distance to all boxes over the
fixed features (constant within each box) and the features where it is outside the range of all
boxes, such as the time of a later game. The remaining features are added only for the boxes that
survive pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tipoff.ml.parcels import run_starts

BOUNDS_PER_TILE = 2**19
PAIRS_PER_STEP = 2**11
# Above this many candidate boxes per neighbour, scan the closest boxes first to tighten the radius.
BOXES_PER_NEIGHBOUR = 16
# Relative tolerance, per feature, for rounding error in squared distances from a float32 product.
ROUNDING_TOLERANCE = 4e-6


class Tile(NamedTuple):
    """A batch of queries at offset ``start``, with lower ``bounds`` on their squared box distances.

    Distances are measured in multiples of ``unit``. The component that is ``common`` to all boxes
    is excluded from a query's bounds so that their differences are not lost to rounding.
    """

    start: int
    queries: np.ndarray
    bounds: np.ndarray
    common: np.ndarray
    unit: float

    def reach(self, radius: np.ndarray) -> np.ndarray:
        """Return each query's pruning threshold: the maximum bound for a box within ``radius``."""
        return (
            (1 + ROUNDING_TOLERANCE) * (radius / self.unit) ** 2
            - self.common
            + np.finfo(np.float32).tiny
        )

    def candidates(self, radius: np.ndarray) -> np.ndarray:
        """Return a mask of the boxes that cannot be pruned by their lower bounds."""
        threshold = self.reach(radius).clip(max=np.finfo(np.float32).max)
        return self.bounds <= threshold.astype(np.float32)[:, None]


class BoundingBoxIndex:
    """An index of bounding boxes for batched radius queries."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        self.lows, self.highs = lows, highs
        self._fixed = (lows == highs).all(axis=0)
        self._centre = lows[:, self._fixed].mean(axis=0)
        self._corners = lows[:, self._fixed] - self._centre
        self._lows, self._highs = (
            edges.compress(~self._fixed, axis=1) for edges in (lows, highs)
        )
        self._least, self._most = self._lows.min(axis=0), self._highs.max(axis=0)
        self._insets = np.hstack([self._lows - self._least, self._most - self._highs])

    def reached_by(self, queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return the indices of the queries that have at least one box within their radius."""
        gaps = queries - queries.clip(self.lows.min(axis=0), self.highs.max(axis=0))
        candidate_idx = np.flatnonzero(
            np.vecdot(gaps, gaps) <= (1 + ROUNDING_TOLERANCE) * radius**2
        )
        has_match = np.zeros(len(queries), bool)
        for tile in self.tiles(queries[candidate_idx], BOUNDS_PER_TILE):
            query_idx = candidate_idx[tile.start : tile.start + len(tile.queries)]
            has_match[query_idx[self.within(tile, radius[query_idx])[0]]] = True
        return np.flatnonzero(has_match)

    def tiles(self, queries: np.ndarray, max_queries: int) -> Iterator[Tile]:
        """Yield batches of queries with distance lower bounds computed by a matrix product.

        In a feature where a query is outside the range of all boxes, its distance to a box is its
        distance to that range plus the box's inset from the edge of the range.
        """
        varying = queries.compress(~self._fixed, axis=1)
        gaps = np.hstack([self._least - varying, varying - self._most]).clip(min=0)
        has_gap = gaps.any(axis=0)
        fixed = queries[:, self._fixed] - self._centre
        offsets = fixed, self._corners, gaps[:, has_gap], self._insets[:, has_gap]
        unit = max(np.abs(offset).max(initial=0) for offset in offsets) or 1.0
        fixed, corners, gaps, insets = (offset / unit for offset in offsets)
        left = [fixed, np.ones(len(fixed)), np.vecdot(fixed, fixed), 2 * gaps, gaps > 0]
        right = [
            -2 * corners,
            np.vecdot(corners, corners),
            np.ones(len(insets)),
            insets,
            insets**2,
        ]
        left = np.column_stack(left)
        right = np.column_stack(right).T
        # Scale down the positive terms so the product remains a lower bound despite rounding error.
        right[corners.shape[1] :] *= 1 - ROUNDING_TOLERANCE * len(right)
        left = left.astype(np.float32)
        right = np.ascontiguousarray(right, np.float32)
        common = np.vecdot(gaps, gaps)
        batch_size = max(min(BOUNDS_PER_TILE // len(corners), max_queries), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            yield Tile(start, queries[batch], left[batch] @ right, common[batch], unit)

    def within(self, tile: Tile, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and box indices of all pairs in ``tile`` within the query's radius."""
        threshold, (query_idx, box_idx) = tile.reach(radius), _nonzero_indices(
            tile.candidates(radius)
        )
        varying = tile.queries.compress(~self._fixed, axis=1)
        in_range = (self._least <= varying) & (varying <= self._most)
        varying = varying[query_idx]
        gaps = (
            varying - varying.clip(self._lows[box_idx], self._highs[box_idx])
        ) / tile.unit
        gaps *= in_range[query_idx]
        in_radius = (
            tile.bounds[query_idx, box_idx] + np.vecdot(gaps, gaps)
            <= threshold[query_idx]
        )
        return query_idx[in_radius], box_idx[in_radius]


class Shard:
    """Rows indexed for nearest-neighbour search. ``compared`` counts the row distances computed."""

    def __init__(
        self, points: np.ndarray, ids: np.ndarray, k: int, group_features: Sequence[int]
    ):
        self.k, self.compared = k, 0
        self._points = np.ascontiguousarray(points)
        self._ids = ids
        # Among duplicate rows, only the k with the smallest ids can be nearest neighbours.
        duplicate_ids = _duplicate_group_ids(points)
        order = np.lexsort((ids, duplicate_ids))
        candidate_idx = order[_positions_in_group(duplicate_ids[order]) < k]
        group_ids = (
            _duplicate_group_ids(points[:, group_features])
            if group_features
            else duplicate_ids
        )
        self._rows = candidate_idx[np.argsort(group_ids[candidate_idx], kind="stable")]
        self._starts = run_starts(group_ids[self._rows])
        self._sizes = np.diff(self._starts, append=len(self._rows))
        grouped = self._points[self._rows]
        lows, highs = (
            ufunc.reduceat(grouped, self._starts) for ufunc in (np.minimum, np.maximum)
        )
        self.boxes = BoundingBoxIndex(lows, highs)

    def nearest(
        self, queries: np.ndarray, max_distance: np.ndarray | float = np.inf
    ) -> tuple:
        """Find each query's ``k`` nearest neighbours within ``max_distance``.

        Return the query indices, row indices and distances. Ties are broken by smallest id.
        """
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        max_distance = np.broadcast_to(max_distance, len(queries))
        for tile in self.boxes.tiles(queries, 8 * BOUNDS_PER_TILE // len(self._rows)):
            radius = max_distance[tile.start : tile.start + len(tile.queries)]
            initial_matches = results[0]
            visited = np.zeros(tile.bounds.shape, bool)
            boxes_per_query = np.count_nonzero(tile.candidates(radius)) / len(radius)
            if np.isinf(radius).any() or boxes_per_query > BOXES_PER_NEIGHBOUR * self.k:
                visited = self._likeliest_groups(tile.bounds)
                initial_matches = self._best(
                    *self._compare(tile.queries, *_nonzero_indices(visited))
                )
                radius = np.minimum(
                    radius,
                    np.maximum.reduceat(
                        initial_matches[2], run_starts(initial_matches[0])
                    ),
                )
            query_idx, group_idx = self.boxes.within(tile, radius)
            is_new = ~visited[query_idx, group_idx]
            new_matches = self._compare(
                tile.queries, query_idx[is_new], group_idx[is_new]
            )
            query_idx, row_idx, distances = map(np.append, initial_matches, new_matches)
            in_radius = distances <= radius[query_idx]
            query_idx, row_idx, distances = self._best(
                query_idx[in_radius], row_idx[in_radius], distances[in_radius]
            )
            results.append((tile.start + query_idx, row_idx, distances))
        return tuple(map(np.concatenate, zip(*results)))

    def _likeliest_groups(self, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of at least ``k`` groups per query (all, if fewer) with the lowest bounds."""
        # Bucket the groups round-robin; at least k bounds are <= the k-th smallest bucket minimum.
        num_buckets = min(16 * self.k, bounds.shape[1])
        bucketed = bounds[:, : bounds.shape[1] // num_buckets * num_buckets].reshape(
            len(bounds), -1, num_buckets
        )
        kth = min(self.k, num_buckets) - 1
        return bounds <= np.partition(bucketed.min(axis=1), kth)[:, kth, None]

    def _compare(
        self, queries: np.ndarray, query_idx: np.ndarray, group_idx: np.ndarray
    ) -> tuple:
        """Compute distances to all rows in each query's groups, subtracting directly to keep ties."""
        pair_idx = np.repeat(np.arange(len(group_idx)), self._sizes[group_idx])
        query_idx = query_idx[pair_idx]
        row_idx = self._rows[
            self._starts[group_idx][pair_idx] + _positions_in_group(pair_idx)
        ]
        squared_distances = np.empty(len(row_idx))
        for start in range(0, len(row_idx), PAIRS_PER_STEP):
            batch = slice(start, start + PAIRS_PER_STEP)
            squared_distances[batch] = (
                (queries[query_idx[batch]] - self._points[row_idx[batch]]) ** 2
            ).sum(axis=1)
        self.compared += len(row_idx)
        return query_idx, row_idx, np.sqrt(squared_distances)

    def _best(
        self, query_idx: np.ndarray, row_idx: np.ndarray, distances: np.ndarray
    ) -> tuple:
        order = np.lexsort((self._ids[row_idx], distances, query_idx))
        top_k = order[_positions_in_group(query_idx[order]) < self.k]
        return query_idx[top_k], row_idx[top_k], distances[top_k]


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _duplicate_group_ids(points: np.ndarray) -> np.ndarray:
    """Return a group id for each row, with identical rows sharing the same id."""
    points = np.ascontiguousarray(points)
    return np.unique(points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True)[
        1
    ]


def _positions_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal ``group_ids``."""
    starts = run_starts(group_ids)
    return np.arange(len(group_ids)) - np.repeat(
        starts, np.diff(starts, append=len(group_ids))
    )
