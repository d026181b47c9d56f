"""Nearest-neighbour search over k-means cells, and a k-NN classifier built on it.

Training rows are partitioned into cells by nearest centroid, and large cells are split into shards.
A query first searches its own cell to get a search radius. A second table holds the bounding boxes
of each shard's row groups, divided into *pages* that each cover many shards. The query is routed to
the candidate pages, and then only to the shards that have a bounding box within its radius.
Each shard returns its ``k`` nearest rows, which avoids a full cross join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.clustering import nearest_cell, occupied_cells, squared_distances
from tipoff.ml.hashing import uniform
from tipoff.ml.parcels import (
    PACKED_RECORDS_SCHEMA,
    unpack_records,
    make_records,
    run_starts,
    pack_records,
    cogroup_with_model,
)
from tipoff.ml.shard_search import BoundingBoxIndex, Shard
from tipoff.ml.stages import HasIdCol, Stage, TableModel, param
from tipoff.sources.scratch import WAVE_BYTES, materialize, release_shuffles

# Every task holds all centroids, so their number is capped; cells grow and are sharded instead.
MIN_CELLS, MAX_CELLS = 4, 16_384
PAGE_BYTES = 64 << 20
QUERIES_PER_TASK = 16_384
SHARDS_PER_BATCH = 64
CALIBRATION_QUERIES = 1_000
# Relative tolerance, per feature, for rounding error in squared distances from a matrix product.
FLOAT64_TOLERANCE = 1e-13

_NEIGHBOURS_SCHEMA = (
    "id bigint, neighbour_id bigint, distance double, neighbour_label int, cell bigint"
)

Route = Callable[[Block], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class _CellIndex:
    """Cell centroids, sizes and shards. Centroids use the grouping features, or all by default."""

    centroids: np.ndarray
    sizes: np.ndarray
    rows_per_cell: int
    width: int
    group_features: list[int]

    @property
    def shards(self) -> np.ndarray:
        """The number of shards per cell. A cell is split once it exceeds twice its target size."""
        return -(-self.sizes // (2 * self.rows_per_cell))

    @cached_property
    def cell_of_shard(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.shards)

    @property
    def layout(self) -> np.dtype:
        return np.dtype([("id", "i8"), ("label", "i8"), ("x", "f8", (self.width,))])

    @property
    def query_layout(self) -> np.dtype:
        return np.dtype(
            [("id", "i8"), ("radius", "f8"), ("place", "i8"), ("x", self.layout["x"])]
        )

    def queries(self, block: Block) -> np.ndarray:
        """Build query records. The features may be followed by a radius and a cell or shard id."""
        points, extra_columns = np.hsplit(block.features, [self.width])
        radius, cell_or_shard = extra_columns.T if extra_columns.size else (np.inf, -1)
        return make_records(
            self.query_layout,
            id=block.keys,
            radius=radius,
            place=cell_or_shard,
            x=points,
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each centroid."""
        return squared_distances(
            points[:, self.group_features or slice(None)], self.centroids
        )

    def to_shards(self, select_cells: Callable[[np.ndarray], np.ndarray]) -> Route:
        """Build a route to all shards of the cells ``select_cells`` picks from ``distances``."""

        def route(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            records = self.queries(block)
            cell_mask = select_cells(self.distances(records["x"]))
            target_shards = np.flatnonzero(cell_mask.any(axis=0)[self.cell_of_shard])
            for shard_batch in np.array_split(
                target_shards, len(target_shards) // SHARDS_PER_BATCH + 1
            ):
                shard_idx, query_idx = np.nonzero(
                    cell_mask.T[self.cell_of_shard[shard_batch]]
                )
                yield shard_batch[shard_idx], records.take(query_idx)

        return route

    def file(self, block: Block) -> Iterator[pa.RecordBatch]:
        """Assign each training row to one shard of its cell and yield the packed records."""
        cell_ids = nearest_cell(
            block.features[:, self.group_features or slice(None)], self.centroids
        )
        shard_offsets = np.cumsum(self.shards) - self.shards
        shard_ids = shard_offsets[cell_ids] + (
            uniform(block.keys) * self.shards[cell_ids]
        ).astype(np.int64)
        records = make_records(
            self.layout, id=block.keys, label=block.labels, x=block.features
        )
        yield pack_records(shard_ids, records)

    def nearest(self, sq_distances: np.ndarray, probes: int, k: int) -> np.ndarray:
        """Return a mask of each query's ``probes`` nearest cells, extended to cover ``k`` rows."""
        # No cell is empty, so the k nearest hold enough rows and the rest need not be sorted.
        max_probes = min(max(probes, k), len(self.sizes))
        candidate_cells = sq_distances.argpartition(max_probes - 1, axis=1)[
            :, :max_probes
        ]
        order = np.take_along_axis(sq_distances, candidate_cells, axis=1).argsort(
            axis=1
        )
        sorted_cells = np.take_along_axis(candidate_cells, order, axis=1)
        rows_before = (
            np.cumsum(self.sizes[sorted_cells], axis=1) - self.sizes[sorted_cells]
        )
        cell_mask = np.zeros(sq_distances.shape, bool)
        should_probe = (np.arange(max_probes) < probes) | (rows_before < k)
        np.put_along_axis(cell_mask, sorted_cells, should_probe, axis=1)
        return cell_mask

    def within(self, sq_distances: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that may contain a row within each query's ``radius``.

        A cell lies entirely beyond the hyperplane bisecting its centroid and the query's nearest.
        """
        nearest_centroids = self.centroids[sq_distances.argmin(axis=1)]
        tolerance = (
            FLOAT64_TOLERANCE
            * nearest_centroids.shape[1]
            * sq_distances.max(axis=1, keepdims=True)
        )
        centroid_separation = np.sqrt(
            squared_distances(nearest_centroids, self.centroids) + tolerance
        )
        excess_sq_distances = sq_distances - sq_distances.min(axis=1, keepdims=True)
        return (
            excess_sq_distances <= 2 * centroid_separation * radius[:, None] + tolerance
        )


class NeighboursModel(TableModel):
    """An index of the training rows that predicts the mean label of the exact ``k`` nearest.

    Both searches return ``id``, ``neighbour_rank`` (1-based, ordered by distance and then by id),
    ``neighbour_id``, the exact ``distance`` and ``neighbour_label``. ``table`` holds each shard's
    packed training records and bounding ``boxes``.
    """

    k = param("k", "number of neighbours")
    rowsPerCell = param(
        "rowsPerCell", "number of training rows that a cell is meant to hold"
    )
    groupFeatures = param(
        "groupFeatures", "indices of features, such as ids, that fix many others"
    )
    centroids = param("centroids", "centre of each cell")
    cellSizes = param("cellSizes", "number of training rows in each cell")
    width = param("width", "number of features")

    def exact_neighbours(self, queries: DataFrame) -> DataFrame:
        """Return the exact ``k`` nearest training rows for each query.

        The more features the grouping features determine, the tighter the bounding boxes, and
        the fewer shards a query has to search beyond its own.
        """
        box_bytes = self.table.agg(F.sum(F.length("boxes"))).first()[0]
        # A query may be shuffled to every page, each time adding a copy of a box twice its size.
        return self._in_waves(
            queries, 3 * math.ceil(box_bytes / PAGE_BYTES), self._exact_search
        )

    def _exact_search(self, queries: DataFrame) -> DataFrame:
        cells = self._cells
        id_col = self["idCol"]
        initial_df = self._probe(queries, 1)
        radius_and_cell = F.array(F.max("distance"), F.min("cell"))
        bounds_df = initial_df.groupBy("id").agg(radius_and_cell).toDF(id_col, "_known")
        point_with_bounds = F.concat(vector_to_array(self.getFeaturesCol()), "_known")

        def route_to_shard(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            records = cells.queries(block)
            yield records["place"], records

        bounded_queries = materialize(
            queries.join(bounds_df, id_col).select(id_col, point_with_bounds.alias("x"))
        )
        with CachedBlocks(bounded_queries, F.col("x"), key=id_col) as blocks:
            extra_shards_df = materialize(
                self._further_shards(blocks).toDF(id_col, "shard")
            )
        query_with_shard = F.concat(F.slice("x", 1, cells.width + 1), F.array("shard"))
        with CachedBlocks(
            bounded_queries.join(extra_shards_df, id_col), query_with_shard, key=id_col
        ) as routed:
            candidates_df = initial_df.drop("neighbour_rank").union(
                self._search(routed, route_to_shard)
            )
            return self._best(candidates_df.dropDuplicates(["id", "neighbour_id"]))

    def approximate_neighbours(self, queries: DataFrame, recall: float) -> DataFrame:
        """Return ``k`` approximate nearest neighbours per query, at roughly the given ``recall``.

        Each query probes only its nearest cells. The number of probes is calibrated first, by a
        brute-force search on a sample of about ``CALIBRATION_QUERIES`` queries.
        """
        probes = self._probes_needed(queries, recall)
        return self._in_waves(queries, probes, partial(self._probe, probes=probes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities_df = (
            self.exact_neighbours(dataset).groupBy("id").agg(F.avg("neighbour_label"))
        )
        return self._join_probability(dataset, probabilities_df)

    @property
    def _cells(self) -> _CellIndex:
        index_params = self["rowsPerCell"], self["width"], self["groupFeatures"]
        return _CellIndex(
            np.array(self["centroids"]), np.array(self["cellSizes"]), *index_params
        )

    def _in_waves(
        self,
        queries: DataFrame,
        fan_out: float,
        search: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run ``search`` in sequential batches (waves), given ``fan_out`` shuffled copies per query.

        Fan-out grows with the index, so shuffling all queries at once could exhaust disk space.
        """
        num_waves = math.ceil(
            queries.count() * fan_out * self._cells.query_layout.itemsize / WAVE_BYTES
        )
        if num_waves <= 1:
            return search(queries)
        wave_col = F.pmod(F.xxhash64(self["idCol"]), F.lit(num_waves))
        results = []
        for wave in range(num_waves):
            results.append(search(queries.filter(wave_col == wave)))
            release_shuffles(queries.sparkSession)
        return reduce(DataFrame.union, results)

    def _probe(self, queries: DataFrame, probes: int) -> DataFrame:
        route = self._cells.to_shards(
            partial(self._cells.nearest, probes=probes, k=self["k"])
        )
        with CachedBlocks(queries, self.getFeaturesCol(), key=self["idCol"]) as blocks:
            return self._best(self._search(blocks, route))

    def _probes_needed(self, queries: DataFrame, recall: float) -> int:
        id_col, cells = self["idCol"], self._cells
        is_sampled = (
            F.pmod(F.xxhash64(id_col), F.lit(max(queries.count(), 1)))
            < CALIBRATION_QUERIES
        )

        def rank_cells(block: Block) -> Iterator[pa.RecordBatch]:
            sorted_cells = cells.distances(block.features).argsort(axis=1)
            yield pa.record_batch({"id": block.keys, "cells": list(sorted_cells)})

        with CachedBlocks(
            queries.filter(is_sampled), self.getFeaturesCol(), key=id_col
        ) as blocks:
            route_to_all_shards = cells.to_shards(
                lambda sq_distances: np.ones(sq_distances.shape, bool)
            )
            ground_truth_df = self._best(self._search(blocks, route_to_all_shards))
            ranked_df = ground_truth_df.join(
                blocks.map(rank_cells, "id bigint, cells array<bigint>"), "id"
            )
            required_probes = F.percentile(
                F.array_position("cells", F.col("cell")), recall
            )
            return math.ceil(ranked_df.select(required_probes).first()[0] or 1)

    def _further_shards(self, queries: CachedBlocks) -> DataFrame:
        """Pair each query ``id`` with each ``shard`` in another cell with a box in its radius."""
        cells = self._cells
        boxes_df = self.table.filter(F.col("boxes").isNotNull())
        box_sizes = boxes_df.select(
            "key", F.length("boxes").cast("bigint").alias("bytes")
        ).toArrow()
        shard_ids, box_sizes = (
            column.to_numpy() for column in box_sizes.sort_by("key").columns
        )
        page_ids = np.unique(np.cumsum(box_sizes) // PAGE_BYTES, return_inverse=True)[1]
        page_starts = run_starts(page_ids)
        pages_df = queries.spark.createDataFrame(
            pa.table({"shard": shard_ids, "key": page_ids})
        )

        def route(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            records = cells.queries(block)
            cell_mask = cells.within(cells.distances(records["x"]), records["radius"])
            cell_mask[np.arange(len(records)), records["place"]] = False
            for page_id, page_cells in enumerate(
                np.split(cells.cell_of_shard[shard_ids], page_starts[1:])
            ):
                page_queries = records[cell_mask[:, page_cells].any(axis=1)]
                yield np.full(len(page_queries), page_id), page_queries

        def find_candidate_shards(
            _: int, page: pa.Table, packed_queries: pa.Table
        ) -> dict[str, np.ndarray]:
            records = unpack_records(packed_queries, cells.query_layout)
            matches = []
            for shard_id, packed_boxes in zip(page["shard"].to_pylist(), page["boxes"]):
                bounds = np.frombuffer(packed_boxes.as_py()).reshape(2, -1, cells.width)
                query_idx = np.flatnonzero(
                    records["place"] != cells.cell_of_shard[shard_id]
                )
                hits = BoundingBoxIndex(*bounds).reached_by(
                    records["x"][query_idx], records["radius"][query_idx]
                )
                matches.append(
                    (records["id"][query_idx[hits]], np.full(len(hits), shard_id))
                )
            return dict(zip(("id", "shard"), map(np.concatenate, zip(*matches))))

        # Pages are replicated per task, so give a task about as many queries as a page has boxes.
        boxes_per_page = int(np.add.reduceat(box_sizes, page_starts).max()) // (
            16 * cells.width
        )
        return cogroup_with_model(
            queries,
            boxes_df.select(F.col("key").alias("shard"), "boxes").join(
                pages_df, "shard"
            ),
            host_count=len(page_starts),
            route=route,
            meet=find_candidate_shards,
            schema="id bigint, shard bigint",
            visitors_per_task=max(QUERIES_PER_TASK, boxes_per_page),
        )

    def _search(self, queries: CachedBlocks, route: Route) -> DataFrame:
        cells, k = self._cells, self["k"]

        def search_shard(
            shard_id: int, packed_rows: pa.Table, packed_queries: pa.Table
        ) -> dict[str, np.ndarray]:
            train_records = unpack_records(packed_rows, cells.layout)
            query_records = unpack_records(packed_queries, cells.query_layout)
            index = Shard(
                train_records["x"], train_records["id"], k, cells.group_features
            )
            query_idx, neighbour_idx, distances = index.nearest(
                query_records["x"], query_records["radius"]
            )
            return {
                "id": query_records["id"][query_idx],
                "neighbour_id": train_records["id"][neighbour_idx],
                "distance": distances,
                "neighbour_label": train_records["label"][neighbour_idx].astype(
                    np.int32
                ),
                "cell": np.full(len(neighbour_idx), cells.cell_of_shard[shard_id]),
            }

        return cogroup_with_model(
            queries,
            self.table.filter(F.col("records").isNotNull()).drop("boxes"),
            host_count=len(cells.cell_of_shard),
            route=route,
            meet=search_shard,
            schema=_NEIGHBOURS_SCHEMA,
            visitors_per_task=QUERIES_PER_TASK,
        )

    def _best(self, candidates_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("id").orderBy("distance", "neighbour_id")
        )
        ranked_df = candidates_df.withColumn("neighbour_rank", rank)
        return materialize(ranked_df.filter(F.col("neighbour_rank") <= self["k"]))


class NearestNeighbours(Stage, HasIdCol, HasSeed, Estimator):
    """Indexes rows for Euclidean search. Only ``k`` affects exact results; other params tune speed.

    Large cells suit exact search, as fewer queries span cells; small cells suit approximate search.
    """

    k = param("k", "number of neighbours")
    rowsPerCell = param(
        "rowsPerCell", "number of training rows that a cell is meant to hold"
    )
    groupFeatures = param(
        "groupFeatures", "indices of features, such as ids, that fix many others"
    )
    defaults = {"k": 5, "rowsPerCell": 16_384, "groupFeatures": [], "seed": 0}

    def _fit(self, dataset: DataFrame) -> NeighboursModel:
        with CachedBlocks(
            dataset, self.getFeaturesCol(), self.getLabelCol(), self["idCol"]
        ) as blocks:
            if not blocks.count:
                raise ValueError("There are no training rows to index")
            num_cells = min(
                max(math.ceil(blocks.count / self["rowsPerCell"]), MIN_CELLS), MAX_CELLS
            )
            group_features = self["groupFeatures"]
            centroids_and_sizes = occupied_cells(
                blocks, num_cells, self.getSeed(), group_features or slice(None)
            )
            cells = _CellIndex(
                *centroids_and_sizes, self["rowsPerCell"], blocks.width, group_features
            )
            records_df = materialize(
                blocks.map(cells.file, PACKED_RECORDS_SCHEMA, together=16)
            )
        boxes_df = records_df.groupBy("key").applyInArrow(
            lambda packed_rows: _compute_bounding_boxes(cells, packed_rows),
            "key bigint, boxes binary",
        )
        model = NeighboursModel(
            records_df.unionByName(materialize(boxes_df), allowMissingColumns=True),
            centroids=cells.centroids.tolist(),
            cellSizes=cells.sizes.tolist(),
            width=cells.width,
        )
        return self._copyValues(model)


def _compute_bounding_boxes(cells: _CellIndex, packed_rows: pa.Table) -> pa.Table:
    """Compute lower, then upper bounds per group in a shard, or for the whole shard if ungrouped."""
    records = unpack_records(packed_rows, cells.layout)
    bounds = records["x"].min(axis=0), records["x"].max(axis=0)
    if cells.group_features:
        boxes = Shard(records["x"], records["id"], 1, cells.group_features).boxes
        bounds = boxes.lows, boxes.highs
    return pa.table(
        {"key": packed_rows["key"][:1], "boxes": [np.array(bounds).tobytes()]}
    )
