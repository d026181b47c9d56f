"""Train many trees with shared passes over binned rows (after Panda et al., "PLANET", 2009).

The top levels of all trees are trained together, level by level, from per-node histograms
aggregated across the cluster. Once a node's rows fit in a task, that task trains its subtree.
Subtrees below splits on the same features have largely the same rows, so they are grouped into a
bucket, which receives one copy of each row regardless of how many of its trees sample that row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.ml.binning import BINS
from tipoff.ml.blocks import Block, CachedBlocks, concat_blocks
from tipoff.ml.hashing import poisson, uniform
from tipoff.ml.parcels import make_records, run_starts
from tipoff.ml.row_sets import TrainingProblem
from tipoff.ml.tree_nodes import (
    NODE_DTYPE,
    TREE_STRIDE,
    SparseHistogram,
    Level,
    WeightedSample,
    SplitRule,
    Splits,
    build_histogram,
    route_to_leaves,
)

# Levels with more histogram cells than this are shuffled by node instead of summed in one array.
SUMMED_CELLS = 1 << 19
NODES_PER_GROUP = 256
# A wide level has more histogram cells than a block has rows, so blocks are aggregated in batches.
# Nodes are processed in chunks small enough for their histogram to fit in the CPU cache.
BLOCKS_PER_COUNT, CELLS_PER_TABLE = 16, 1 << 13
# Maximum total subtree weight per bucket, and minimum number of buckets per tree group.
BUNDLE_WEIGHT, MIN_BUNDLES = 1_000_000, 12
# Subtrees can share a bucket if the same split features lead to their first ancestors with at most
# this fraction of the root's weight.
REGION_SHARE = 0.75

_COMPRESSION = "zstd"
_MERGED_TREES = 128


class Subtree(NamedTuple):
    """The ``nodes`` below a ``leaf`` of the top levels, and the holdout rows that reach it."""

    leaf: int
    problem: int
    nodes: np.ndarray
    held_out: Block


@dataclass(frozen=True)
class TreeGroup:
    """Trees trained in shared passes, each identified by (problem index, tree number).

    Their roots are the first nodes in the array returned by ``crown``.
    """

    problems: Sequence[TrainingProblem]
    trees: Sequence[tuple[int, int]]
    rule: SplitRule
    bootstrap: bool
    subtree_rows: int

    def crown(self, blocks: CachedBlocks) -> np.ndarray:
        """Train the top levels of all trees, down to nodes with weight at most ``subtree_rows``."""
        weight, positives = blocks.total(self._weigh_roots).T
        paths = (
            np.array([tree_number for _, tree_number in self.trees]) * TREE_STRIDE + 1
        )
        roots = make_records(
            NODE_DTYPE, path=paths, weight=weight, share=positives / weight.clip(min=1)
        )
        return self.rule.grow(
            roots, partial(self._split_level, blocks), self.subtree_rows
        )

    def finish(
        self,
        blocks: CachedBlocks,
        top_nodes: np.ndarray,
        to_batch: Callable[[Subtree], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Train the subtree below each leaf of ``top_nodes`` and convert it with ``to_batch``.

        The batches must match ``schema``. A leaf that still exceeds ``subtree_rows`` cannot be
        split, so its rows are not shuffled. It is converted locally instead, once for each block
        that contains any of its holdout rows.
        """
        node_buckets = self._bundles(top_nodes)
        width = blocks.width
        column_masks = self._needed_columns(top_nodes, node_buckets, width)

        def partition_by_bucket(block: Block) -> Iterator[pa.RecordBatch]:
            num_rows, bucket_row_ids = len(block.keys), []
            for root in range(len(self.trees)):
                _, leaf_ids, sample_weights, is_holdout = self._place(
                    top_nodes, root, block
                )
                rows = np.flatnonzero(
                    ((sample_weights > 0) | is_holdout) & (node_buckets[leaf_ids] >= 0)
                )
                bucket_row_ids.append(node_buckets[leaf_ids[rows]] * num_rows + rows)
                if len(bucket_row_ids) > _MERGED_TREES:
                    bucket_row_ids = [_distinct(bucket_row_ids)]
            bucket_ids, rows = np.divmod(_distinct(bucket_row_ids), num_rows)
            keys, starts = np.unique(bucket_ids, return_index=True)
            for key, bucket_rows in zip(keys.tolist(), np.split(rows, starts[1:])):
                subset = block.take(bucket_rows)
                payload = _compress_block(
                    subset._replace(features=subset.features * column_masks[key])
                )
                yield pa.record_batch(
                    {"key": pa.array([key], pa.int32()), "rows": [payload]}
                )

        def train_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            block = concat_blocks(
                _decompress_block(payload.as_buffer(), width)
                for payload in table["rows"]
            )
            leaves = np.flatnonzero(node_buckets == table["key"][0].as_py())
            return map(to_batch, self._subtrees(top_nodes, leaves, block))

        def convert_oversized_leaves(block: Block) -> Iterator[pa.RecordBatch]:
            subtrees = self._subtrees(top_nodes, oversized_leaves, block)
            return (
                to_batch(subtree) for subtree in subtrees if len(subtree.held_out.keys)
            )

        oversized_leaves = np.flatnonzero((top_nodes["left"] == 0) & (node_buckets < 0))
        result_df = (
            blocks.map(partition_by_bucket, "key int, rows binary")
            .repartitionById(len(column_masks), "key")
            .groupBy("key")
            .applyInArrow(train_bucket, schema)
        )
        return (
            result_df.union(blocks.map(convert_oversized_leaves, schema))
            if len(oversized_leaves)
            else result_df
        )

    def _draws(self, root: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return one tree's per-row sample weights and holdout mask."""
        problem_index, tree_number = self.trees[root]
        is_training = self.problems[problem_index].rows(block)
        sample_weights = (
            poisson(self.rule.seed, -1 - tree_number, block.keys)
            if self.bootstrap
            else 1
        )
        return is_training * sample_weights, ~is_training

    def _place(
        self, top_nodes: np.ndarray, root: int, block: Block
    ) -> tuple[np.ndarray, ...]:
        """Return one tree's binned features, leaf assignments, sample weights and holdout mask."""
        columns = self.problems[self.trees[root][0]].columns
        uses_all_columns = len(columns) == block.features.shape[1]
        bins = np.ascontiguousarray(
            block.features if uses_all_columns else block.features[:, columns]
        )
        return (
            bins,
            route_to_leaves(top_nodes, np.full(len(bins), root), bins),
            *self._draws(root, block),
        )

    def _weigh_roots(self, block: Block) -> np.ndarray:
        weights_per_tree = (
            self._draws(root, block)[0] for root in range(len(self.trees))
        )
        return np.array(
            [(weights.sum(), weights @ block.labels) for weights in weights_per_tree]
        )

    def _split_level(
        self, blocks: CachedBlocks, top_nodes: np.ndarray, level: Level
    ) -> Splits:
        paths = top_nodes["path"][level.nodes]
        cells_per_node = self.rule.slots * BINS
        roots = _roots_of(top_nodes)[level.nodes]
        num_cells = len(paths) * cells_per_node
        positions_by_root = {
            root: np.flatnonzero(roots == root) for root in np.unique(roots)
        }
        index_in_tree = np.full(len(top_nodes), -1)
        for positions in positions_by_root.values():
            index_in_tree[level.nodes[positions]] = np.arange(len(positions))
        chunk_size = max(CELLS_PER_TABLE // cells_per_node, 1)
        blocks_per_batch = min(
            len(paths) // (chunk_size * len(positions_by_root)) + 1, BLOCKS_PER_COUNT
        )

        def iter_histograms(block: Block) -> Iterator[SparseHistogram]:
            for root, positions in positions_by_root.items():
                bins, leaf_ids, sample_weights, _ = self._place(top_nodes, root, block)
                rows = np.flatnonzero(
                    (sample_weights > 0) & (index_in_tree[leaf_ids] >= 0)
                )
                sample = WeightedSample(bins, block.labels, sample_weights)
                node_indices = index_in_tree[leaf_ids[rows]]
                if len(positions) > chunk_size:
                    sorted_keys = np.sort(node_indices << 32 | rows)
                    node_indices = sorted_keys >> 32
                    rows = sorted_keys & (2**32 - 1)
                bounds = node_indices.searchsorted(
                    starts := range(0, len(positions), chunk_size)
                )[1:]
                for start, chunk_rows, indices in zip(
                    starts, np.split(rows, bounds), np.split(node_indices, bounds)
                ):
                    nodes = positions[start : start + chunk_size]
                    cell, *counts = build_histogram(
                        level.features[nodes], sample, chunk_rows, indices - start
                    )
                    offsets = (nodes - np.arange(len(nodes))) * cells_per_node
                    yield SparseHistogram(
                        cell + offsets[cell // cells_per_node], *counts
                    )

        def build_dense_histogram(block: Block) -> np.ndarray:
            sums = np.zeros((2, num_cells), np.int64)
            for cell, *counts in iter_histograms(block):
                sums[:, cell] = counts
            return sums

        def find_best_splits(table: pa.Table) -> pa.Table:
            sorted_table = table.sort_by("cell")
            histogram = SparseHistogram(
                *(sorted_table[name].to_numpy() for name in SparseHistogram._fields)
            )
            return pa.table(self.rule.best_splits(histogram, paths)._asdict())

        if num_cells <= SUMMED_CELLS:
            sums = blocks.total(build_dense_histogram, blocks_per_batch)
            nonzero_cells = np.flatnonzero(sums[0])
            return self.rule.best_splits(
                SparseHistogram(nonzero_cells, *sums[:, nonzero_cells]), paths
            )
        splits = (
            blocks.map(
                lambda block: (
                    pa.record_batch(histogram._asdict())
                    for histogram in iter_histograms(block)
                ),
                _bigint_schema(SparseHistogram._fields),
                BLOCKS_PER_COUNT,
            )
            .groupBy("cell")
            .agg(F.sum("weight").alias("weight"), F.sum("positives").alias("positives"))
            .withColumn("group", F.expr(f"cell div {cells_per_node * NODES_PER_GROUP}"))
            .groupBy("group")
            .applyInArrow(find_best_splits, _bigint_schema(Splits._fields))
            .toArrow()
            .sort_by("place")
        )
        return Splits(*(splits[name].to_numpy() for name in Splits._fields))

    def _bundles(self, top_nodes: np.ndarray) -> np.ndarray:
        """Return a bucket ID for each leaf that fits in a task, and -1 for all other nodes."""
        regions = self._regions(top_nodes)
        weights = top_nodes["weight"]
        leaves = np.flatnonzero(
            (top_nodes["left"] == 0) & (weights <= self.subtree_rows)
        )
        max_weight = min(BUNDLE_WEIGHT, weights[leaves].sum() / MIN_BUNDLES)
        node_buckets = np.full(len(top_nodes), -1)
        bucket_id = -1
        bucket_weight = 0
        current_region = None
        for leaf in leaves[np.lexsort((top_nodes["share"][leaves], regions[leaves]))]:
            if (
                regions[leaf] != current_region
                or bucket_weight + weights[leaf] > max_weight
            ):
                bucket_id = bucket_id + 1
                bucket_weight = 0
                current_region = regions[leaf]
            node_buckets[leaf], bucket_weight = bucket_id, bucket_weight + weights[leaf]
        return node_buckets

    def _regions(self, top_nodes: np.ndarray) -> np.ndarray:
        """Hash each node's row set with the split features and sides of its high-weight ancestors."""
        row_sets = list(dict.fromkeys(problem.rows for problem in self.problems))
        columns = np.array([problem.columns for problem in self.problems])
        roots = _roots_of(top_nodes)
        problem_indices = np.array(self.trees)[roots, 0]
        regions = np.array([row_sets.index(problem.rows) for problem in self.problems])[
            problem_indices
        ]
        is_high_weight = top_nodes["weight"] > REGION_SHARE * top_nodes["weight"][roots]
        for parents in _iter_split_levels(top_nodes):
            split_key = (
                regions[parents],
                columns[problem_indices[parents], top_nodes["feature"][parents]],
            )
            for side in (0, 1):
                child_hash = (uniform(*split_key, side) * 2**53).astype(np.int64)
                regions[top_nodes["left"][parents] + side] = np.where(
                    is_high_weight[parents], child_hash, split_key[0]
                )
        return regions

    def _needed_columns(
        self, top_nodes: np.ndarray, node_buckets: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a mask per bucket that excludes columns used only by trees in other buckets."""
        columns = np.array([problem.columns for problem in self.problems])
        is_bucketed = node_buckets >= 0
        problem_indices = np.array(self.trees)[_roots_of(top_nodes)[is_bucketed], 0]
        column_masks = np.ones((node_buckets.max(initial=0) + 1, width), bool)
        column_masks[:, np.unique(columns)] = False
        column_masks[node_buckets[is_bucketed, None], columns[problem_indices]] = True
        return column_masks

    def _subtrees(
        self, top_nodes: np.ndarray, leaves: np.ndarray, block: Block
    ) -> Iterator[Subtree]:
        roots = _roots_of(top_nodes)[leaves]
        for root in np.unique(roots):
            bins, leaf_ids, sample_weights, is_holdout = self._place(
                top_nodes, root, block
            )
            tree_block = block._replace(features=bins)
            for leaf in leaves[roots == root].tolist():
                nodes = top_nodes[leaf : leaf + 1]
                leaf_rows = np.flatnonzero(leaf_ids == leaf)
                if nodes["weight"][0] <= self.subtree_rows:
                    in_bag = leaf_rows[sample_weights[leaf_rows] > 0]
                    sample = WeightedSample(
                        bins[in_bag],
                        block.labels[in_bag],
                        sample_weights[in_bag].astype(np.uint8),
                    )
                    nodes = self.rule.grow_from(nodes, sample)
                holdout = tree_block.take(leaf_rows[is_holdout[leaf_rows]])
                yield Subtree(leaf, self.trees[root][0], nodes, holdout)


def _iter_split_levels(top_nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of the internal nodes at each level, starting from the roots."""
    nodes = np.flatnonzero(top_nodes["path"] % TREE_STRIDE == 1)
    while len(parents := nodes[top_nodes["left"][nodes] > 0]):
        yield parents
        nodes = np.add.outer(top_nodes["left"][parents], [0, 1]).ravel()


def _roots_of(top_nodes: np.ndarray) -> np.ndarray:
    roots = np.arange(len(top_nodes))
    for parents in _iter_split_levels(top_nodes):
        roots[np.add.outer(top_nodes["left"][parents], [0, 1])] = roots[parents, None]
    return roots


def _distinct(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[run_starts(values)]


def _compress_block(block: Block) -> bytes:
    """Compress a block of binned rows, byte-shuffling the keys so that constant bytes form runs."""
    keys = block.keys.view(np.uint8).reshape(-1, 8).T
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, _COMPRESSION) as stream:
        for array in (block.features, block.labels, keys):
            stream.write(array.tobytes())
    return sink.getvalue().to_pybytes()


def _decompress_block(payload: pa.Buffer, width: int) -> Block:
    data = np.frombuffer(
        pa.CompressedInputStream(payload, _COMPRESSION).read(), np.uint8
    )
    num_rows = len(data) // (width + 9)
    features, labels, keys = np.split(data, [num_rows * width, num_rows * (width + 1)])
    keys = np.ascontiguousarray(keys.reshape(8, num_rows).T).view(np.int64).ravel()
    return Block(features.reshape(num_rows, width), labels.view(np.int8), keys)


def _bigint_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)
