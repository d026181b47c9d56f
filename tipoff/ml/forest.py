"""Fully grown decision trees and forests, stored as a DataFrame.

A tree grown until its leaves are pure has about as many nodes as there are rows. MLlib builds and
broadcasts every node from the driver, which does not scale to such trees. Here the driver holds
only each tree's upper levels (the *top tree*), while tasks grow and store its *subtrees*; see
``tipoff.ml.groves``. Trees that are small enough are broadcast for scoring; otherwise rows are
shuffled to their subtrees.

Each top-tree leaf covers roughly one task's rows. Trees are trained in *tree groups*, sized to keep
the total number of top-tree leaves near ``LEAVES_PER_GROVE`` and the shuffled row copies within
``WAVE_BYTES``. Each group's shuffle files are released before the next group is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.ml.binning import binned_blocks, pack_bins, to_bins, unpack_bins
from tipoff.ml.blocks import Block, CachedBlocks
from tipoff.ml.groves import TreeGroup, Subtree
from tipoff.ml.parcels import unpack_records, make_records, cogroup_with_model
from tipoff.ml.row_sets import TrainingProblem, all_rows
from tipoff.ml.stages import HasIdCol, Stage, TableModel, param, normalise_to_unit_sum
from tipoff.ml.tree_nodes import ROUTING_FIELDS, TREE_STRIDE, SplitRule, route_to_leaves
from tipoff.sources.local import create_local_dataframe
from tipoff.sources.scratch import WAVE_BYTES, materialize, release_shuffles

MAX_DEPTH = 30
# Maximum number of (row, feature) pairs that a subtree task sorts per level.
CELLS_PER_TASK = 4_000_000
# Maximum fraction of rows assigned to one subtree, even for small datasets.
MAX_SUBTREE_SHARE = 1 / 3
LEAVES_PER_GROVE = 100_000
SCORED_ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20
# Votes are summed as integers in units of 1 / VOTE_SCALE, so the result is order-independent.
VOTE_SCALE = 2**48

_TOP_TREE_KEY = -1
_KEY_AND_LABEL_BYTES = 9
_TREE_PARTS_SCHEMA = "key bigint, records binary, tree bigint, gains array<double>"
_VOTES_SCHEMA = "id bigint, vote bigint"
_HELD_OUT_VOTES_SCHEMA = "problem bigint, id bigint, label tinyint, vote bigint"
_STORED_NODE_DTYPE = np.dtype(ROUTING_FIELDS)


class ForestModel(TableModel):
    """Averages leaf probabilities over trees. ``table`` holds each group's top trees and subtrees."""

    edges = param("edges", "bin thresholds of each feature")
    groveSizes = param("groveSizes", "number of trees in each grove")
    importances = param(
        "importances", "mean over trees of each feature's share of the Gini gain"
    )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the impurity decrease, averaged over the trees."""
        return DenseVector(self["importances"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges = self["edges"]
        group_sizes = self["groveSizes"]
        with CachedBlocks(dataset, self.getFeaturesCol(), key=self["idCol"]) as raw:
            binned = raw.mapped(
                lambda block: block._replace(features=to_bins(edges, block.features)),
                together=32,
            )
        with binned:
            vote_dfs = _materialize_sequentially(
                self._votes(binned, *group)
                .groupBy("id")
                .agg(F.sum("vote").alias("vote"))
                for group in enumerate(group_sizes)
            )
        mean_vote = F.sum("vote") / (VOTE_SCALE * sum(group_sizes))
        probability_df = (
            reduce(DataFrame.union, vote_dfs)
            .groupBy("id")
            .agg(mean_vote.alias("chance"))
        )
        return self._join_probability(dataset, probability_df)

    def _votes(self, blocks: CachedBlocks, group_id: int, trees: int) -> DataFrame:
        parts_df = self.table.filter(F.col("grove") == group_id)
        if parts_df.agg(F.sum(F.length("records"))).first()[0] > MAX_BROADCAST_BYTES:
            return self._votes_by_shuffle(blocks, parts_df, trees)
        nodes_bc = blocks.spark.sparkContext.broadcast(
            _assemble_tree_group(parts_df.toArrow())
        )

        def score_block(block: Block) -> Iterator[pa.RecordBatch]:
            total = sum(
                _leaf_votes(nodes_bc.value, root, block.features)
                for root in range(trees)
            )
            yield pa.record_batch({"id": block.keys, "vote": total})

        return blocks.map(score_block, _VOTES_SCHEMA)

    def _votes_by_shuffle(
        self, blocks: CachedBlocks, parts_df: DataFrame, trees: int
    ) -> DataFrame:
        top_nodes = unpack_records(
            parts_df.filter(F.col("key") == _TOP_TREE_KEY).toArrow(), _STORED_NODE_DTYPE
        )
        width = blocks.width
        row_dtype = np.dtype([("id", "i8"), ("bins", "u2", (math.ceil(width / 3),))])

        def route_rows(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            rows = make_records(
                row_dtype, id=block.keys, bins=pack_bins(block.features)
            )
            for root in range(trees):
                yield route_to_leaves(
                    top_nodes, np.full(len(rows), root), block.features
                ), rows

        def score_subtree(
            leaf: int, subtree: pa.Table, routed_rows: pa.Table
        ) -> dict[str, np.ndarray]:
            nodes = (
                unpack_records(subtree, _STORED_NODE_DTYPE)
                if len(subtree)
                else top_nodes[leaf : leaf + 1]
            )
            rows = unpack_records(routed_rows, row_dtype)
            votes = _leaf_votes(nodes, 0, unpack_bins(rows["bins"], width))
            return {"id": rows["id"].copy(), "vote": votes}

        return cogroup_with_model(
            blocks,
            parts_df,
            host_count=len(top_nodes),
            route=route_rows,
            meet=score_subtree,
            schema=_VOTES_SCHEMA,
            visitors_per_task=SCORED_ROWS_PER_TASK,
        )


class Forest(Stage, HasIdCol, HasSeed, Estimator):
    """Grows trees by Gini impurity until leaves are pure, cannot be split, or reach ``maxDepth``.

    The defaults fit a single decision tree. The model depends on the seed and the row ids,
    but not on partitioning, task retries or ``subtreeRows``.
    """

    numTrees = param("numTrees", "number of trees")
    bootstrap = param(
        "bootstrap", "whether each tree draws each row a Poisson(1) number of times"
    )
    sampleFeatures = param(
        "sampleFeatures", "whether a node draws sqrt(d) of the d features"
    )
    randomThresholds = param(
        "randomThresholds", "whether a node draws one threshold per feature"
    )
    maxDepth = param("maxDepth", f"greatest depth of a leaf, at most {MAX_DEPTH}")
    subtreeRows = param(
        "subtreeRows", "most rows that one task grows from, or None to choose"
    )
    defaults = {
        "numTrees": 1,
        "bootstrap": False,
        "sampleFeatures": False,
        "randomThresholds": False,
        "maxDepth": MAX_DEPTH,
        "subtreeRows": None,
        "seed": 0,
    }

    def held_out_votes(
        self, binned: CachedBlocks, problems: Sequence[TrainingProblem]
    ) -> DataFrame:
        """Return the summed ``vote`` by ``problem``, ``id`` and ``label`` for held-out rows.

        All problems must have the same number of columns, and their forests train in shared passes.
        Each row is scored by the task that grows its subtree, so no tree has to be stored.
        """

        def score_holdout(subtree: Subtree) -> pa.RecordBatch:
            rows = subtree.held_out
            votes = _leaf_votes(subtree.nodes, 0, rows.features)
            columns = [
                np.full(len(votes), subtree.problem),
                rows.keys,
                rows.labels,
                votes,
            ]
            return pa.record_batch(columns, ["problem", "id", "label", "vote"])

        def sum_votes(votes_df: DataFrame) -> DataFrame:
            return votes_df.groupBy("problem", "id", "label").agg(
                F.sum("vote").alias("vote")
            )

        vote_dfs = _materialize_sequentially(
            sum_votes(
                group.finish(
                    binned, group.crown(binned), score_holdout, _HELD_OUT_VOTES_SCHEMA
                )
            )
            for group in self._groves(binned, problems)
        )
        return (
            sum_votes(reduce(DataFrame.union, vote_dfs))
            if vote_dfs[1:]
            else vote_dfs[0]
        )

    def _rule(self, width: int) -> SplitRule:
        if self["maxDepth"] > MAX_DEPTH:
            raise ValueError(f"maxDepth must be at most {MAX_DEPTH}")
        max_features = math.isqrt(width) if self["sampleFeatures"] else width
        return SplitRule(
            width,
            max_features,
            self["randomThresholds"],
            self["maxDepth"],
            self.getSeed(),
        )

    def _groves(
        self, blocks: CachedBlocks, problems: Sequence[TrainingProblem]
    ) -> list[TreeGroup]:
        rule = self._rule(len(problems[0].columns))
        trees = list(product(range(len(problems)), range(self["numTrees"])))
        subtree_rows = self["subtreeRows"] or min(
            CELLS_PER_TASK // rule.slots, math.ceil(blocks.count * MAX_SUBTREE_SHARE)
        )
        max_trees_by_leaves = LEAVES_PER_GROVE * subtree_rows // (2 * blocks.count)
        max_trees_by_bytes = WAVE_BYTES // (
            blocks.count * (rule.width + _KEY_AND_LABEL_BYTES)
        )
        group_size = max(min(max_trees_by_leaves, max_trees_by_bytes), 1)
        return [
            TreeGroup(
                problems,
                trees[start : start + group_size],
                rule,
                self["bootstrap"],
                subtree_rows,
            )
            for start in range(0, len(trees), group_size)
        ]

    def _fit(self, dataset: DataFrame) -> ForestModel:
        columns = self.getFeaturesCol(), self.getLabelCol(), self["idCol"]
        with binned_blocks(dataset, *columns) as (edges, blocks):
            groups = self._groves(
                blocks, [TrainingProblem(all_rows, range(len(edges)))]
            )
            group_dfs = _materialize_sequentially(
                _grow_tree_group(group, blocks) for group in groups
            )
        indexed_dfs = (
            df.withColumn("grove", F.lit(index)) for index, df in enumerate(group_dfs)
        )
        parts_df = reduce(DataFrame.union, indexed_dfs)
        model = ForestModel(
            parts_df.filter(F.col("records").isNotNull()).select(
                "grove", "key", "records"
            ),
            edges=edges,
            groveSizes=[len(group.trees) for group in groups],
            importances=_importances(parts_df, self["numTrees"], len(edges)).tolist(),
        )
        return self._copyValues(model)


def _materialize_sequentially(group_dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Materialize each tree group's DataFrame, keeping one group's shuffle files at a time."""
    materialized_dfs = []
    for df in group_dfs:
        if materialized_dfs:
            release_shuffles(df.sparkSession)
        materialized_dfs.append(materialize(df))
    return materialized_dfs


def _grow_tree_group(group: TreeGroup, blocks: CachedBlocks) -> DataFrame:
    """Train a tree group and return its top trees, subtrees and per-tree feature gains."""
    top_nodes = group.crown(blocks)
    width = group.rule.width

    def sum_gains(nodes: np.ndarray) -> np.ndarray:
        return np.bincount(nodes["feature"], nodes["gain"], width)

    def serialise_subtree(subtree: Subtree) -> pa.RecordBatch:
        nodes = subtree.nodes
        values = (
            subtree.leaf,
            _stored(nodes),
            nodes["path"][0] // TREE_STRIDE,
            sum_gains(nodes),
        )
        return pa.record_batch(
            [[value] for value in values], ["key", "records", "tree", "gains"]
        )

    top_tree_rows = [(_TOP_TREE_KEY, _stored(top_nodes), None, None)] + [
        (
            None,
            None,
            tree,
            sum_gains(top_nodes[top_nodes["path"] // TREE_STRIDE == tree]),
        )
        for _, tree in group.trees
    ]
    subtrees_df = group.finish(blocks, top_nodes, serialise_subtree, _TREE_PARTS_SCHEMA)
    return subtrees_df.union(
        create_local_dataframe(blocks.spark, top_tree_rows, _TREE_PARTS_SCHEMA)
    )


def _leaf_votes(nodes: np.ndarray, root: int, bins: np.ndarray) -> np.ndarray:
    probability = nodes["share"][route_to_leaves(nodes, np.full(len(bins), root), bins)]
    return np.rint(probability * VOTE_SCALE).astype(np.int64)


def _assemble_tree_group(parts: pa.Table) -> np.ndarray:
    """Merge a tree group into one node array, attaching each subtree at its top-tree leaf."""
    parts = parts.sort_by("key")
    sizes = pc.binary_length(parts["records"]).to_numpy() // _STORED_NODE_DTYPE.itemsize
    nodes = unpack_records(parts, _STORED_NODE_DTYPE).copy()
    offsets = np.cumsum(sizes) - sizes
    nodes["left"] += np.repeat(offsets, sizes) * (nodes["left"] > 0)
    nodes[parts["key"].to_numpy()[1:]] = nodes[offsets[1:]]
    return nodes


def _stored(nodes: np.ndarray) -> bytes:
    return nodes[list(_STORED_NODE_DTYPE.names)].astype(_STORED_NODE_DTYPE).tobytes()


def _importances(parts_df: DataFrame, trees: int, width: int) -> np.ndarray:
    sums = (
        parts_df.select("tree", F.posexplode("gains").alias("feature", "gain"))
        .groupBy("tree", "feature")
        .agg(F.sum("gain").alias("gain"))
        .toArrow()
    )
    gains = np.zeros((trees, width))
    gains[sums["tree"].to_numpy(), sums["feature"].to_numpy()] = sums["gain"].to_numpy()
    return normalise_to_unit_sum(normalise_to_unit_sum(gains).sum(axis=0))
