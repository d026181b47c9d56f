"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)``, both of type long, to its component's ``root``.

    Each node merges into the node with the smallest hash among itself and its neighbours, and the
    edges between merged nodes form the next, smaller graph. Hashing breaks up ordered chains, so
    the number of iterations is logarithmic. Neighbours are reduced by partial aggregation and never
    collected, and joins read materialised tables so that adaptive execution can split skewed keys.
    """
    mappings = []
    edges = materialize(edges.select("a", "b"))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_least_neighbours(edges)))
        edges = materialize(_contract(edges, mappings[-1]))
    roots = mappings.pop()
    for mapping in reversed(mappings):
        later_roots = roots.toDF("root", "later_root")
        joined = mapping.join(later_roots, "root", "left")
        roots = materialize(
            joined.select("node", F.coalesce("later_root", "root").alias("root"))
        )
    return roots


def _least_neighbours(edges: DataFrame) -> DataFrame:
    min_hash_node = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(
        F.col("b")
    )
    nodes = edges.select(
        min_hash_node.alias("least"), F.explode(F.array("a", "b")).alias("node")
    )
    return nodes.groupBy("node").agg(
        F.min_by("least", F.xxhash64("least")).alias("root")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "root_a"), "a")
        .join(mapping.toDF("b", "root_b"), "b")
        .filter(F.col("root_a") != F.col("root_b"))
        .select(
            F.least("root_a", "root_b").alias("a"),
            F.greatest("root_a", "root_b").alias("b"),
        )
        .distinct()
    )
