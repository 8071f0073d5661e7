"""Union-find over an edge list, implemented with DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.operators.joins import broadcast_if_small
from zonemarts.sources.scratch import materialize_and_count

_STEPS_PER_PASS = 4


def find_roots(edges: DataFrame) -> DataFrame:
    """Return a ``node, root`` lookup for every non-root node, with a broadcast hint if small.

    ``edges`` has two integer columns, and a root is the smallest node of its connected component.
    Each iteration attaches roots to their smallest adjacent root (union), compresses paths (find),
    and rewrites the edges between the new roots. The number of roots with edges at least halves
    every two iterations.
    """
    active_edges, n_active = materialize_and_count(_orient_edges(edges.toDF("a", "b")))
    forest, n_nodes = active_edges.limit(0), 0
    while n_active:
        new_parents = active_edges.groupBy("node").agg(F.min("root").alias("root"))
        forest, n_nodes = materialize_and_count(forest.union(new_parents))
        forest = _compress_paths(forest, n_nodes)
        roots = broadcast_if_small(forest, n_nodes)
        root_edges = with_root(
            with_root(active_edges.toDF("a", "b"), roots, "a"), roots, "b"
        )
        active_edges, n_active = materialize_and_count(_orient_edges(root_edges))
    return broadcast_if_small(forest, n_nodes)


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str | None = None
) -> DataFrame:
    """Write the root of ``node_col`` to ``output_col``, overwriting ``node_col`` by default."""
    return (
        df.join(roots.toDF(node_col, "found_root"), node_col, "left")
        .withColumn(output_col or node_col, F.coalesce("found_root", node_col))
        .drop("found_root")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )


def _compress_paths(forest: DataFrame, n_nodes: int) -> DataFrame:
    """Apply pointer jumping, several steps per pass, until every node points to its root."""
    while True:
        parents = broadcast_if_small(forest.toDF("root", "above"), n_nodes)
        compressed = forest
        for _ in range(_STEPS_PER_PASS):
            compressed = compressed.join(parents, "root", "left").selectExpr(
                "node",
                "coalesce(above, root) AS root",
                "above IS NOT NULL AS has_moved",
            )
        compressed, n_updated = materialize_and_count(compressed, F.col("has_moved"))
        forest = compressed.drop("has_moved")
        if not n_updated:
            return forest
