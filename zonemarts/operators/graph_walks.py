"""Iterative graph algorithms that propagate values along ``src, dst`` edges.

Each iteration's state is materialized, which truncates lineage so that losing an executor costs at
most one iteration.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.columns import PAIR, canonical_pair, constant_array
from zonemarts.operators.joins import (
    skew_lookup_join,
    shuffle_partitions,
    hash_repartition,
    tiled_join,
)
from zonemarts.sources.literals import create_empty_dataframe
from zonemarts.sources.scratch import (
    LoopState,
    materialize,
    materialize_all,
    materialize_and_count,
    new_scratch_path,
)
from zonemarts.sources.tables import AppendOnlyTable

# A hub's degree exceeds both this threshold and half the size of an average shuffle partition.
HUB_DEGREE = 20_000
_PARTS_PER_LIMIT = 4
# A node's two-hop neighbourhood is collected only if it has at most this many walks of length 2.
RING_WALKS = 8192
# Number of k-core decomposition iterations between counts of the converged nodes.
SETTLING_STEPS = 4


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``src, degree`` for each node with an outgoing edge."""
    return edges.groupBy("src").agg(F.count("*").alias("degree"))


def _hint_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as a broadcast would go through the driver on every iteration."""
    return rows.hint("merge")


class Adjacency:
    """Context manager that caches materialized, distinct edges for reuse across iterations.

    The edges are partitioned and sorted by source, so each iteration shuffles only the node state.
    To avoid skewed partitions, a hub's edges are salted and its state is replicated for each salt
    value. The number of hubs is at most twice the number of partitions.
    """

    def __init__(self, edges: DataFrame) -> None:
        max_hubs = 2 * shuffle_partitions(edges.sparkSession)
        top_counts = (
            edges.rollup("src").count().orderBy(F.desc("count")).take(max_hubs + 1)
        )
        hub_threshold = max(
            max((count for _, count in top_counts), default=0) / max_hubs, HUB_DEGREE
        )
        hubs = {
            node: count
            for node, count in top_counts
            if node is not None and count > hub_threshold
        }
        self._key, self._parts = ["src"], None
        if hubs:
            n_salts = math.ceil(_PARTS_PER_LIMIT * max(hubs.values()) / hub_threshold)
            self._key = ["src", "part"]
            self._parts = F.when(F.col("src").isin(*hubs), n_salts).otherwise(1)
            edges = edges.withColumn("part", F.pmod(F.hash("dst"), self._parts))
        self._edges = hash_repartition(edges, *self._key).sortWithinPartitions(
            self._key
        )

    def __enter__(self) -> Adjacency:
        self._edges.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Join the node state, one row per ``src``, to each of the node's outgoing edges."""
        if self._parts is not None:
            state = state.withColumn(
                "part", F.explode(F.sequence(F.lit(0), self._parts - 1))
            )
        return self._edges.join(_hint_merge_join(state), self._key).drop("part")


def _propagate_mass(edges: DataFrame, nodes: DataFrame, steps: int) -> DataFrame:
    """Propagate unit mass from every node, returning ``length, node, mass`` per walk length."""
    mass_by_length = [nodes.selectExpr("0 AS length", "node", "1D AS mass")]
    out_degrees = nodes.selectExpr("node AS src", "out_links")
    with Adjacency(
        skew_lookup_join(edges, out_degrees, "src", f"out_links > {HUB_DEGREE}")
    ) as graph:
        for _ in range(steps):
            messages = graph.send(mass_by_length[-1].withColumnRenamed("node", "src"))
            received = messages.groupBy(
                F.expr("length + 1 AS length"), F.expr("dst AS node")
            )
            mass_by_length.append(
                materialize(received.agg(F.expr("sum(mass / out_links) AS mass")))
            )
    return reduce(DataFrame.union, mass_by_length)


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Run exactly ``steps`` PageRank iterations and return ``node, score, in_links, out_links``.

    Scores start uniform. In each iteration, mass that is not propagated along an edge teleports
    uniformly, so the scores sum to 1. A score is thus the sum of all earlier teleport masses, each
    propagated one hop per iteration since. The walks can therefore be computed first, without a
    global aggregate per iteration, and weighted afterwards.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, src, true, dst, false) AS (node, out)"
    ).groupBy("node")
    nodes = materialize(
        endpoints.agg(
            F.expr("count_if(NOT out) AS in_links"),
            F.expr("count_if(out) AS out_links"),
        )
    )
    walks = _propagate_mass(edges, nodes, steps)
    damped = walks.withColumn("mass", F.expr(f"mass * pow({damping}D, length)"))
    totals = dict(damped.groupBy("length").sum("mass").collect())
    teleport_weights: list[float] = []
    for _ in range(steps + 1):
        propagated = sum(
            weight * totals.get(length, 0)
            for length, weight in enumerate(teleport_weights, start=1)
        )
        teleport_weights.insert(0, (1 - propagated) / totals.get(0, 1))
    score = F.sum(
        F.get(constant_array(teleport_weights, "double"), "length") * F.col("mass")
    )
    return damped.groupBy("node").agg(score.alias("score")).join(nodes, "node")


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over materialized bidirectional edges.

    ``sources`` is a single column of distinct nodes. Returns each reachable ``node`` with its
    nearest ``source`` (lowest id on a tie) and the distance in ``hops``.
    """

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy("dst").agg(F.expr("min(source) AS source"))

    initial_state = sources.toDF("node").selectExpr("node", "node AS source")
    return _breadth_first_search(
        edges, initial_state, "source bigint", aggregate_messages
    )


def propagate_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate integer labels from ``seeds`` (``node, label``) over materialized edges.

    Each node takes the most frequent ``label`` among its previously visited neighbours (lowest on a
    tie), with that label's count as ``votes`` and its distance as ``hops``. Edges must be
    bidirectional, except that edges into a seed may be omitted.
    """

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        most_frequent = F.expr("min(struct(-count AS against, label)) AS best")
        top_labels = (
            messages.groupBy("dst", "label").count().groupBy("dst").agg(most_frequent)
        )
        return top_labels.selectExpr("dst", "best.label", "-best.against AS votes")

    initial_state = seeds.selectExpr("node", "label", "0L AS votes")
    return _breadth_first_search(
        edges, initial_state, "label int, votes bigint", aggregate_messages
    )


def _breadth_first_search(
    edges: DataFrame,
    initial_state: DataFrame,
    value_schema: str,
    aggregate_messages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``node, hops`` and the ``value_schema`` columns for each reachable node.

    ``aggregate_messages`` reduces the incoming values to one row per ``dst``.
    """
    spark = edges.sparkSession
    visited = AppendOnlyTable(
        spark,
        new_scratch_path(spark, "levels"),
        f"node bigint, hops int, {value_schema}",
    )
    frontier = visited.append(initial_state.withColumn("hops", F.lit(0)), 0)
    prev_frontier = frontier.limit(0)
    with Adjacency(edges) as graph:
        for level in itertools.count(1):
            if frontier.isEmpty():
                return visited.read()
            aggregated = aggregate_messages(
                graph.send(frontier.withColumnRenamed("node", "src"))
            )
            candidates = aggregated.withColumnRenamed("dst", "node").withColumn(
                "hops", F.lit(level)
            )
            # With bidirectional edges, only nodes from the last two levels can be revisited.
            unvisited = candidates.join(
                frontier.union(prev_frontier), "node", "left_anti"
            )
            prev_frontier, frontier = frontier, visited.append(unvisited, level)


def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute the k-core decomposition of materialized bidirectional edges: ``node, degree, core``.

    A node's estimate starts at its degree and is lowered to the largest k such that k neighbours
    have an estimate of at least k. This converges to the exact core number (Montresor, De Pellegrini
    and Miorandi, 2013). Each iteration evaluates only the nodes whose support has just decreased,
    and materializes only the lowered estimates.

    Later updates stay between an iteration's lowest new estimate and the highest estimate that it
    lowered. Nodes outside that range have converged, and are pruned once they are half of the graph.
    """
    spark, converged = edges.sparkSession, []
    nodes, n_nodes = materialize_and_count(
        degrees(edges).selectExpr("*", "degree AS core")
    )
    active_nodes = nodes
    support = create_empty_dataframe(spark, "src bigint, heard bigint, count bigint")
    while True:
        with Adjacency(edges) as graph:
            nodes, active_nodes, is_pending = _iterate_until_half_converged(
                graph, nodes, n_nodes, active_nodes, support
            )
        converged.append(nodes.filter(~is_pending))
        if active_nodes is None:
            cores = reduce(DataFrame.union, converged)
            return cores.selectExpr("src AS node", "degree", "int(core) AS core")
        nodes, n_nodes = materialize_and_count(nodes.filter(is_pending))
        out_edges = _hint_merge_join(
            edges.join(_hint_merge_join(nodes), "src", "left_semi")
        )
        edges_to_converged = out_edges.join(
            converged[-1].selectExpr("src AS dst", "core AS heard"), "dst"
        )
        edges, support = materialize_all(
            out_edges.join(nodes.selectExpr("src AS dst"), "dst", "left_semi"),
            support.union(edges_to_converged.groupBy("src", "heard").count()),
        )


def _iterate_until_half_converged(
    graph: Adjacency,
    start: DataFrame,
    n_nodes: int,
    active_nodes: DataFrame,
    support: DataFrame,
) -> tuple[DataFrame, DataFrame | None, Column]:
    """Update core estimates until at least half of the nodes have converged.

    ``support`` counts the neighbours that converged earlier. Returns the updated nodes, the nodes
    to evaluate next (``None`` once all have converged), and a predicate for the unconverged nodes.
    """
    loop, nodes = LoopState(start.sparkSession), start
    updates = create_empty_dataframe(start.sparkSession, "src bigint, after bigint")
    cumulative_count = F.sum("count").over(
        Window.partitionBy("src").orderBy(F.desc("heard"))
    )
    for iteration in itertools.count(1):
        active_state = active_nodes.select("src", "core")
        estimates = (
            _hint_merge_join(graph.send(active_state))
            .join(nodes.selectExpr("src AS dst", "core AS heard", "1L AS count"), "dst")
            .unionByName(
                active_state.join(_hint_merge_join(support), "src"),
                allowMissingColumns=True,
            )
            .groupBy("src", "core", F.least("heard", "core").alias("heard"))
            .agg(F.expr("sum(count) AS count"))
            .withColumn("after", F.least("heard", cumulative_count))
            .unionByName(updates.select("src", "after"), allowMissingColumns=True)
            .groupBy("src")
            .agg(
                F.expr(
                    "coalesce(max(after) FILTER (WHERE core > 0), max(after)) AS after"
                ),
                F.expr("max(core) AS before"),
                F.expr("count(*) > count(core) AS fell_earlier"),
            )
        )
        updates = loop.advance(estimates.filter("after < before OR fell_earlier"))
        nodes = start.join(_hint_merge_join(updates), "src", "left").selectExpr(
            "src", "degree", "coalesce(after, core) AS core"
        )
        changed = updates.filter("after < before")
        lower_bound, upper_bound = changed.agg(F.min("after"), F.max("before")).first()
        if lower_bound is None:
            return nodes, None, F.lit(False)
        active_nodes = (
            _hint_merge_join(graph.send(changed))
            .join(nodes.selectExpr("src AS dst", "core"), "dst")
            .filter("after < core AND core <= before")
            .selectExpr("dst AS src", "core")
            .distinct()
        )
        is_pending = F.col("core").between(lower_bound + 1, upper_bound)
        if (
            iteration % SETTLING_STEPS == 0
            and 2 * nodes.filter(is_pending).count() <= n_nodes
        ):
            return nodes, materialize(active_nodes), is_pending


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, triangles`` for materialized bidirectional edges.

    Each edge is oriented away from its lower-degree endpoint. This bounds the out-degree at
    sqrt(2 * edges), leaves hubs with almost no outgoing edges, and finds each triangle exactly once.
    """
    node_degrees = materialize(degrees(edges))
    out_neighbours = materialize(
        edges.join(node_degrees, "src")
        .join(node_degrees.toDF("dst", "dst_degree"), "dst")
        .filter("degree < dst_degree OR (degree = dst_degree AND src < dst)")
        .groupBy("src")
        .agg(F.collect_list("dst").alias("above"))
    )
    # The merge hint keeps the exploded side, whose size Spark can't estimate, from being broadcast.
    triangle_nodes = (
        out_neighbours.withColumn("dst", F.explode("above"))
        .hint("merge")
        .join(out_neighbours.toDF("dst", "above_dst"), "dst")
        .select(
            "src",
            "dst",
            F.explode(F.array_intersect("above", "above_dst")).alias("top"),
        )
        .select(F.explode(F.array("src", "dst", "top")).alias("src"))
    )
    counts = node_degrees.join(triangle_nodes.groupBy("src").count(), "src", "left")
    return counts.selectExpr("src AS node", "degree", "coalesce(count, 0) AS triangles")


def pair_hops(pairs: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Return the shortest-path ``hops`` for distinct pairs, or null if it exceeds ``max_hops``.

    Uses a bidirectional search: each endpoint's one- and two-hop neighbourhoods are collected once
    and intersected. Pairs with an endpoint next to a hub, whose neighbourhood would be too large,
    fall back to an iterative search, as do all pairs when ``max_hops`` exceeds 4. ``edges`` must be
    materialized and bidirectional.
    """
    node_degrees, query_pairs = materialize_all(degrees(edges), pairs.select(PAIR))
    if max_hops > 4:
        return _compute_hops_iteratively(query_pairs, edges, node_degrees, max_hops)
    neighbourhoods = _two_hop_neighbourhoods(
        query_pairs.select(F.explode(F.array(PAIR)).alias("src")).distinct(),
        edges,
        node_degrees,
    )
    hops_expr = """CASE
        WHEN array_contains(left_one, user_right) THEN 1
        WHEN arrays_overlap(left_one, right_one) THEN 2
        WHEN arrays_overlap(left_one, right_two) THEN 3
        WHEN arrays_overlap(left_two, right_two) THEN 4
    END AS hops"""
    resolved = materialize(
        query_pairs.join(
            neighbourhoods.toDF("user_left", "left_one", "left_two"), "user_left"
        )
        .join(neighbourhoods.toDF("user_right", "right_one", "right_two"), "user_right")
        .selectExpr(*PAIR, hops_expr)
    ).withColumn("hops", F.expr(f"IF(hops <= {max_hops}, hops, NULL)"))
    remaining, n_remaining = materialize_and_count(
        query_pairs.join(resolved, PAIR, "left_anti")
    )
    return (
        resolved.union(
            _compute_hops_iteratively(remaining, edges, node_degrees, max_hops)
        )
        if n_remaining
        else resolved
    )


def _two_hop_neighbourhoods(
    nodes: DataFrame, edges: DataFrame, node_degrees: DataFrame
) -> DataFrame:
    """Collect one- and two-hop neighbours of each ``src`` with at most ``RING_WALKS`` two-hop walks."""
    first_hops = materialize(
        edges.join(nodes, "src").join(node_degrees.toDF("dst", "degree"), "dst")
    )
    walk_counts = first_hops.groupBy("src").agg(F.sum("degree").alias("walks"))
    first_hops = first_hops.join(
        materialize(walk_counts.filter(f"walks <= {RING_WALKS}")), "src", "left_semi"
    )
    second_hops = edges.toDF("dst", "next").join(
        materialize(first_hops.select("dst").distinct()), "dst"
    )
    return materialize(
        first_hops.join(
            second_hops.groupBy("dst").agg(F.collect_list("next").alias("nexts")), "dst"
        )
        .groupBy("src")
        .agg(
            F.expr("collect_list(dst) AS one"),
            F.expr("array_distinct(flatten(collect_list(nexts))) AS two"),
        )
    )


def _compute_hops_iteratively(
    query_pairs: DataFrame, edges: DataFrame, node_degrees: DataFrame, max_hops: int
) -> DataFrame:
    """Compute shortest-path lengths by expanding one hop at a time.

    Two nodes are within n hops if a neighbour of one is within n - 1 of the other. The search always
    expands the lower-degree endpoint and deduplicates the resulting pairs, so a hub is expanded
    only when paired with another hub.
    """
    adjacent_pairs = edges.filter("src > dst").toDF(*PAIR)

    def compute_hops(pairs: DataFrame, hop_limit: int) -> DataFrame:
        if hop_limit == 1:
            return pairs.join(adjacent_pairs, PAIR, "left_semi").withColumn(
                "hops", F.lit(1)
            )
        oriented = materialize(
            pairs.join(node_degrees.toDF("user_left", "left_degree"), "user_left")
            .join(node_degrees.toDF("user_right", "right_degree"), "user_right")
            .selectExpr(
                "IF(left_degree < right_degree, user_left, user_right) AS src",
                "IF(left_degree < right_degree, user_right, user_left) AS goal",
            )
        )
        expanded = tiled_join(oriented, edges, ["src"]).filter("dst <> goal")
        expanded = expanded.select("src", "goal", *canonical_pair("dst", "goal"))
        if hop_limit == 2:
            resolved = compute_hops(expanded, 1)
        else:
            subpaths = compute_hops(expanded.select(PAIR).distinct(), hop_limit - 1)
            resolved = expanded.join(materialize(subpaths), PAIR)
        indirect = resolved.select(
            *canonical_pair("src", "goal"), F.expr("hops + 1 AS hops")
        )
        direct = compute_hops(oriented.select(canonical_pair("src", "goal")), 1)
        return direct.union(indirect).groupBy(PAIR).agg(F.expr("min(hops) AS hops"))

    return query_pairs.join(compute_hops(query_pairs, max_hops), PAIR, "left")
