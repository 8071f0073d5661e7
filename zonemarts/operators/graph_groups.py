"""Graph algorithms that group nodes by contracting bidirectional ``src, dst`` edges.

Each level merges nodes under leaders and rewrites the edges between the leaders. The graph shrinks
by a constant factor per level, so even a long chain needs only O(log n) levels. Every level is
materialized, which lets Spark split joins that are skewed by a hub or a large group.
"""

from __future__ import annotations

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.sources.scratch import LoopState, materialize, materialize_and_count

# Community merging stops once a level improves modularity by less than this.
MIN_MODULARITY_GAIN = 0.02


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Sum edge weights between leaders; edges within a group become a self-loop on its leader."""
    return (
        edges.join(leaders.toDF("src", "src_leader"), "src")
        .join(leaders.toDF("dst", "dst_leader"), "dst")
        .selectExpr("src_leader AS src", "dst_leader AS dst", "weight")
        .groupBy("src", "dst")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _with_transitive_targets(merge_targets: DataFrame) -> DataFrame:
    """Add the ``second``, ``third`` and ``fourth`` hops to materialized ``node, wish`` pointers."""
    return (
        merge_targets.join(merge_targets.toDF("wish", "second"), "wish")
        .join(merge_targets.toDF("second", "third"), "second")
        .join(merge_targets.toDF("third", "fourth"), "third")
    )


def _resolve_groups(levels: list[DataFrame]) -> DataFrame:
    """Resolve the per-level ``node, leader`` mappings into ``node, group_id, group_size``."""
    labels = levels[0]
    for level in levels[1:]:
        joined = labels.join(level.toDF("leader", "next"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(next, leader) AS leader")
    labels = materialize(labels)
    groups = labels.groupBy("leader").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    return labels.join(materialize(groups), "leader").drop("leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size``, where ``group_id`` is the component's lowest node id.

    Each node points to its neighbour with the lowest hash, reseeded per level. These pointers soon
    reach a two-node cycle, and all nodes that reach the same cycle are merged, as in Boruvka's
    algorithm. A star therefore collapses in one level. A self-loop keeps an isolated node in the
    result.
    """
    loop = LoopState(edges.sparkSession)
    edges = loop.advance(edges.selectExpr("src", "dst", "1 AS weight"))
    levels = []
    for level in itertools.count():
        target_expr = f"coalesce(min_by(dst, IF(src = dst, NULL, xxhash64({level}, dst))), src) AS wish"
        merge_targets = materialize(
            edges.groupBy("src").agg(F.expr(target_expr)).toDF("node", "wish")
        )
        leaders = _with_transitive_targets(merge_targets).selectExpr(
            "node", "least(third, fourth) AS leader"
        )
        levels.append(materialize(leaders))
        edges = loop.advance(_contract_edges(edges, levels[-1]).filter("src <> dst"))
        if edges.isEmpty():
            return _resolve_groups(levels)


def communities(edges: DataFrame) -> DataFrame:
    """Detect connected, dense communities deterministically: ``node, group_id, group_size``.

    Uses parallel greedy modularity merging: each group targets the neighbour with the highest
    modularity gain. Two groups that target each other are merged, along with all groups whose
    targets lead to them within two hops.
    """
    spark = edges.sparkSession
    edges, n_edges = materialize_and_count(
        edges.selectExpr("src", "dst", "1 AS weight")
    )
    ends, modularity = max(n_edges, 1), -1.0
    levels: list[DataFrame] = []
    while True:
        volumes = materialize(
            edges.groupBy("src").agg(
                F.expr("double(sum(weight)) AS volume"),
                F.expr("sum(IF(src = dst, weight, 0)) AS inside"),
            )
        )
        new_modularity, merge_targets = run_in_parallel(
            spark,
            partial(_modularity, volumes, ends),
            partial(_choose_merge_targets, edges, volumes, ends),
        )
        if len(levels) > 1 and new_modularity < modularity + MIN_MODULARITY_GAIN:
            return _resolve_groups(
                levels if new_modularity >= modularity else levels[:-1]
            )
        modularity = new_modularity
        leader_expr = "IF(second = fourth, least(second, third), node) AS leader"
        levels.append(
            materialize(
                _with_transitive_targets(merge_targets).selectExpr("node", leader_expr)
            )
        )
        edges = materialize(_contract_edges(edges, levels[-1]))


def _modularity(volumes: DataFrame, ends: int) -> float:
    return (
        volumes.agg(F.expr(f"sum(inside / {ends} - pow(volume / {ends}, 2))")).first()[
            0
        ]
        or 0.0
    )


def _choose_merge_targets(edges: DataFrame, volumes: DataFrame, ends: int) -> DataFrame:
    """Materialize each ``node`` with its merge target ``wish`` (itself if no gain is positive).

    Ties are broken by a hash of the edge that is the same in both directions.
    """
    best_target = (
        "max(struct(gain, xxhash64(least(src, dst), greatest(src, dst)), dst)) AS best"
    )
    volumes = volumes.drop("inside")
    return materialize(
        edges.join(volumes, "src")
        .join(volumes.toDF("dst", "dst_volume"), "dst")
        .selectExpr(
            "*", f"IF(src = dst, 0, weight - volume * dst_volume / {ends}) AS gain"
        )
        .groupBy("src")
        .agg(F.expr(best_target))
        .selectExpr("src AS node", "IF(best.gain > 0, best.dst, src) AS wish")
    )
