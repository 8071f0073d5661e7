"""Exact near-duplicate document clustering using a metric-space join on Jaccard distance.

1. Deduplicate identical shingle sets and prune sets that provably have no match.
2. Select pivots and assign each set to the Voronoi region of its nearest candidate pivot.
3. Replicate each set into nearby regions where the triangle inequality allows a match.
4. Join each region in tiles of bounded size using recursive partitioning, then compute connected
   components with union-find.

Nearly all text pairs are at distance 1, where pivots cannot separate them, so each set is compared
only with pivots found through a shingle index. Step 2 uses hashing as a heuristic that affects only
performance: step 3 preserves every match regardless of how regions are assigned.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.llm.frames import document_key, materialize_lookup, pack, unpack
from zonemarts.llm.region_join import ROUNDING_SLACK, find_spanning_edges
from zonemarts.llm.shingle_sets import fingerprint_sets, find_candidate_sets
from zonemarts.llm.union_find import find_roots, with_root
from zonemarts.operators.joins import hash_repartition
from zonemarts.sources.scratch import materialize

REGION_RADIUS = 0.4
# A tile pairs two partitions of a region, each limited to roughly this many sets or shingles.
PART_SETS = 256
PART_SHINGLES = 500_000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, component_size, doc_key, is_first`` per input row.

    A document's shingle set contains its distinct n-grams of ``shingle_words`` words, tokenized on
    ASCII whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents match if
    their Jaccard similarity is at least ``min_percent`` percent. ``component_id`` is the lowest id
    in the component, and ``is_first`` flags that document; ties on id are broken by a text hash.

    Null or blank texts never match, and null ids sort last. Rows that share an id are separate
    documents, matched only by text. Other columns are dropped, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold must be from 1 to 100"
        )
    texts = documents.select("doc_id", document_key().alias("doc_key"), "text")
    fingerprints = materialize(fingerprint_sets(texts, shingle_words))
    sets = materialize(
        find_candidate_sets(
            texts.drop("doc_id"), fingerprints, shingle_words, min_percent
        )
    )
    assignments = materialize(_assign_pivots(sets, min_percent))
    region_members = assignments.unionByName(
        materialize(_replicate_across_regions(sets, assignments, min_percent))
    )
    pivot_edges = region_members.filter("is_linked").select("set_key", "pivot")
    return _label_components(
        fingerprints,
        find_roots(pivot_edges.union(_region_links(region_members, sets, min_percent))),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the first row of each group from ``near_duplicate_groups``, with all input columns."""
    duplicate_flags = (
        near_duplicate_groups(documents, shingle_words, min_percent)
        .filter("component_size > 1")
        .groupBy("doc_key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    flagged = pack(documents, doc_key=document_key()).join(
        materialize_lookup(duplicate_flags), "doc_key", "left"
    )
    deduplicated_first_rows = flagged.filter("is_first").dropDuplicates(["doc_key"])
    return unpack(flagged.filter("is_first IS NULL").union(deduplicated_first_rows))


def _verify_pivot_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Materialize set-pivot pairs with their exact Jaccard ``distance`` and ``is_linked`` flag."""
    shingle_sets = sets.select("set_key", "shingles")
    return materialize(
        pairs.join(shingle_sets, "set_key")
        .join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .selectExpr(
            "*", "bigint(size(array_intersect(shingles, pivot_shingles))) AS common"
        )
        .selectExpr("*", "size(shingles) + size(pivot_shingles) - common AS either")
        .selectExpr(
            *pairs.columns,
            "1 - common / either AS distance",
            f"100 * common >= {min_percent} * either AS is_linked",
        )
    )


def _assign_pivots(sets: DataFrame, min_percent: int) -> DataFrame:
    """Assign each set a pivot, returning ``set_key, size, pivot, distance, is_linked, is_home``.

    Each set is compared with the representative of each of its bands: the set with the lowest
    fraction of shingles unique to it, which among edited copies is the original. It selects the
    best-ranked representative within ``REGION_RADIUS`` as a pivot. A set with no representative
    in that radius becomes its own pivot.
    """
    band_entries = sets.selectExpr(
        "set_key",
        "(n_private / size AS oddity, set_key) AS rank",
        "explode(bands) AS band",
    )
    representatives = band_entries.groupBy("band").agg(
        F.expr("min(rank) AS best"), F.expr("count(*) AS n")
    )
    candidate_pairs = (
        band_entries.join(materialize_lookup(representatives.filter("n > 1")), "band")
        .filter("best < rank")
        .selectExpr("set_key", "best.set_key AS pivot", "best.oddity")
        .distinct()
    )
    nearby_pairs = _verify_pivot_pairs(candidate_pairs, sets, min_percent).filter(
        f"distance <= {REGION_RADIUS} OR is_linked"
    )
    preferred_pivots = nearby_pairs.groupBy("set_key").agg(
        F.expr("min((oddity, pivot)).pivot AS pivot")
    )
    pivots = materialize_lookup(preferred_pivots.select("pivot").distinct())
    nearest_pivots = (
        nearby_pairs.join(pivots, "pivot")
        .join(pivots.toDF("set_key"), "set_key", "left_anti")
        .groupBy("set_key")
        .agg(F.expr("min((distance, pivot, is_linked)) AS home"))
    )
    return sets.join(nearest_pivots, "set_key", "left").selectExpr(
        "set_key",
        "size",
        "coalesce(home.pivot, set_key) AS pivot",
        "coalesce(home.distance, 0) AS distance",
        "coalesce(home.is_linked, true) AS is_linked",
        "true AS is_home",
    )


def _replicate_across_regions(
    sets: DataFrame, assignments: DataFrame, min_percent: int
) -> DataFrame:
    """Replicate sets into other regions where they may match, using the ``assignments`` schema.

    Larger regions get higher ids, and sets are replicated only into higher-numbered regions. If a
    set matches a region member, its distance to the pivot is at most the region's radius plus the
    distance threshold.
    """
    regions = materialize_lookup(
        assignments.groupBy("pivot").agg(
            F.expr("floor(log2(count(*))) << 57 | pivot >>> 7 AS region"),
            F.expr("max(distance) AS radius"),
            F.expr("min(size) AS least_size"),
            F.expr("max(size) AS most_size"),
        )
    )
    region_lookup = materialize_lookup(
        assignments.join(regions, "pivot").select("set_key", "region")
    )
    sets_with_region = sets.join(region_lookup, "set_key")
    candidate_pairs = (
        _later_candidate_regions(sets_with_region, min_percent)
        .join(regions, "region")
        .filter(f"100 * size >= {min_percent} * least_size")
        .filter(f"100 * most_size >= {min_percent} * size")
        .select("set_key", "size", "pivot", "radius")
    )
    is_in_range = F.col("distance") <= F.col("radius") + (
        1 - min_percent / 100 + ROUNDING_SLACK
    )
    replicas = _verify_pivot_pairs(candidate_pairs, sets, min_percent).filter(
        is_in_range
    )
    return replicas.drop("radius").withColumn("is_home", F.lit(False))


def _later_candidate_regions(
    sets_with_region: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``set_key, size, region`` for each higher-numbered region where a set may match.

    Uses prefix filtering, which has no false negatives. A match requires ``k`` common shingles, all
    of which must occur in higher-numbered regions. Probing all but ``k - 1`` of the set's shingles
    that occur there is therefore sufficient, so the most frequent ones are skipped.
    """
    shingle_entries = sets_with_region.selectExpr(
        "set_key", "size", "region", "explode(shingles) AS shingle"
    )
    postings = materialize(shingle_entries.select("shingle", "region").distinct())
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) AS n_regions"), F.expr("max(region) AS last_region")
    )
    frequency_window = Window.partitionBy("set_key").orderBy(
        F.desc("n_regions"), "shingle"
    )
    probes = (
        shingle_entries.join(
            materialize_lookup(shingle_stats.filter("n_regions > 1")), "shingle"
        )
        .filter("region < last_region")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(f"100L * place >= {min_percent} * size")
        .selectExpr("shingle", "set_key", "size", "region AS own_region")
    )
    probe_hits = postings.join(materialize_lookup(probes), "shingle").filter(
        "region > own_region"
    )
    return probe_hits.select("set_key", "size", "region").distinct()


def _region_links(
    region_members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Find edges within each region that connect matching sets not already joined by pivot edges.

    Core sets (those matching the pivot) are already connected, so they need no self-join no matter
    how many there are. Core partitions have negative ids and are paired only with rim partitions,
    which hold the remaining sets.
    """
    load_expr = f"greatest(size / {PART_SHINGLES}, 1 / {PART_SETS})"
    partition_counts = (
        region_members.groupBy("pivot")
        .agg(
            F.expr(f"ceil(sum(IF(is_linked, {load_expr}, 0))) AS core_parts"),
            F.expr(f"ceil(sum(IF(is_linked, 0, {load_expr}))) AS rim_parts"),
            F.expr("count_if(is_home) AS n_homes"),
        )
        .filter("rim_parts > 0 AND n_homes > 1")
    )
    partition_expr = (
        "IF(is_linked, -1 - pmod(set_key, core_parts), pmod(set_key, rim_parts))"
    )
    paired_partitions_expr = "sequence(IF(is_linked, 0, -core_parts), rim_parts - 1)"
    tile_keys = ["pivot", "low_part", "high_part"]
    tiles = (
        region_members.join(materialize_lookup(partition_counts), "pivot")
        .join(sets.select("set_key", "shingles"), "set_key")
        .selectExpr(
            "*",
            f"{partition_expr} AS part",
            f"explode({paired_partitions_expr}) AS mate",
        )
        .filter("part <> mate")
        .selectExpr(
            "pivot", "least(part, mate)", "greatest(part, mate)", "set_key", "shingles"
        )
        .toDF(*tile_keys, "set_key", "shingles")
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("set_key")
        edges = find_spanning_edges(
            [shingles.values.to_numpy() for shingles in tile["shingles"]], min_percent
        )
        endpoints = (
            pa.array([edge[side] for edge in edges], pa.int64()) for side in (0, 1)
        )
        return pa.table(
            [tile["set_key"].take(indices) for indices in endpoints], ["one", "other"]
        )

    return (
        hash_repartition(tiles, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(join_tile, "one long, other long")
    )


def _label_components(fingerprints: DataFrame, roots: DataFrame) -> DataFrame:
    fingerprints = with_root(fingerprints, roots, "set_key", "root")
    components = (
        fingerprints.filter("size > 0")
        .groupBy("root")
        .agg(
            F.expr("min((doc_id IS NULL, doc_id, doc_key)) AS first"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    return fingerprints.join(materialize_lookup(components), "root", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(n, 1) AS component_size",
        "doc_key",
        "coalesce(first.doc_key = doc_key, true) AS is_first",
    )
