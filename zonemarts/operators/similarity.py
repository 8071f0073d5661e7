"""Jaccard similarity between items and between owners, from distinct (owner, item) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR
from zonemarts.operators import joins
from zonemarts.operators.item_sets import ItemSets
from zonemarts.operators.joins import tiled_join, tiled_self_join
from zonemarts.operators.ranking import top_per_group
from zonemarts.sources.scratch import materialize, materialize_and_count

# Two sets with a Jaccard similarity of 0.5 collide in an LSH band with probability at least 1/7,
# so this many bands keep the false negative rate below 1%.
_BANDS = 32


def related_items(owner_items: DataFrame, top_k: int) -> DataFrame:
    """Return the exact ``top_k`` most similar items for each ``item``, by owner overlap.

    The result has ``item, other, shared, jaccard, rank`` and the two items' ``size`` and
    ``other_size``, ranked by Jaccard similarity, then shared owners, then id. An ordinary owner
    contributes a bounded number of pairs per item. Wide owners (those with very many items) are not
    expanded into all item pairs.
    """
    owner_items = materialize(owner_items.toDF("owner", "item"))
    item_sets, (item_sizes, item_count) = run_in_parallel(
        owner_items.sparkSession,
        lambda: ItemSets(owner_items),
        lambda: materialize_and_count(
            owner_items.groupBy("item").agg(F.count("*").alias("size"))
        ),
    )
    cooccurrences = (
        item_sets.ordinary()
        .selectExpr("explode(items) AS item", "items")
        .selectExpr("item", "explode(items) AS other", "1L AS shared")
        .filter("item <> other")
    )
    if item_sets.has_wide:
        cooccurrences = _with_wide_owners(cooccurrences, item_sets, item_sizes, top_k)
    else:
        cooccurrences = _sum_shared_counts(cooccurrences)
    # Either hint keeps Spark from broadcasting the exploded pairs, whose size it can't estimate.
    join_hint = "broadcast" if item_count <= joins.BROADCAST_ROWS else "merge"
    scored = (
        cooccurrences.join(item_sizes.hint(join_hint), "item")
        .join(item_sizes.toDF("other", "other_size").hint(join_hint), "other")
        .withColumn("jaccard", F.expr("shared / (size + other_size - shared)"))
    )
    return top_per_group(
        scored, ["item"], [F.desc("jaccard"), F.desc("shared"), "other"], top_k
    )


def _sum_shared_counts(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def _with_wide_owners(
    cooccurrences: DataFrame, item_sets: ItemSets, item_sizes: DataFrame, top_k: int
) -> DataFrame:
    """Add wide owners to the co-occurrence counts, including top-k candidates that only they link.

    Items with the same wide owners share the same number of them with any other item. Among such
    items, those with the fewest owners are the most similar, so the rest can be pruned.
    """
    wide_rows = materialize(item_sets.wide_rows())
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "owner")) for seed in (1, 2))
    )
    item_fingerprints = (
        wide_rows.groupBy("item")
        .agg(fingerprint.alias("owners"))
        .join(item_sizes, "item")
    )
    smallest_items = top_per_group(
        item_fingerprints, ["owners"], ["size", "item"], top_k + 1
    )
    candidate_items = wide_rows.join(smallest_items, "item", "left_semi").selectExpr(
        "owner", "item AS other"
    )
    extra_pairs = tiled_join(wide_rows, materialize(candidate_items), ["owner"]).filter(
        "item <> other"
    )
    candidates = _sum_shared_counts(
        cooccurrences.union(extra_pairs.selectExpr("item", "other", "0L AS shared"))
    )
    wide_owner_sets = ItemSets(wide_rows.select("item", "owner"))
    pair_counts = wide_owner_sets.with_shared(candidates.toDF(*PAIR, "shared"), "more")
    return pair_counts.selectExpr(
        "user_left AS item", "user_right AS other", "shared + more AS shared"
    )


def similar_owners(owner_items: DataFrame, min_items: int = 3) -> DataFrame:
    """Return owner pairs with a Jaccard similarity of at least 0.5, with ``shared, jaccard``.

    Only owners with at least ``min_items`` items are considered. Every returned pair is verified
    exactly; a small fraction of qualifying pairs may be missed, but never two identical sets.

    Candidates come from one-permutation MinHash (Li, Owen and Zhang, 2012): each band splits the
    items into two bins and takes a set's minimum-hash item from each. A bucket collision thus
    requires two common items, so one popular item alone never produces a candidate pair.
    """
    item_sets = ItemSets(owner_items)
    ordinary_sets = item_sets.ordinary().filter(f"size(items) >= {min_items}")
    buckets = _buckets(ordinary_sets.selectExpr("owner", "explode(items) AS item"))
    if item_sets.has_wide:
        buckets = buckets.union(
            _buckets(item_sets.wide_rows()).filter(f"size >= {min_items}")
        )
    candidates = (
        tiled_self_join(materialize(buckets), ["bucket"], "owner")
        .filter("2 * least(size, other_size) >= greatest(size, other_size)")
        .selectExpr(
            "owner AS user_left",
            "other_owner AS user_right",
            "size + other_size AS sizes",
        )
        .distinct()
    )
    verified_pairs = item_sets.with_shared(candidates, "shared").filter(
        "2 * shared >= sizes - shared"
    )
    return verified_pairs.selectExpr(
        *PAIR, "shared", "shared / (sizes - shared) AS jaccard"
    )


def _buckets(owner_items: DataFrame) -> DataFrame:
    """Return one row per ``owner`` and LSH ``bucket``, with the ``size`` of the owner's item set."""
    bucket_expr = """IF(one IS NULL OR two IS NULL, whole_set,
                   xxhash64(least(one, two), greatest(one, two))) AS bucket"""
    return (
        owner_items.selectExpr("*", f"explode(sequence(1, {_BANDS})) AS band")
        .selectExpr("*", "xxhash64(band, item) AS hash")
        .groupBy("owner", "band")
        .agg(
            F.expr("min_by(item, IF(hash < 0, hash, NULL)) AS one"),
            F.expr("min_by(item, IF(hash >= 0, hash, NULL)) AS two"),
            F.expr("bit_xor(xxhash64(item)) AS whole_set"),
            F.expr("count(*) AS size"),
        )
        .selectExpr(bucket_expr, "owner", "size")
        .distinct()
    )
