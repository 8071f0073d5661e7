"""Per-user item sets, such as channels or contacts, and their pairwise intersections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import PAIR
from zonemarts.operators.joins import hash_repartition, tiled_join, tiled_self_join
from zonemarts.operators.ranking import top_per_group
from zonemarts.sources.scratch import materialize, materialize_and_count

PACKED_ITEMS = 128


class ItemSets:
    """Item sets built from distinct (owner, item) rows and prepared for intersection.

    A set of up to ``PACKED_ITEMS`` items is packed into one array. A larger, *wide* set is never
    collected: it stays as rows and is intersected with joins, giving the same exact result.

    ``packed`` has one row per ``owner``; ``items`` is null for a wide set.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows.toDF("owner", "item")
        # One item over the limit is enough to detect a wide set.
        capped_rows = top_per_group(self._rows, ["owner"], ["item"], PACKED_ITEMS + 1)
        items = F.when(F.count("*") <= PACKED_ITEMS, F.collect_list("item")).alias(
            "items"
        )
        self.packed, n_wide = materialize_and_count(
            capped_rows.groupBy("owner").agg(items), where=F.isnull("items")
        )
        self.has_wide = n_wide > 0

    @cached_property
    def _stored_rows(self) -> DataFrame:
        return materialize(self._rows)

    def ordinary(self) -> DataFrame:
        """Return ``owner, items`` for non-wide sets, repartitioned to be exploded in parallel."""
        return hash_repartition(self.packed.filter("items IS NOT NULL"), "owner")

    def wide_rows(self) -> DataFrame:
        """Return the ``owner, item`` rows of the wide sets."""
        return self._stored_rows.join(
            self.packed.filter("items IS NULL"), "owner", "left_semi"
        )

    def with_shared(self, pairs: DataFrame, name: str) -> DataFrame:
        """Add the shared item count, possibly 0, to distinct owner pairs as column ``name``."""
        if self.has_wide:
            pairs = materialize(pairs)
        with_left_items = pairs.join(
            self.packed.toDF("user_left", "left_items"), "user_left", "left"
        )
        joined = with_left_items.join(
            self.packed.toDF("user_right", "right_items"), "user_right", "left"
        )
        counts = [F.array_size(F.array_intersect("left_items", "right_items"))]
        if self.has_wide:
            joined = joined.join(self._wide_overlaps(pairs.select(PAIR)), PAIR, "left")
            counts.append(F.col("wide_overlap"))
        return joined.select(
            *pairs.columns, F.coalesce(*counts, F.lit(0)).cast("long").alias(name)
        )

    def _wide_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Count shared items for pairs with a wide set by looking up the other set's items in it."""
        wide_owners = self.packed.filter("items IS NULL").selectExpr("owner", "true")
        oriented = (
            pairs.join(wide_owners.toDF("user_left", "left_wide"), "user_left", "left")
            .join(wide_owners.toDF("user_right", "right_wide"), "user_right", "left")
            .filter("left_wide OR right_wide")
            .selectExpr(
                *PAIR,
                "IF(left_wide, user_right, user_left) AS owner",
                "IF(left_wide, user_left, user_right) AS wide_owner",
            )
        )
        return (
            tiled_join(materialize(oriented), self._stored_rows, ["owner"])
            .join(
                self._stored_rows.toDF("wide_owner", "item"),
                ["wide_owner", "item"],
                "left_semi",
            )
            .groupBy(PAIR)
            .agg(F.count("*").alias("wide_overlap"))
        )


def overlapping_pairs(rows: DataFrame, name: str) -> DataFrame:
    """Return every pair of owners that share an item, with the shared item count as ``name``.

    ``rows`` must be distinct, materialized (owner, item) rows. The output is quadratic in the owners
    per item, so use this only for reports that need the full list; the join is tiled for popular
    items. To check known pairs, use ``ItemSets.with_shared``.
    """
    joined = tiled_self_join(rows.toDF("owner", "item"), ["item"], "owner")
    return joined.groupBy("owner", "other_owner").count().toDF(*PAIR, name)
