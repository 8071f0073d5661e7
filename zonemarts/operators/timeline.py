"""Operators over each user's time-ordered rows.

A window partitioned only by user would sort all rows of a service account in one task. To mitigate
this skew, the timelines of high-volume (*busy*) users are split into *slices*, which are processed
in parallel and then reconciled using at most two boundary rows each. Other users' timelines are not
split and need no boundary handling.

Sliced DataFrames have a ``slice`` column that increases with time and is null for non-busy users.
The column is omitted if there are no busy users.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonemarts.functions.times import slot_of
from zonemarts.operators.joins import shuffle_partitions
from zonemarts.sources.scratch import materialize

# A user is busy if their row count exceeds 1 / SHARES_PER_PARTITION of an average shuffle partition.
SHARES_PER_PARTITION = 4
MIN_BUSY_ROWS = 50_000
SAMPLE_FRACTION = 1 / 256
SLICE_MINUTES = 60


@dataclass(frozen=True)
class Slicing:
    """Partitioning strategy for skewed user timelines. Affects parallelism only, never results.

    Slices are clock hours, unless a single hour is too large for one task (``has_bursts``). In that
    case they are equal-sized range partitions, at the cost of an extra shuffle of busy users' rows.
    """

    busy_users: tuple[int, ...] = ()
    has_bursts: bool = False

    @classmethod
    def plan(cls, rows: DataFrame) -> Slicing:
        """Detect busy users from a sample of ``user_id, datetime``.

        Each busy user holds more than ``1 / num_shares`` of the rows, so at most ``num_shares``
        users need to be collected.
        """
        num_shares = SHARES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        top_counts = (
            rows.select("user_id", "datetime")
            .sample(SAMPLE_FRACTION, seed=0)
            .dropna()
            .groupBy("user_id", slot_of("datetime", SLICE_MINUTES))
            .count()
            .rollup("user_id")
            .agg(F.expr("sum(count) AS total"), F.expr("max(count) AS peak"))
            .orderBy(F.desc("total"))
            .take(num_shares + 1)
        )
        grand_total = max((row.total for row in top_counts), default=0)
        threshold = max(grand_total / num_shares, MIN_BUSY_ROWS * SAMPLE_FRACTION)
        busy = [
            row
            for row in top_counts
            if row.user_id is not None and row.total > threshold
        ]
        return cls(
            tuple(row.user_id for row in busy),
            any(row.peak > threshold for row in busy),
        )

    @property
    def is_busy(self) -> Column:
        return F.col("user_id").isin(*self.busy_users)

    def apply(self, rows: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
        """Assign slices to rows that will be ordered by ``datetime``, with ``ties`` as tiebreakers."""
        rows = rows.drop("slice")
        if not self.busy_users:
            return rows
        is_busy = self.is_busy
        if not self.has_bursts:
            sliced = rows.withColumn(
                "slice", F.when(is_busy, slot_of("datetime", SLICE_MINUTES))
            )
            # Force a shuffle: after a join on user_id, Spark would reuse the skewed partitioning.
            return sliced.repartition("user_id", "slice")
        num_shares = SHARES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        partitioned = rows.filter(is_busy).repartitionByRange(
            num_shares, "user_id", "datetime", *ties
        )
        sliced = partitioned.withColumn("slice", F.spark_partition_id())
        return sliced.unionByName(rows.filter(~is_busy), allowMissingColumns=True)


def slice_key(rows: DataFrame) -> list[str]:
    """Return the grouping columns needed in addition to ``user_id``: ``slice``, if present."""
    return ["slice"] if "slice" in rows.columns else []


def with_previous(
    rows: DataFrame,
    ties: Sequence[str] = (),
    keep: Column | None = None,
    **source_cols: str,
) -> DataFrame:
    """Add per-user lag columns to sliced rows, e.g. ``previous_time="datetime"``.

    Rows are ordered by ``datetime`` and then ``ties``, which together must be unique per user. The
    new columns are null on a user's first row. The ``keep`` predicate filters the result and may
    reference them; it is applied early, before slice boundaries are reconciled.
    """
    return _with_adjacent_row(
        rows, [F.asc(name) for name in ("datetime", *ties)], keep, source_cols
    )


def with_next(
    rows: DataFrame,
    ties: Sequence[str] = (),
    keep: Column | None = None,
    **source_cols: str,
) -> DataFrame:
    """Add per-user lead columns to sliced rows. See ``with_previous``."""
    return _with_adjacent_row(
        rows, [F.desc(name) for name in ("datetime", *ties)], keep, source_cols
    )


def _is_slice_start(slice_window: WindowSpec) -> Column:
    return F.isnotnull("slice") & F.lag("slice").over(slice_window).isNull()


def _is_slice_end(slice_window: WindowSpec) -> Column:
    return F.isnotnull("slice") & F.lead("slice").over(slice_window).isNull()


def _with_adjacent_row(
    rows: DataFrame,
    order_by: list[Column],
    keep: Column | None,
    source_cols: dict[str, str],
) -> DataFrame:
    keep = F.lit(True) if keep is None else keep
    slice_window = Window.partitionBy("user_id", *slice_key(rows)).orderBy(*order_by)
    lag_cols = {
        name: F.lag(source).over(slice_window) for name, source in source_cols.items()
    }
    if not slice_key(rows):
        return rows.withColumns(lag_cols).filter(keep)
    boundary_flags = {
        "opens": _is_slice_start(slice_window),
        "closes": _is_slice_end(slice_window),
    }
    is_boundary = F.expr("opens OR closes")
    per_slice = materialize(
        rows.withColumns(lag_cols | boundary_flags).filter(is_boundary | keep)
    )

    # Only boundary rows need a cross-slice window; interior rows already have their final values.
    user_window = Window.partitionBy("user_id").orderBy(*order_by)
    cross_slice_cols = {
        name: F.when(F.col("opens"), F.lag(source).over(user_window)).otherwise(
            F.col(name)
        )
        for name, source in source_cols.items()
    }
    boundary_rows = (
        per_slice.filter(is_boundary).withColumns(cross_slice_cols).filter(keep)
    )
    return per_slice.filter(~is_boundary).union(boundary_rows).drop(*boundary_flags)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    name: str,
    slicing: Slicing,
    ahead: bool = False,
) -> DataFrame:
    """Join each probe row to the user's latest fact at or before it, with unbounded lookback.

    Both sides need ``user_id`` and ``datetime``. The struct column ``name`` holds the fact's
    timestamp and other columns, or null if there is no match. Timestamp ties resolve to the smallest
    struct. With ``ahead``, match the earliest fact at or after the probe. The result is sliced.
    """
    value_cols = [
        column for column in facts.columns if column not in ("user_id", "datetime")
    ]
    fact_structs = facts.select(
        "user_id", "datetime", F.struct("datetime", *value_cols).alias(name)
    )
    rows = slicing.apply(probes.unionByName(fact_structs, allowMissingColumns=True))
    direction = F.desc if ahead else F.asc
    last_fact = F.last(name, ignorenulls=True)

    slice_window = Window.partitionBy("user_id", *slice_key(rows))
    slice_window = slice_window.orderBy(direction("datetime"), F.desc_nulls_last(name))
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    match_cols = {"is_probe": F.isnull(name), name: last_fact.over(running_window)}
    if not slice_key(rows):
        return rows.withColumns(match_cols).filter("is_probe").drop("is_probe")
    flagged = rows.withColumns(match_cols | {"closes": _is_slice_end(slice_window)})
    per_slice = materialize(flagged.filter("is_probe OR closes"))

    # Fill probes with no match in their own slice with the last fact from the preceding slices.
    prior_slices = (
        Window.partitionBy("user_id")
        .orderBy(direction("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = per_slice.filter("closes").select(
        "user_id", "slice", last_fact.over(prior_slices).alias(name)
    )
    probe_rows = per_slice.filter("is_probe").drop("is_probe", "closes")
    needs_fill = F.isnotnull("slice") & F.isnull(name)
    filled = (
        probe_rows.filter(needs_fill).drop(name).join(carryover, ["user_id", "slice"])
    )
    return probe_rows.filter(~needs_fill).unionByName(filled)
