"""Pfair (proportionate-fair) scheduling of finite sources, computed in the JVM.

In the ideal fluid schedule, each source advances at its share of the total weight of the sources
not yet exhausted. A block is released in the slot where the fluid schedule starts it, and its
deadline is when the fluid schedule finishes it. Each slot goes to the released block with the
earliest deadline, which keeps every source less than one block from its fluid schedule.

Slots are partitioned into tiles that are scheduled independently, with the same result as a single
sequential pass. A tile has at least one slot per source, so the cost per block grows with the
number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemarts.functions.columns import constant_array
from zonemarts.llm.frames import with_offsets
from zonemarts.operators.joins import shuffle_partitions, hash_repartition
from zonemarts.sources.literals import create_dataframe
from zonemarts.sources.scratch import materialize

# Minimum number of slots per tile.
TILE_SLOTS = 64
# Blocks are generated in runs of this size, so no single task explodes an entire large source.
RUN_BLOCKS = 256
# Relative tolerance for snapping a time to a slot boundary, to absorb floating-point error.
TOLERANCE = 1e-14


def schedule_blocks(
    spark: SparkSession, sizes: Sequence[int], weights: Sequence[float], block_rows: int
) -> DataFrame:
    """Assign every block a slot and a starting row position.

    Returns ``source_no, block, first_position, slot, release, deadline, target_weight``. ``sizes``
    holds the row count of each source. Ties go to the earlier source. A source's last block may be
    partial; positions remain contiguous.
    """
    counts = [-(-size // block_rows) for size in sizes]
    tile_size = max(TILE_SLOTS, len(counts))
    n_slots = sum(counts)
    blocks = materialize(_blocks(spark, counts, weights))
    ranked = _with_cumulative_offset(blocks, "release", F.lit(1), n_slots)
    scheduled = materialize(
        _assign_slots(_explode_to_tiles(ranked, tile_size), tile_size)
    )
    if block_rows == 1:
        return scheduled.withColumn("first_position", F.col("slot"))
    rows_left = (
        F.get(constant_array(sizes, "long"), F.col("source_no"))
        - F.col("block") * block_rows
    )
    positioned = _with_cumulative_offset(
        scheduled, "slot", F.least(rows_left, F.lit(block_rows)), n_slots
    )
    return positioned.withColumnRenamed("offset", "first_position")


def _blocks(
    spark: SparkSession, counts: list[int], weights: Sequence[float]
) -> DataFrame:
    """Return ``source_no, block, release, deadline, target_weight`` for every block."""
    exact_weights = [Fraction(float(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    phases = constant_array(
        _phases(counts, shares), "struct<since:double,done:long,live:double>"
    )

    def phase_at(virtual_time: Column) -> Column:
        return F.element_at(
            F.filter(phases, lambda p: p.since <= virtual_time * (1 + TOLERANCE)), -1
        )

    sources = [(i, count, float(shares[i])) for i, count in enumerate(counts)]
    runs = create_dataframe(
        spark, sources, "source_no int, n long, share double"
    ).selectExpr("*", f"explode(sequence(0L, n - 1, {RUN_BLOCKS}L)) AS run")
    return (
        hash_repartition(runs, "source_no", "run")
        .selectExpr(
            "*", f"explode(sequence(run, least(run + {RUN_BLOCKS}, n) - 1)) AS block"
        )
        .selectExpr("*", "block / share AS reached", "(block + 1) / share AS passed")
        .withColumns(
            {"early": phase_at(F.col("reached")), "late": phase_at(F.col("passed"))}
        )
        .selectExpr(
            "source_no",
            "block",
            f"floor((early.done + reached * early.live) * (1 + {TOLERANCE}D)) AS release",
            f"ceil((late.done + passed * late.live) * (1 - {TOLERANCE}D)) AS deadline",
            "share / early.live AS target_weight",
        )
    )


def _phases(counts: list[int], shares: list[Fraction]) -> list[dict]:
    """Return the intervals of virtual time during which the set of active sources is constant.

    At virtual time ``t`` a source has emitted ``t * share`` blocks, capped at its block count. In
    the phase starting at ``since``, the exhausted sources have emitted ``done`` blocks and the
    shares of the active sources sum to ``live``.
    """
    n_done, active_share = 0, Fraction(1)
    phases = {0.0: (n_done, 1.0)}
    for end_time, count, share in sorted(
        (n / share, n, share) for n, share in zip(counts, shares)
    ):
        n_done = n_done + count
        active_share = active_share - share
        phases[float(end_time)] = (n_done, float(active_share))
    return [
        {"since": since, "done": done, "live": live}
        for since, (done, live) in phases.items()
    ]


def _with_cumulative_offset(
    blocks: DataFrame, time_col: str, size: Column, n_slots: int
) -> DataFrame:
    """Add ``offset``: the exclusive running total of ``size``, ordered by ``time_col``."""
    chunk_slots = n_slots // (4 * shuffle_partitions(blocks.sparkSession)) + 1
    tmp_cols = {
        "whole": F.lit(0),
        "chunk": F.expr(f"{time_col} DIV {chunk_slots}"),
        "size": size,
    }
    order = [time_col, "source_no", "block"]
    return with_offsets(
        blocks.withColumns(tmp_cols), "whole", "chunk", order, "size"
    ).drop(*tmp_cols)


def _explode_to_tiles(ranked: DataFrame, tile_size: int) -> DataFrame:
    """Explode each block into one row per ``tile`` from its release to its deadline.

    ``backlog`` is the minimum number of pending blocks at any time between the release and the
    tile, and is null in the release tile. No slot is idle, so the number pending at a given time is
    the number released before it (from ``offset``) minus the number of elapsed slots.
    """
    tile_window = Window.partitionBy("tile")
    later_releases = tile_window.orderBy(F.desc("release")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    end_backlog = (
        F.max("offset").over(tile_window) + 1 - (F.col("tile") + 1) * tile_size
    )
    block_window = Window.partitionBy("source_no", "block").orderBy("tile")
    tiles = f"sequence(release DIV {tile_size}, (deadline - 1) DIV {tile_size})"
    return (
        ranked.selectExpr("*", f"explode({tiles}) AS tile")
        .withColumn(
            "fewest",
            F.least(
                F.min(F.expr("offset - release")).over(later_releases), end_backlog
            ),
        )
        .withColumn(
            "backlog",
            F.min("fewest").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )


def _assign_slots(tile_blocks: DataFrame, tile_size: int) -> DataFrame:
    """Assign each block a ``slot`` using earliest-deadline-first scheduling within each tile.

    Of the blocks released in earlier tiles, those with the latest deadlines are still pending, up
    to the limit set by each backlog. Blocks then take their first free slot in deadline order. A
    block with no free slot stays pending and is scheduled in a later tile.
    """
    entry = "struct(deadline, source_no, block, release, target_weight) AS entry"
    earlier_blocks = (
        "collect_list((release, backlog, entry)) FILTER (WHERE backlog IS NOT NULL)"
    )
    pending = """aggregate(
        earlier,
        slice(fresh, 1, 0),
        (kept, e) -> slice(sort_array(array_append(kept, e.entry), false), 1, int(e.backlog))
    )"""
    eligible = f"sequence(greatest(e.release, start), least(e.deadline, start + {tile_size}) - 1)"
    slots = f"""aggregate(
        entries,
        CAST(array() AS array<long>),
        (taken, e) -> array_append(taken, array_min(array_except({eligible}, taken)))
    )"""
    return (
        hash_repartition(
            tile_blocks.selectExpr("tile", "release", "backlog", entry), "tile"
        )
        .groupBy("tile")
        .agg(
            F.expr(f"sort_array({earlier_blocks}) AS earlier"),
            F.expr("collect_list(entry) FILTER (WHERE backlog IS NULL) AS fresh"),
        )
        .selectExpr(
            f"tile * {tile_size} AS start",
            f"sort_array(concat({pending}, fresh)) AS entries",
        )
        .selectExpr(f"inline(arrays_zip(entries, {slots})) AS (entry, slot)")
        .filter("slot IS NOT NULL")
        .select("entry.*", "slot")
    )
