"""Interleave sources so that every prefix of the mixture follows target weights (Pfair scheduling).

When a source is exhausted, its weight is redistributed among the remaining sources until all rows
are scheduled. The schedule depends only on source sizes and weights, so each row's slot is derived
from its rank within its source. All row-level processing runs in the JVM; only the list of sources
and their row counts must fit in memory.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.llm.frames import document_key, pack, unpack, with_offsets
from zonemarts.llm.pfair import schedule_blocks
from zonemarts.operators.joins import broadcast_if_small, shuffle_partitions
from zonemarts.sources.literals import create_dataframe

Source = str | None


class Schedule(NamedTuple):
    """Settings for shuffling sources and splitting them into blocks.

    Each source is shuffled by a hash of ``seed``, ``doc_id`` and ``text``, then split into blocks.
    The last block may be partial. Every row is used exactly once.
    """

    block_rows: int = 1
    seed: int = 0


def tempered_weights(
    documents: DataFrame, exponent: float = 0.5
) -> dict[Source, float]:
    """Weight each source by its row count raised to ``exponent``: 1 is proportional, 0 uniform."""
    return {
        source: n_rows**exponent for source, n_rows in _source_sizes(documents).items()
    }


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return the mixture's rows with ``position, slot, release, deadline, target_weight`` added.

    Null is treated as a regular source. Sources with no rows or no positive weight are excluded;
    all rows from the other sources are included. ``target_weight`` is a source's share of the total
    weight of non-exhausted sources when the row's block is released. Rows with null text or ids are
    mixed normally, and duplicate rows each get their own position. Other columns pass through
    unless their names collide with an output column. Empty input returns no rows.
    """
    scheduled = _schedule_documents(documents, weights, schedule)
    return unpack(
        scheduled, **{name: F.col(name) for name in scheduled.drop("row").columns}
    )


def sort_by_mixture_position(
    documents: DataFrame,
    weights: Mapping[Source, float],
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Like ``mix_sources``, but sort by position and return only the input columns."""
    return unpack(_schedule_documents(documents, weights, schedule).orderBy("position"))


def _schedule_documents(
    documents: DataFrame, weights: Mapping[Source, float], schedule: Schedule
) -> DataFrame:
    block_rows, seed = schedule
    if block_rows < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "blocks need a row, and weights must be finite and not negative"
        )
    spark = documents.sparkSession
    active_sources = [source for source, weight in weights.items() if weight > 0]
    packed = pack(
        documents,
        source=F.col("source").cast("string"),
        draw=F.xxhash64(F.lit(seed), document_key()),
        size=F.lit(1),
    ).filter(
        F.col("source").isin(active_sources)
        | (F.col("source").isNull() & F.lit(None in active_sources))
    )
    row_counts = _source_sizes(packed)
    source_lookup = create_dataframe(
        spark, list(enumerate(row_counts)), "source_no int, planned string"
    )
    slots = schedule_blocks(
        spark,
        list(row_counts.values()),
        [weights[source] for source in row_counts],
        block_rows,
    )

    chunk_bits = (4 * shuffle_partitions(spark)).bit_length()
    chunked = packed.withColumn("chunk", F.shiftright("draw", 64 - chunk_bits))
    scheduled = (
        with_offsets(chunked, "source", "chunk", ["draw"], "size")
        .join(
            broadcast_if_small(source_lookup, len(row_counts)),
            F.expr("source <=> planned"),
        )
        .selectExpr("*", f"offset DIV {block_rows} AS block")
        .join(slots.hint("merge"), ["source_no", "block"])
    )
    position_expr = f"first_position + offset % {block_rows} AS position"
    return scheduled.selectExpr(
        "row", position_expr, "slot", "release", "deadline", "target_weight"
    )


def pfair_cycle(shares: list[int]) -> list[list[int]]:
    """Return each source's slots in a cycle of ``sum(shares)``, breaking ties by source order."""
    cycle_length = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    release_queue = [(0, source) for source in range(len(shares))]
    ready_queue: list[tuple[int, int]] = []
    for slot in range(cycle_length):
        while release_queue and release_queue[0][0] <= slot:
            _, source = heapq.heappop(release_queue)
            deadline = -(-(len(slots[source]) + 1) * cycle_length // shares[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        slots[source].append(slot)
        heapq.heappush(
            release_queue, (len(slots[source]) * cycle_length // shares[source], source)
        )
    return slots


def _source_sizes(df: DataFrame) -> dict[Source, int]:
    """Return the row count per source, ordered by source name with nulls last."""
    row_counts = df.groupBy(F.col("source").cast("string")).count().collect()
    return dict(sorted(row_counts, key=lambda row: (row[0] is None, row[0])))
