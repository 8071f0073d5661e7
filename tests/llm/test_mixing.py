"""Tests for Pfair mixing, checked against a slot-by-slot earliest-deadline-first scheduler."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from functools import cache

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, table
from zonemarts.llm import pfair
from zonemarts.llm.mixing import (
    Schedule,
    sort_by_mixture_position,
    mix_sources,
    pfair_cycle,
    tempered_weights,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def documents(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return table(
        spark,
        [(key, "text", source) for key, source in enumerate(sources)],
        SOURCE_DOCUMENTS_SCHEMA,
    )


def reference_schedule(sizes: dict, weights: dict, block_rows: int = 1) -> list[str]:
    """Return the source at each position using exact fractions, asserting lag stays below one block."""
    block_counts = {name: -(-size // block_rows) for name, size in sizes.items()}
    weights = {name: Fraction(weight) for name, weight in weights.items()}

    @cache
    def get_ideal_time(source: str, block: int) -> Fraction:
        return sum(
            min(block_counts[name], block * weights[name] / weights[source])
            for name in sizes
        )

    scheduled, order = Counter(), []
    for slot in range(sum(block_counts.values())):
        remaining = [
            name for name in sorted(sizes) if scheduled[name] < block_counts[name]
        ]
        released = [
            name
            for name in remaining
            if get_ideal_time(name, scheduled[name]) < slot + 1
        ]
        source = min(
            released,
            key=lambda name: math.ceil(get_ideal_time(name, scheduled[name] + 1)),
        )
        assert slot < get_ideal_time(source, scheduled[source] + 1)
        order += [source] * min(
            block_rows, sizes[source] - scheduled[source] * block_rows
        )
        scheduled[source] += 1
    return order


def test_pfair_lag_stays_below_one_block():
    rng = random.Random(0)
    for _ in range(200):
        shares = [rng.choice([1, 1, 2, 7, 40]) for _ in range(rng.randint(1, 9))]
        cycle_length, slots = sum(shares), pfair_cycle(shares)
        assert sorted(slot for source_slots in slots for slot in source_slots) == list(
            range(cycle_length)
        )
        for share, source_slots in zip(shares, slots):
            for time in range(cycle_length + 1):
                assert (
                    abs(
                        sum(slot < time for slot in source_slots) * cycle_length
                        - share * time
                    )
                    < cycle_length
                )


@pytest.mark.parametrize("block_rows", [1, 3])
def test_mixture_matches_earliest_deadline_first_schedule(spark, jvm_only, block_rows):
    sizes = {"a": 9000, "b": 1500, "c": 500}
    weights = {"a": Fraction(7, 10), "b": Fraction(2, 10), "c": Fraction(1, 10)}
    scheduled, expected = Counter(), []
    while True:
        released = [
            name
            for name in sizes
            if scheduled[name] // weights[name] <= scheduled.total()
        ]
        source = min(
            released, key=lambda name: math.ceil((scheduled[name] + 1) / weights[name])
        )
        if (scheduled[source] + 1) * block_rows > sizes[source]:
            break
        scheduled[source] += 1
        expected += [source] * block_rows

    mixed = jvm_only(
        mix_sources(documents(spark, **sizes), weights, Schedule(block_rows))
    )
    rows = sorted(
        collect_rows(
            mixed["position", "source", "doc_id", "release", "slot", "deadline"]
        )
    )
    rows_before_exhaustion = sizes["c"] // block_rows // weights["c"] * block_rows
    assert [row[1] for row in rows[:rows_before_exhaustion]] == expected[
        :rows_before_exhaustion
    ]
    assert [row[:2] for row in rows] == list(
        enumerate(reference_schedule(sizes, weights, block_rows))
    )
    assert len({row[2] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(release <= slot < deadline for *_, release, slot, deadline in rows)


def test_order_depends_on_seed_but_not_partitioning(spark):
    def collect_ordered_ids(df, seed: int) -> list[tuple]:
        mixed = sort_by_mixture_position(df, {"a": 1, "b": 1}, Schedule(seed=seed))
        return collect_rows(mixed.select("doc_id"))

    df = documents(spark, a=50, b=50)
    assert (
        collect_ordered_ids(df, 0)
        == collect_ordered_ids(df.repartition(5), 0)
        != collect_ordered_ids(df, 1)
    )


def test_mixing_continues_after_rare_source_is_exhausted(spark):
    mixed = mix_sources(documents(spark, a=1000, rare=1), {"a": 199, "rare": 1})
    assert mixed.count() == 1001


def test_mixes_skewed_source_with_many_single_document_sources(spark):
    sizes = {"hot": 5000} | {f"tiny{index}": 1 for index in range(150)}
    weights = tempered_weights(df := documents(spark, **sizes))
    mixed = sorted(
        collect_rows(mix_sources(df, weights)["position", "source", "target_weight"])
    )
    assert [row[:2] for row in mixed] == list(
        enumerate(reference_schedule(sizes, weights))
    )
    for _, source, target_weight in mixed[:200]:
        assert target_weight == pytest.approx(weights[source] / sum(weights.values()))
    assert mixed[-1][1:] == ("hot", 1)


@pytest.mark.parametrize("seed", range(3))
def test_small_tiles_match_reference_schedule_for_skewed_weights(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(pfair, "TILE_SLOTS", 1)
    rng = random.Random(seed)
    sizes = {f"s{index}": rng.choice([1, 3, 40, 300]) for index in range(5 + 9 * seed)}
    weights = {source: 1000 ** rng.random() for source in sizes}
    mixed = mix_sources(documents(spark, **sizes), weights)["position", "source"]
    assert sorted(collect_rows(mixed)) == list(
        enumerate(reference_schedule(sizes, weights))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "x" * 10**6, "a"),
        (2, "x" * 10**6, "a"),
    ]
    rows += [(3, "", "weightless"), (4, "", "unnamed")]
    weights = {None: 1, "a": 1, "weightless": 0, "absent": 9}
    mixed = mix_sources(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA), weights)
    assert_extra_columns_preserved(mixed)
    assert sorted(collect_rows(mixed.select("position", "source"))) == list(
        enumerate(["a", None] * 2)
    )
    empty_df = table(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    assert mix_sources(empty_df, tempered_weights(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(empty_df, {"a": -1})
