"""Tests for the physical plan properties that the marts need in order to scale."""

from __future__ import annotations

import re

import pytest

from zonemarts.operators.events import EVENT_TYPES
from zonemarts.operators.nearest_city import INLINE_CITIES, tag_by_centres
from zonemarts.operators.timeline import Slicing
from zonemarts.plans.publishing import FRIEND_RECOMMENDATIONS, MARTS
from zonemarts.plans.user_locations import user_locations
from zonemarts.plans.zone_statistics import type_counts
from zonemarts.sources import scratch
from zonemarts.sources.snapshot import Snapshot

# The JVM doesn't JIT-compile methods above this size; it interprets them, which is much slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def data(spark, sample_dir):
    return Snapshot(spark, sample_dir)


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_plans_avoid_cross_joins_python_udfs_and_message_bodies(
    data, explain, monkeypatch, mart
):
    step_dfs, original_store = [], scratch._store

    def store_spy(df, path):
        step_dfs.append(df)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_store", store_spy)
    step_dfs.append(mart.build(data.events, data.cities))
    plans = "".join(map(explain, step_dfs))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|SinglePartition", plans
    )
    assert "message:string" not in plans
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(lat,-90", plans)


def test_tagging_needs_no_join_and_no_shuffle(data, explain):
    assert not re.search("Join|Exchange", explain(data.cities.tag(data.events)))


def test_only_filters_on_input_columns_are_pushed_below_tagging(data, explain):
    tagged_df = data.cities.tag(data.events)
    plan = explain(
        tagged_df.filter("city_no = 3 AND distance_km < 5 AND event_type = 'reaction'")
    )
    assert plan.count("COS(") == explain(tagged_df).count("COS(")
    assert "EqualTo(event_type,reaction)" in plan


def test_user_mart_shuffles_and_sorts_messages_once(data, explain):
    plan = explain(user_locations(data.events, data.cities), "simple")
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_only_skewed_user_is_shuffled_twice(data, explain, monkeypatch):
    monkeypatch.setattr(Slicing, "plan", lambda _: Slicing((7,)))
    plan = explain(user_locations(data.events, data.cities), "simple")
    regular_branch, skewed_branch, _ = re.split("FileScan.*", plan)
    assert (regular_branch.count("Exchange"), skewed_branch.count("Exchange")) == (1, 2)
    assert re.search(r"Filter .*message_from.* (=|<=>) 7", skewed_branch)


@pytest.mark.parametrize("kind", EVENT_TYPES)
def test_type_counts_pushes_down_event_type_and_prunes_sender(data, explain, kind):
    plan = explain(type_counts(data.events, data.cities, kind))
    assert f"EqualTo(event_type,{kind})" in plan and "message_from" not in plan


def test_friend_self_join_reuses_shuffle_exchange(data, explain):
    pairs_df = FRIEND_RECOMMENDATIONS.build(data.events, data.cities)
    pairs_df.collect()
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(key_hash", explain(pairs_df, "simple")
    )


def test_points_are_compared_only_after_counting_shared_channels(data, explain):
    plan = explain(FRIEND_RECOMMENDATIONS.build(data.events, data.cities), "simple")
    assert not re.search("group_id.*(pieces|points)#|(pieces|points)#.*group_id", plan)


@pytest.mark.parametrize("count", [24, 26, 30, 34, 80, 96, INLINE_CITIES])
def test_tagging_codegen_stays_below_jit_method_size_limit(data, explain, count):
    tagged_df = tag_by_centres(
        data.events, [(n / 2, float(n)) for n in range(1, count + 1)]
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(tagged_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
