"""Tests that skew-aware operators match brute-force results and distribute work evenly."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.build import timestamp_at, message
from tests.compare import assert_rows, collect_rows
from zonemarts.functions.geo import EARTH_RADIUS_KM, position_to_vector
from zonemarts.operators import joins
from zonemarts.operators.nearest_city import tag_by_positions
from zonemarts.operators.proximity import near_user_pairs
from zonemarts.operators.ranking import median_per_group
from zonemarts.operators.timeline import Slicing, as_of_join, with_previous
from zonemarts.sources.literals import create_dataframe

SLICINGS = {
    "none": Slicing(),
    "hours": Slicing((1,)),
    "ranges": Slicing((1,), has_bursts=True),
}


def reference_distance_km(point_a, point_b) -> float:
    chord = math.dist(position_to_vector(*point_a), position_to_vector(*point_b))
    return 2 * EARTH_RADIUS_KM * math.asin(min(chord / 2, 1))


def largest_share(df, *keys) -> float:
    counts = [count for *_, count in collect_rows(df.groupBy(*keys).count())]
    return max(counts) / sum(counts)


@pytest.fixture
def keyed(spark, everything_is_hot):
    """Return rows skewed towards one key and one owner within it, as a list and a DataFrame."""
    rng = random.Random(2)
    rows = [(rng.choice([0, 0, n % 9]), rng.choice([7, n % 20]), n) for n in range(150)]
    return rows, create_dataframe(spark, rows, "key bigint, owner bigint, id bigint")


@pytest.mark.parametrize("owners", [None, ("owner", "other")])
def test_tiled_join_returns_each_match_once_and_balances_partitions(keyed, owners):
    rows, df = keyed
    joined_df = joins.tiled_join(
        df, df.toDF("key", "other", "other_id"), ["key"], owners
    )
    pairs = [(a, b) for a, b in itertools.product(rows, rows) if a[0] == b[0]]
    expected = [(a[2], b[2]) for a, b in pairs if not owners or a[1] != b[1]]
    assert_rows(joined_df.select("id", "other_id"), expected)
    assert (
        largest_share(joined_df.select(F.spark_partition_id().alias("task")), "task")
        < 0.25
    )


def test_tiled_self_join_returns_each_pair_once_and_balances_partitions(keyed):
    rows, df = keyed
    joined_df = joins.tiled_self_join(df, ["key"], "owner")
    pairs = itertools.product(rows, rows)
    expected = [(a[2], b[2]) for a, b in pairs if a[0] == b[0] and a[1] > b[1]]
    assert_rows(joined_df.select("id", "other_id"), expected)
    assert (
        largest_share(joined_df.select(F.spark_partition_id().alias("task")), "task")
        < 0.25
    )


@pytest.mark.parametrize("km", [0.01, 1, 3000])
def test_grid_join_finds_all_pairs_at_poles_and_antimeridian(spark, km):
    rng, step = random.Random(3), 2 * km / 111

    def sample_nearby_point(lat: float, lon: float) -> tuple[float, float]:
        lat = max(-90.0, min(90.0, lat + rng.uniform(-step, step)))
        width = min(step / math.cos(math.radians(lat)), 180)
        return lat, (lon + rng.uniform(-width, width) + 180) % 360 - 180

    points = [
        sample_nearby_point(*centre)
        for centre in [(90, 0), (-90, 0), (0, 180), (80, 180), (45, 0)] * 40
    ]
    points_df = create_dataframe(
        spark, [(n, *p) for n, p in enumerate(points)], "n long, a double, b double"
    )
    pairs_df = near_user_pairs(points_df.toDF("user_id", "lat", "lon"), km).drop(
        "min_km"
    )
    index_pairs = itertools.combinations(range(len(points)), 2)
    assert_rows(
        pairs_df,
        [
            (b, a)
            for a, b in index_pairs
            if reference_distance_km(points[a], points[b]) < km
        ],
    )


@pytest.mark.parametrize("count", [1, 30, 128, 200])
def test_tags_nearest_city_and_breaks_ties_by_list_order(spark, count):
    rng = random.Random(count)
    # The first centres are equidistant from the north pole.
    lats = (80.0 if n < 5 else rng.uniform(-90, 70) for n in range(count))
    centres = [(lat, rng.uniform(-180, 180)) for lat in lats]
    points = [
        (90.0, 0.0),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(50)),
    ]

    def find_nearest_city(point) -> int:
        return min(
            (round(reference_distance_km(point, c), 6), n)
            for n, c in enumerate(centres, start=1)
        )[1]

    tagged_df = tag_by_positions(
        create_dataframe(spark, points, "lat double, lon double"), centres
    )
    assert_rows(
        tagged_df.select("lat", "lon", "city_no"),
        [(*p, find_nearest_city(p)) for p in points],
    )


@pytest.fixture
def timeline(snapshot):
    """Return a factory for ``user_id, datetime, value`` rows with distinct timestamps per user.

    The factory returns the rows both as a sorted list and as a DataFrame.
    """

    def make_timeline(seed: int, count: int):
        rng = random.Random(seed)
        rows = sorted(
            (user_id, timestamp_at(1) + dt.timedelta(minutes=10 * step), step)
            for user_id in (1, 2)
            for step in rng.sample(range(100), count)
        )
        events_df = snapshot(
            [
                message(user_id, event_time, to=value)
                for user_id, event_time, value in rows
            ]
        ).events
        return rows, events_df.selectExpr(
            "message_from AS user_id", "datetime", "message_to AS value"
        )

    return make_timeline


@pytest.mark.parametrize("slicing", SLICINGS)
def test_with_previous_finds_previous_row_across_slices(timeline, slicing):
    rows, df = timeline(seed=1, count=60)
    lagged_df = with_previous(
        SLICINGS[slicing].apply(df), keep=F.expr("value > 30"), last="value"
    )
    adjacent_rows = zip([(None,) * 3, *rows], rows)
    expected = [
        (b[0], b[2], a[2] if a[0] == b[0] else None)
        for a, b in adjacent_rows
        if b[2] > 30
    ]
    assert_rows(lagged_df.select("user_id", "value", "last"), expected)


@pytest.mark.parametrize("ahead", [False, True])
@pytest.mark.parametrize("slicing", SLICINGS)
def test_as_of_join_matches_across_slices(timeline, slicing, ahead):
    (probes, probes_df), (facts, facts_df) = timeline(1, 60), timeline(2, 5)

    def find_as_of_value(user_id: int, step: int) -> int | None:
        fact_steps = [
            value for fact_user_id, _, value in facts if fact_user_id == user_id
        ]
        if ahead:
            return min((value for value in fact_steps if value >= step), default=None)
        return max((value for value in fact_steps if value <= step), default=None)

    joined_df = as_of_join(probes_df, facts_df, "fact", SLICINGS[slicing], ahead)
    expected = [
        (user_id, step, find_as_of_value(user_id, step)) for user_id, _, step in probes
    ]
    assert_rows(
        joined_df.select("user_id", "value", F.col("fact.value").alias("found")),
        expected,
    )


@pytest.mark.parametrize(("pause", "has_bursts"), [("1", False), ("0.000001", True)])
def test_skewed_user_is_split_into_small_slices(spark, pause, has_bursts):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS user_id",
        f"TIMESTAMP_NTZ '2022-03-01 00:00:00' + id * INTERVAL '{pause}' SECOND AS datetime",
    )
    slicing = Slicing.plan(df)
    assert slicing == Slicing((-1,), has_bursts)
    assert largest_share(slicing.apply(df), "user_id", "slice") < 0.03


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [
            rng.choice([0, 5, 10**9 + rng.randrange(9), rng.randrange(99)])
            for _ in range(size)
        ]
        for size in range(1, 30)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = median_per_group(
        create_dataframe(spark, rows, "key int, value bigint"), ["key"], "value"
    )
    assert_rows(
        medians_df, [(key, float(statistics.median(v))) for key, v in groups.items()]
    )
