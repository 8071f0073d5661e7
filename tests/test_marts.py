"""Boundary tests for the business rules of the three marts, with hand-computed results."""

from __future__ import annotations

import pytest

from tests.build import (
    ALDER,
    BIRCH,
    CEDAR,
    DEGREES_PER_KM,
    MIDWAY,
    timestamp_at,
    day,
    event,
    message,
    north_of,
    subscription,
)
from tests.compare import assert_rows
from zonemarts.analytics.maps import city_distances
from zonemarts.operators.friends import recommended_pairs
from zonemarts.plans.friend_recommendations import friend_recommendations
from zonemarts.plans.publishing import MARTS
from zonemarts.plans.user_locations import user_locations
from zonemarts.plans.zone_statistics import instant_zone_statistics, zone_statistics
from zonemarts.sources.literals import create_empty_dataframe


@pytest.fixture
def build(snapshot):
    def build_mart(mart, log, **options):
        data = snapshot(log)
        return mart(data.events, data.cities, **options)

    return build_mart


def make_stay_messages(
    user: int, place, first_day: int, last_day: int, time_of_day: str = "12:00"
) -> list[dict]:
    return [
        message(user, timestamp_at(day_number, time_of_day), place)
        for day_number in range(first_day, last_day + 1)
    ]


def test_home_city_requires_28_consecutive_days(build):
    too_short = make_stay_messages(1, ALDER, 1, 27) * 2
    across_months = make_stay_messages(2, ALDER, 20, 47)
    with_gap = make_stay_messages(3, ALDER, 1, 20) + make_stay_messages(
        3, ALDER, 22, 40
    )
    with_day_trip = make_stay_messages(4, ALDER, 1, 28) + make_stay_messages(
        4, BIRCH, 10, 10, "13:00"
    )
    relocated = make_stay_messages(5, ALDER, -40, 0) + make_stay_messages(
        5, CEDAR, 1, 28
    )
    tiebreak_by_length = make_stay_messages(6, ALDER, 2, 29) + make_stay_messages(
        6, CEDAR, 1, 29, "13:00"
    )
    tiebreak_by_id = make_stay_messages(7, CEDAR, 1, 28) + make_stay_messages(
        7, BIRCH, 1, 28, "11:00"
    )
    log = too_short + across_months + with_gap + with_day_trip
    log += relocated + tiebreak_by_length + tiebreak_by_id
    expected_home_cities = [None, "Alder", None, "Alder", "Cedar", "Cedar", "Birch"]
    users_df = build(user_locations, log)
    assert_rows(
        users_df.select("user_id", "home_city"),
        enumerate(expected_home_cities, start=1),
    )


def test_user_locations_deduplicate_consecutive_visits_and_report_local_time(build):
    traveller = [
        message(1, timestamp_at(n), place)
        for n, place in enumerate([ALDER, ALDER, BIRCH, ALDER])
    ]
    after_dst_change = [message(2, timestamp_at(40), ALDER)]
    simultaneous = [
        message(3, timestamp_at(1), north_of(ALDER, 2)),
        message(3, timestamp_at(1), north_of(CEDAR, 1)),
    ]
    equidistant = [message(4, timestamp_at(40), MIDWAY)]
    missing_fields = [
        message(5, None, ALDER),
        message(5, timestamp_at(1)),
        message(None, timestamp_at(1), ALDER),
    ]
    log = traveller + after_dst_change + simultaneous + equidistant + missing_fields
    assert_rows(
        build(user_locations, log),
        [
            (
                1,
                "Alder",
                None,
                ["Alder", "Birch", "Alder"],
                3,
                timestamp_at(3, "22:30"),
            ),
            (2, "Alder", None, ["Alder"], 1, timestamp_at(40, "21:30")),
            (3, "Cedar", None, ["Cedar"], 1, timestamp_at(1, "22:00")),
            (4, "Birch", None, ["Birch"], 1, timestamp_at(40, "22:30")),
        ],
    )


def test_zone_weeks_split_at_month_boundaries_with_nulls_for_missing_event_types(build):
    log = [message(1, timestamp_at(1), ALDER)] * 2 + [
        message(1, timestamp_at(31), ALDER),
        message(2, timestamp_at(31), ALDER),
    ]
    log += [
        message(None, timestamp_at(32), ALDER),
        subscription(1, 1, timestamp_at(32), ALDER),
    ]
    log += [
        event("reaction", timestamp_at(day_number), ALDER) for day_number in (1, 15)
    ]
    log += [
        event("reaction", timestamp_at(1), BIRCH),
        event("Message", timestamp_at(1), BIRCH),
    ]
    assert_rows(
        build(zone_statistics, log),
        [
            (day(1), day(0), "Alder", 4, 2, 2, 1, None, None, 2, 1),
            (day(1), day(28), "Alder", 4, 2, None, None, None, None, 2, 2),
            (day(32), day(28), "Alder", 1, 1, None, None, 1, 1, 0, 0),
        ],
    )


def test_month_can_span_six_calendar_weeks(build):
    may_df = build(zone_statistics, make_stay_messages(1, ALDER, 62, 92))
    weekly_df = may_df.select("week", "week_message", "month_user")
    assert_rows(
        weekly_df,
        [
            (day(56 + 7 * n), num_days, 1)
            for n, num_days in enumerate([1, 7, 7, 7, 7, 2])
        ],
    )


def test_recommendation_requires_shared_channel_proximity_and_no_prior_messages(build):
    def make_subscription_pair(
        base_id: int, first_place, second_place, other_channel=None
    ) -> list[dict]:
        return [
            subscription(base_id, base_id, timestamp_at(1), first_place),
            subscription(
                base_id + 1, other_channel or base_id, timestamp_at(2), second_place
            ),
        ]

    log = make_subscription_pair(
        10, north_of(ALDER, 0.9999), ALDER
    ) + make_subscription_pair(20, north_of(ALDER, 1.0001), ALDER)
    log += make_subscription_pair(30, ALDER, ALDER) + [message(30, None, to=31)]
    log += make_subscription_pair(40, ALDER, ALDER, other_channel=41)
    log += make_subscription_pair(50, (-16.5, 179.999), (-16.5, -179.999))
    log += make_subscription_pair(2**62, (89.999, 10.0), (89.999, -170.0))
    assert_rows(
        build(friend_recommendations, log, as_of=day(31)),
        [
            (11, 10, timestamp_at(2, "22:30"), "Alder", day(31)),
            (51, 50, timestamp_at(2, "01:45"), "Dateline", day(31)),
            (2**62 + 1, 2**62, timestamp_at(1, "08:30"), "Nørth Cap's", day(31)),
        ],
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_empty_log_produces_empty_mart_with_declared_schema(spark, build, mart):
    mart_df = build(mart.build, [])
    assert mart_df.dtypes == create_empty_dataframe(spark, mart.schema).dtypes
    assert_rows(mart_df, [])


def test_simultaneous_events_deduplicate_to_event_and_sender_nearest_city_centre(
    snapshot,
):
    log = [
        message(1, timestamp_at(1), north_of(ALDER, 2)),
        message(2, timestamp_at(1), north_of(BIRCH, 1)),
    ]
    log += [message(sender, timestamp_at(2), BIRCH) for sender in (None, 3, 2)]
    log += [
        message(4, timestamp_at(8), BIRCH),
        *[event("reaction", timestamp_at(1), BIRCH)] * 2,
    ]
    data = snapshot(log)
    expected = [
        (day(1), day(0), "Birch", 3, 2, 1, 1, None, None, 2, 1),
        (day(1), day(7), "Birch", 3, 1, None, None, None, None, 2, 1),
    ]
    assert_rows(instant_zone_statistics(data.events, data.cities), expected)


def test_geotagged_event_has_distance_to_every_city(snapshot):
    data = snapshot(
        [message(1, timestamp_at(1), (-90.0, 0.0)), message(2, timestamp_at(1))]
    )
    distances_df = city_distances(data.events, data.cities).select(
        "city_id", "distance_km"
    )
    degrees_by_city = {1: 55, 4: 73.5, 9: 64.75, 10: 64.75, 70000: 179.5}
    assert_rows(
        distances_df,
        [(city, angle / DEGREES_PER_KM) for city, angle in degrees_by_city.items()],
    )


def test_recommended_pairs_with_many_locations_and_shared_channels(snapshot):
    log = [
        subscription(user, channel) for user in range(4) for channel in range(10 - user)
    ]
    log += [
        message(user, timestamp_at(1), north_of(ALDER, 0.7 * user + step / 1000))
        for user in range(4)
        for step in range(300)
    ]
    pairs_df = recommended_pairs(snapshot(log).events)
    assert_rows(pairs_df, [(user, user - 1, 10 - user, 0.401) for user in (1, 2, 3)])
