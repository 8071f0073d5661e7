"""Tie-breaking and boundary tests for the analytics queries, with hand-computed results."""

from __future__ import annotations

import math

import pytest

from tests.build import (
    ALDER,
    BIRCH,
    CEDAR,
    timestamp_at,
    day,
    make_delivery,
    event,
    message,
    north_of,
)
from tests.build import subscription as joins
from tests.compare import assert_rows
from zonemarts.analytics import queries
from zonemarts.ingest import queries as ingest


@pytest.fixture
def run(spark, snapshot):
    return lambda query, *log, **tables: query(spark, snapshot(*log, **tables).folder)


def make_stay_messages(
    user: int, place: tuple, first_day: int, num_days: int
) -> list[dict]:
    return [
        message(user, timestamp_at(day_number), place)
        for day_number in range(first_day, first_day + num_days)
    ]


def make_trip_messages(user: int, *places: tuple) -> list[dict]:
    """Build one message per place on consecutive days, starting on March 1."""
    return [
        message(user, timestamp_at(day_number), place)
        for day_number, place in enumerate(places, start=1)
    ]


def test_sender_expires_from_each_rolling_window_at_its_boundary(run):
    log = [
        message(1, timestamp_at(1, "23:59:59"), ALDER),
        event("reaction", timestamp_at(32)),
    ]
    daily_df = (
        run(queries.zone_rolling_active_users, log)
        .filter("city = 'Alder'")
        .drop("city")
    )
    assert_rows(
        daily_df,
        [(day(n), int(n == 1), int(n <= 7), int(n <= 31)) for n in range(1, 33)],
    )


def test_audience_growth_counts_new_retained_churned_and_returning_senders(run):
    log = [message(1, timestamp_at(day_number), ALDER) for day_number in (6, 7, 28)]
    expected = [
        (0, 1, 1, 0, 0, 0),
        (7, 1, 0, 1, 0, 0),
        (14, 0, 0, 0, 0, 1),
        (28, 1, 0, 0, 1, 0),
    ]
    weekly_df = run(queries.zone_audience_growth, log)
    assert_rows(
        weekly_df, [("Alder", day(monday), *counts) for monday, *counts in expected]
    )


def test_cohort_retention_counts_activity_in_any_city_by_calendar_week(run):
    log = [
        message(1, timestamp_at(6), ALDER),
        message(2, timestamp_at(1), ALDER),
        message(1, timestamp_at(7), BIRCH),
    ]
    expected = [("Alder", day(0), 0, 2, 2, 1.0), ("Alder", day(0), 1, 2, 1, 0.5)]
    assert_rows(run(queries.zone_cohort_retention, log), expected)


def test_repeated_dst_hour_maps_to_one_local_hour(run):
    # Adelaide turned its clocks back from 03:00 to 02:00 on Sunday, 3 April 2022.
    log = [
        message(1, timestamp_at(33, time_of_day), ALDER)
        for time_of_day in ("15:30", "16:30", "17:29", "17:30")
    ]
    expected = [("Alder", 7, 2, 3, 0, 0, 0.75), ("Alder", 7, 3, 1, 0, 0, 0.25)]
    assert_rows(run(queries.zone_local_hour_activity, log), expected)


def test_residency_requires_28_consecutive_days(run):
    log = [
        *make_stay_messages(1, ALDER, 1, 28),
        *make_stay_messages(2, ALDER, 1, 27),
        message(1, timestamp_at(30), BIRCH),
    ]
    expected = [(day(1), "Alder", 1, 0, 1), (day(1), "Birch", 0, 1, 0)]
    assert_rows(run(queries.zone_residents_and_visitors, log), expected)


def test_top_channels_break_ties_by_id_and_are_limited_to_ten(run):
    log = [joins(1, channel, place=ALDER) for channel in (*range(1, 12), 1)]
    log += [
        joins(2, 11, None, ALDER),
        joins(3, 1, place=BIRCH),
        joins(1, 1, place=BIRCH),
    ]
    expected = [
        ("Alder", 1, 11, 2, 1.0),
        ("Alder", 2, 1, 1, 0.5),
        ("Birch", 1, 1, 2, 1.0),
    ]
    expected += [("Alder", channel + 1, channel, 1, 1.0) for channel in range(2, 10)]
    assert_rows(run(queries.zone_top_channels, log), expected)


def test_receiver_city_uses_simultaneous_but_not_later_messages(run):
    log = [
        message(1, timestamp_at(day_number), ALDER, to=2) for day_number in (1, 2, 2)
    ]
    log += [message(2, timestamp_at(2), BIRCH, to=2)]
    expected = [("Alder", "(unknown)", 1, 1), ("Alder", "Birch", 2, 1)]
    assert_rows(run(queries.intercity_message_flows, log), expected)


def test_event_counts_for_every_city_within_radius_including_across_antimeridian(run):
    log = [message(1, None, north_of(ALDER, km)) for km in (4.999, 5.001, 100.001)]
    log += [event("reaction", place=BIRCH), message(2, place=(-16.5, -179.999))]
    expected = [("Alder", 5, 1, 1), ("Alder", 25, 2, 1), ("Alder", 100, 2, 1)]
    expected += [("Birch", km, 1, 0) for km in (5, 25, 100)]
    expected += [("Cedar", km, 1, 0) for km in (25, 100)]
    expected += [("Dateline", km, 1, 1) for km in (5, 25, 100)]
    assert_rows(
        run(queries.city_radius_audience, log).filter("event_rows > 0"), expected
    )


def test_nearest_place_breaks_ties_by_id_and_is_null_when_out_of_range(run):
    lines = ["10;East;0;0,01;UTC", "9;West;0;-0.01;UTC"]
    log = [
        message(1, place=position)
        for position in ((0.0, 0.0), (-0.0, 0.0), (0.0, 0.056))
    ]
    places_df = run(queries.nearest_place, log, lines=lines)
    assert_rows(
        places_df.select("lon", "event_rows", "place_id"),
        [(0.0, 2, 9), (0.056, 1, None)],
    )


def test_heatmap_cells_round_down_and_wrap_at_antimeridian(run):
    log = [message(1, place=(-0.01, 180.0)), event("reaction", place=(-0.01, -180.0))]
    expected = [(level, -1, -180 * level, 2, 1) for level in (1, 8, 64)]
    assert_rows(run(queries.activity_heatmap, log), expected)


def test_hotspots_merge_diagonally_adjacent_cells_across_antimeridian(run):
    users_by_place = {
        (0.001, 179.999): range(5),
        (0.01, -180.0): range(1, 6),
        (0.02, -180.0): range(4),
    }
    log = [
        message(user, place=place)
        for place, users in users_by_place.items()
        for user in users
    ]
    expected = [(0, 23039, 5, 0, 23039, 2, 6), (1, -23040, 5, 0, 23039, 2, 6)]
    assert_rows(run(queries.activity_hotspots, log), expected)


def test_missing_city_is_forward_filled_from_same_or_earlier_timestamp(run):
    log = [
        message(1, timestamp_at(2), north_of(ALDER, 1)),
        message(1, timestamp_at(2), BIRCH),
    ]
    log += [message(1, timestamp_at(day_number)) for day_number in (1, 2, 40, 40)]
    filled_df = run(queries.fill_missing_city, log).select(
        "datetime", "seen_at", "city"
    )
    assert_rows(
        filled_df,
        [
            (timestamp_at(1), None, None),
            *((timestamp_at(n), timestamp_at(2), "Birch") for n in (2, 40, 40)),
        ],
    )


def test_home_city_move_requires_qualifying_streak_in_another_city(run):
    log = (
        make_stay_messages(1, ALDER, -60, 28)
        + make_stay_messages(1, ALDER, -30, 28)
        + make_stay_messages(1, CEDAR, -1, 27)
    )
    moves_df = run(queries.home_city_moves, log + make_stay_messages(1, BIRCH, 27, 28))
    assert_rows(moves_df, [(1, "Alder", day(-3), "Birch", day(27))])


def test_base_city_breaks_ties_by_lowest_id_and_last_trip_stays_open(run):
    trips_df = run(
        queries.trips_from_base_city,
        make_trip_messages(1, BIRCH, CEDAR, ALDER, BIRCH, CEDAR),
    )
    first_trip = (
        1,
        "Birch",
        timestamp_at(2),
        timestamp_at(3),
        ["Cedar", "Alder"],
        timestamp_at(4),
    )
    assert_rows(
        trips_df,
        [first_trip, (1, "Birch", timestamp_at(5), timestamp_at(5), ["Cedar"], None)],
    )


def test_travel_flows_use_arrival_week_and_interpolated_median_gap(run):
    log = [message(1, timestamp_at(6), ALDER), message(1, timestamp_at(7), BIRCH)]
    log += [
        message(2, timestamp_at(7, "11:30"), ALDER),
        message(2, timestamp_at(7), BIRCH),
    ]
    assert_rows(
        run(queries.city_travel_flows, log), [(day(7), "Alder", "Birch", 2, 2, 12.25)]
    )


def test_top_routes_count_overlaps_and_break_ties_by_numeric_city_id(run):
    log = make_trip_messages(
        1, ALDER, CEDAR, ALDER, CEDAR, CEDAR, ALDER
    ) + make_trip_messages(2, BIRCH, ALDER, CEDAR)
    expected = [
        (1, "Alder", "Cedar", "Alder", 1, 2),
        (2, "Birch", "Alder", "Cedar", 1, 1),
        (3, "Cedar", "Alder", "Cedar", 1, 1),
    ]
    assert_rows(run(queries.top_travel_routes, log), expected)


def test_impossible_travel_must_exceed_both_distance_and_speed_thresholds(run):
    stops = [
        ("12:00", 0),
        ("12:01", 99),
        ("12:07", 200),
        ("12:07", 301),
        ("12:14", 402),
    ]
    log = [
        message(1, timestamp_at(1, time_of_day), north_of(ALDER, km))
        for time_of_day, km in stops
    ]
    anomalies_df = run(queries.impossible_travel, log).select(
        "previous_time", "distance_km", "speed_kmh"
    )
    assert_rows(
        anomalies_df,
        [
            (timestamp_at(1, "12:01"), 101.0, 1010.0),
            (timestamp_at(1, "12:07"), 101.0, None),
        ],
    )


def test_most_frequent_position_breaks_ties_by_lowest_latitude(run):
    log = [message(1, None, north_of(ALDER, km)) for km in (3, 3, 0, 0, 4)]
    expected = [(1, 5, 3, *ALDER, 4.0, math.sqrt(34 / 5))]
    assert_rows(run(queries.user_mobility_range, log), expected)


def test_encounter_window_is_thirty_minutes_including_across_midnight(run):
    log = [
        message(1, timestamp_at(1, "23:45"), ALDER),
        message(2, timestamp_at(2, "00:15"), north_of(ALDER, 0.999)),
    ]
    log += [message(3, timestamp_at(1, "23:14:59"), ALDER)]
    log += [joins(4, 1, timestamp_at(1, "23:45"), north_of(ALDER, -1.001))]
    expected = [(2, 1, 1, 1, timestamp_at(2, "00:15"), timestamp_at(2, "00:15"))]
    assert_rows(run(queries.nearby_encounters, log), expected)


def test_five_nearest_users_break_ties_by_lowest_id(run):
    log = [message(user, timestamp_at(1), ALDER) for user in range(1, 8)]
    log += [
        message(9, timestamp_at(1), BIRCH),
        *(message(9, timestamp_at(2), north_of(ALDER, km)) for km in (2, 3)),
    ]
    nearest_df = run(queries.nearest_users, log).filter("user_id = 9")
    assert_rows(nearest_df, [(9, rank, rank, 2.0) for rank in range(1, 6)])


def test_recommendations_rank_by_shared_channels_then_distance_then_id(run):
    distances = {1: 0, 2: 0.5, 3: 0.5, 4: 0.25, 5: 0.75}
    log = [joins(user, 7, place=north_of(ALDER, km)) for user, km in distances.items()]
    recommendations_df = run(
        queries.top_friend_recommendations, [*log, joins(1, 8), joins(5, 8)]
    )
    ranked_df = recommendations_df.filter("user_id = 1").select(
        "suggestion_rank", "suggested_id"
    )
    assert_rows(ranked_df, enumerate([5, 4, 2, 3], start=1))


def test_place_line_gets_first_matching_status(run):
    status_by_line = {
        "id;a;b;c": "bad_fields",
        " id ;;;;": "header",
        "-1;A;91;0;UTC": "bad_id",
        "7;A;90,01;0;UTC": "bad_position",
        "7;A;1.;0;UTC": "bad_position",
        " 07;;-90;180,0;": "ok",
        "7;B;1;1;UTC": "repeat",
    }
    places_df = run(ingest.load_places, lines=list(status_by_line))
    assert_rows(
        places_df.select("line_no", "status"),
        enumerate(status_by_line.values(), start=1),
    )
    assert_rows(
        places_df.filter("place_id IS NOT NULL"),
        [(6, "ok", 7, None, -90.0, 180.0, None)],
    )


def test_landing_id_and_timestamp_parsing_edge_cases(run):
    cases = [
        (
            "9" * 18,
            "2022-03-01T23:59:59.5",
            "ok",
            10**18 - 1,
            timestamp_at(1, "23:59:59.5"),
        ),
        (" 007 ", "", "ok", 7, None),
        ("1" * 19, "2022-02-29 00:00:00", "bad_id", None, None),
        ("\t1", "2022-03-01 12:00:00", "bad_id", None, timestamp_at(1)),
        ("", "2022-03-01 24:00:00", "bad_time", None, None),
        ("1", "1899-12-31 00:00:00", "bad_time", 1, None),
        ("1", "2022-03-01 12:00:00.1234567", "bad_time", 1, None),
    ]
    landing = [
        make_delivery(
            delivery_id, message(1), message_from=sender, datetime=raw_timestamp
        )
        for delivery_id, (sender, raw_timestamp, *_) in enumerate(cases)
    ]
    typed_df = run(ingest.landing_events_typed, landing=landing)
    expected = [(delivery_id, *case[2:]) for delivery_id, case in enumerate(cases)]
    assert_rows(
        typed_df.select("delivery_id", "status", "message_from", "datetime"), expected
    )
