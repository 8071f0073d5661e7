"""Tests for place visits and city inference from contacts, against hand-computed results."""

from __future__ import annotations

from tests.build import (
    ALDER,
    BIRCH,
    CEDAR,
    timestamp_at,
    make_conversation,
    day,
    message,
    north_of,
)
from tests.compare import assert_rows
from zonemarts.analytics.network import infer_cities_from_contacts
from zonemarts.plans.queries import place_footfall_mart


def test_visit_ends_after_30_minute_gap_or_event_outside_any_place(spark, snapshot):
    times = ["10:00", "10:30", "10:30", "11:00:00.000001", "11:20", "11:26"]
    events = [message(1, timestamp_at(1, time), ALDER) for time in times]
    events += [
        message(1, timestamp_at(1, time), north_of(ALDER, 50))
        for time in ("10:30", "11:10")
    ]
    events += [message(user_id, timestamp_at(8), ALDER) for user_id in (1, 2)]
    events += [message(2, timestamp_at(8), north_of(BIRCH, 1))]
    data = snapshot(events, lines=["7;Inn;-35;138,5;UTC", "3;Pier;-25,25;143,47;UTC"])
    expected = [(7, day(0), 3, 1, 1, 12.0), (7, day(7), 2, 2, 1, 0.0)]
    assert_rows(place_footfall_mart(spark, data.folder), expected)


def test_city_labels_propagate_by_votes_from_earlier_iterations(snapshot):
    events = [message(1, timestamp_at(day_number), CEDAR) for day_number in (1, 2)] + [
        message(1, timestamp_at(3), ALDER)
    ] * 3
    events += [message(2, timestamp_at(1), BIRCH), message(3, timestamp_at(1), CEDAR)]
    for pair in [
        (1, 4),
        (2, 4),
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 5),
        (5, 6),
        (6, 7),
        (8, 9),
    ]:
        events += make_conversation(*pair)
    data = snapshot(events)
    inferred = [
        (4, "Birch", 1, 1),
        (5, "Cedar", 1, 2),
        (6, "Cedar", 2, 1),
        (7, "Cedar", 3, 1),
    ]
    unreachable = [(8, None, None, None), (9, None, None, None)]
    assert_rows(
        infer_cities_from_contacts(data.events, data.cities), inferred + unreachable
    )
