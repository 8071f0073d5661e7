"""Build user location tracks and derive visits and routes from them.

A *sighting* is a city-tagged event with ``user_id``, ``datetime`` and ``city_key``. A *track* is a
set of sightings deduplicated by user and timestamp, keeping the one closest to its city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.operators.events import sent_messages
from zonemarts.operators.nearest_city import CityIndex, city_no_from_key
from zonemarts.operators.stays import collect_calendar, merge_calendars
from zonemarts.operators.timeline import Slicing, slice_key, with_previous

SIGHTING = ["user_id", "datetime", "city_key"]
SIGHTING_SCHEMA = "user_id bigint, datetime timestamp_ntz, city_key bigint"


def message_sightings(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return the sender, timestamp and city key of sent messages."""
    return cities.tag(sent_messages(events)).select(SIGHTING)


def to_track(sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings into an unordered track with ``city_no``."""
    deduplicated = sightings.groupBy("user_id", "datetime").agg(
        F.expr("min(city_key) AS city_key")
    )
    return deduplicated.select("*", city_no_from_key())


def sliced_track(sightings: DataFrame, slicing: Slicing) -> DataFrame:
    """Build a track with ``city_no``, sliced for time-ordered window operations.

    Deduplication shares the sort that the next step already requires. Only with bursts, which may
    consist of duplicate timestamps, must sightings be deduplicated before the shuffle.
    """
    if slicing.has_bursts:
        return slicing.apply(to_track(sightings))
    sliced = slicing.apply(sightings.select(SIGHTING))
    slice_window = Window.partitionBy("user_id", *slice_key(sliced)).orderBy(
        "datetime", "city_key"
    )
    return (
        sliced.withColumn("time_before", F.lag("datetime").over(slice_window))
        .filter("time_before IS DISTINCT FROM datetime")
        .select(*sliced.columns, city_no_from_key())
    )


def sender_slicing(events: DataFrame) -> Slicing:
    """Plan the slicing of sender timelines. Reads only two columns and applies no event filters."""
    return Slicing.plan(events.selectExpr("message_from AS user_id", "datetime"))


def message_track(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Build a sliced track from the geolocated messages that each user sent."""
    return sliced_track(message_sightings(events, cities), sender_slicing(events))


def first_sighting(sightings: DataFrame) -> DataFrame:
    """Return the earliest row of each user's track using a single aggregation."""
    first = sightings.groupBy("user_id").agg(
        F.expr("min(struct(datetime, city_key)) AS first")
    )
    return first.select("user_id", "first.*", city_no_from_key("first.city_key"))


def last_sighting(sightings: DataFrame) -> DataFrame:
    """Return the latest row of each user's track using a single aggregation."""
    latest_expr = F.expr("max(struct(datetime, -city_key AS closeness)) AS last")
    latest = sightings.groupBy("user_id").agg(latest_expr)
    flattened = latest.selectExpr(
        "user_id", "last.datetime", "-last.closeness AS city_key"
    )
    return flattened.select("*", city_no_from_key())


def visits(track: DataFrame) -> DataFrame:
    """Return each visit's first row in a sliced track, with ``previous_no`` and ``previous_time``.

    Both are null for a user's first visit. For example, the track A A B A has three visits.
    """
    return with_previous(
        track.select("user_id", *slice_key(track), "datetime", "city_no"),
        keep=F.expr("previous_no IS DISTINCT FROM city_no"),
        previous_no="city_no",
        previous_time="datetime",
    )


def moves(track: DataFrame) -> DataFrame:
    """Return the city transitions in a sliced track: all visits except each user's first."""
    return visits(track).filter("previous_no IS NOT NULL")


def summarize_journeys(
    track: DataFrame, cities: CityIndex, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate a sliced track to one row per key.

    Returns ``first_time``, ``last_time``, the last ``city_no``, the ``calendar`` of days in each
    city, and ``route``: the city names in time order, without consecutive duplicates.

    Slices are pre-aggregated, so the final aggregation receives one row per slice and collects
    nothing larger than the route itself. Unsliced rows skip the final aggregation.
    """
    summaries = _summarize_slices(track, cities, [*keys, *slice_key(track)])
    if not slice_key(track):
        return summaries
    previous_city = F.lag(F.expr("element_at(route, -1)")).over(
        Window.partitionBy(*keys).orderBy("last_time")
    )
    deduplicated_route = F.expr(
        "IF(came_from = route[0], slice(route, 2, size(route)), route)"
    )
    route_segments = "collect_list(IF(size(route) > 0, struct(last_time, route), NULL))"
    merged = (
        summaries.filter("slice IS NOT NULL")
        .withColumn("came_from", previous_city)
        .withColumn("route", deduplicated_route)
        .groupBy(*keys)
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("max_by(city_no, last_time) AS city_no"),
            merge_calendars(),
            F.expr(f"flatten(sort_array({route_segments}).route) AS route"),
        )
    )
    return summaries.filter("slice IS NULL").drop("slice").unionByName(merged)


def _summarize_slices(
    track: DataFrame, cities: CityIndex, keys: list[str]
) -> DataFrame:
    """Aggregate each slice, using only its last row and rows where the city or date changes."""
    slice_window = Window.partitionBy(keys).orderBy("datetime")
    adjacent_cols = {
        "previous_no": F.lag("city_no").over(slice_window),
        "previous_time": F.lag("datetime").over(slice_window),
        "next_time": F.lead("datetime").over(slice_window),
    }
    city_changed = "previous_no IS DISTINCT FROM city_no"
    changes = track.withColumns(adjacent_cols).filter(
        f"{city_changed} OR date(previous_time) < date(datetime) OR next_time IS NULL"
    )
    arrivals = f"collect_list(IF({city_changed}, struct(datetime, city), NULL))"
    return (
        cities.named(changes)
        .groupBy(keys)
        .agg(
            F.expr("min(datetime) AS first_time"),
            F.expr("max(datetime) AS last_time"),
            F.expr("max_by(city_no, datetime) AS city_no"),
            collect_calendar(),
            F.expr(f"sort_array({arrivals}).city AS route"),
        )
    )
