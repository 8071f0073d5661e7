"""Analyses of user movement between cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.geo import haversine_km, is_located
from zonemarts.functions.times import (
    MICROS_PER_HOUR,
    day_of,
    local_time,
    micros_between,
    week_of,
)
from zonemarts.operators import stays, timeline, tracks
from zonemarts.operators.events import key_by_user, filter_located, filter_timestamped
from zonemarts.operators.joins import skew_lookup_join
from zonemarts.operators.nearest_city import CityIndex, city_no_from_key
from zonemarts.operators.proximity import POSITION
from zonemarts.operators.ranking import median_per_group
from zonemarts.operators.stays import HOME_DAYS
from zonemarts.operators.timeline import Slicing, as_of_join, with_previous
from zonemarts.operators.tracks import message_track
from zonemarts.sources.scratch import materialize, materialize_all

_USER_TIME_KEY = ["user_id", "datetime"]

# Upper bound on the length of one degree of latitude or longitude.
_KM_PER_DEGREE = 111.2


def city_day_runs(
    events: DataFrame, cities: CityIndex, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return runs of consecutive messaging days per user and city, used to infer home cities."""
    runs = cities.named(stays.day_runs(stays.city_days(message_track(events, cities))))
    is_home_run = (F.col("days") >= home_days).alias("is_home_run")
    return runs.select(
        "user_id", "city", "first_day", "last_day", "days", "messages", is_home_run
    )


def distinct_cities(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return each user's distinct cities in first-visit order, with city and visit counts."""
    per_city = (
        tracks.visits(message_track(events, cities))
        .groupBy("user_id", "city_no")
        .agg(F.min("datetime").alias("reached"), F.count("*").alias("visits"))
    )
    ordered_cities = F.sort_array(F.collect_list(F.struct("reached", "city")))["city"]
    return (
        cities.named(per_city)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("city_count"),
            ordered_cities.alias("first_visit_order"),
            F.sum("visits").alias("visits"),
        )
    )


def home_moves(
    events: DataFrame, cities: CityIndex, home_days: int = HOME_DAYS
) -> DataFrame:
    """Detect relocations: successive runs of at least ``home_days`` days in different cities."""
    calendars = stays.build_calendars(message_track(events, cities))
    runs = calendars.select("user_id", F.inline(stays.home_runs(home_days)))
    user_window = Window.partitionBy("user_id").orderBy(
        "first_day", "last_day", "city_no"
    )
    lagged_runs = runs.withColumns(
        {
            "from_no": F.lag("city_no").over(user_window),
            "left_on": F.lag("last_day").over(user_window),
        }
    )
    relocations = cities.named(
        lagged_runs.filter("from_no <> city_no"), from_city="from_no", to_city="city_no"
    )
    return relocations.selectExpr(
        "user_id", "from_city", "left_on", "to_city", "first_day AS settled_on"
    )


def overnight_cities(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Infer each user's home as the city where they were active on the most nights.

    The user mart requires four weeks of daily messages to assign a home, which few users meet.
    This covers anyone with an event between 20:00 and 08:00 local time. Ties are broken by the most
    recent night, then the lowest city ID. ``share`` is the city's fraction of the user's nights
    across all cities.
    """
    events_with_tz = cities.describe(
        cities.tag(key_by_user(filter_timestamped(events))), timezone="timezone"
    )
    per_city = (
        events_with_tz.withColumn("local", local_time("datetime"))
        .filter("hour(local) >= 20 OR hour(local) < 8")
        .selectExpr("user_id", "city_no", "date(local - INTERVAL '8' HOUR) AS night")
        .groupBy("user_id", "city_no")
        .agg(
            F.expr("count(DISTINCT night) AS nights"),
            F.expr("max(night) AS last_night"),
        )
    )
    top_city = F.expr("max(struct(nights, last_night, -city_no AS rank)) AS best")
    per_user = per_city.groupBy("user_id").agg(top_city, F.expr("sum(nights) AS total"))
    return cities.named(per_user.selectExpr("*", "-best.rank AS city_no")).selectExpr(
        "user_id",
        "city",
        "best.nights",
        "best.last_night",
        "best.nights / total AS share",
    )


def _base_cities(track: DataFrame) -> DataFrame:
    """Return ``user_id, base_no, last_seen`` for each user.

    The base city is the one with the most active days, with ties broken by the lowest city ID.
    """
    per_city = track.groupBy("user_id", "city_no").agg(
        F.count_distinct(day_of()).alias("days"), F.max("datetime").alias("last_seen")
    )
    return per_city.groupBy("user_id").agg(
        F.expr("max_by(city_no, struct(days, -city_no)) AS base_no"),
        F.max("last_seen").alias("last_seen"),
    )


def trips(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return each user's trips away from their base city, with the route taken.

    The base city is the one where the user sent messages on the most days.
    """
    slicing = tracks.sender_slicing(events)
    track = tracks.sliced_track(tracks.message_sightings(events, cities), slicing)
    visits, base_cities = materialize_all(tracks.visits(track), _base_cities(track))
    visits = skew_lookup_join(visits, base_cities, "user_id", slicing.is_busy)
    base_visits = visits.filter("city_no = base_no").select(
        "user_id", "datetime", "previous_time"
    )
    # All visits in a trip match the same next base-city visit, which serves as the trip key.
    trip_visits = as_of_join(
        visits.filter("city_no <> base_no"), base_visits, "return", slicing, ahead=True
    )
    end_columns = {
        "returned_at": F.col("return.datetime"),
        "ended_at": F.coalesce("return.previous_time", "last_seen"),
    }
    trip_summaries = tracks.summarize_journeys(
        trip_visits.withColumns(end_columns),
        cities,
        ["user_id", "base_no", *end_columns],
    )
    return cities.named(trip_summaries, base_city="base_no").selectExpr(
        "user_id",
        "base_city",
        "first_time AS started_at",
        "ended_at",
        "route",
        "returned_at",
    )


def travel_flows(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count moves and travellers per week and city pair, with the median time between messages."""
    flow_keys = ["week", "previous_no", "city_no"]
    moves = materialize(
        tracks.moves(message_track(events, cities))
        .withColumns(
            {"week": week_of(), "gap": micros_between("previous_time", "datetime")}
        )
        .select(*flow_keys, "user_id", "gap")
    )
    counts = moves.groupBy(flow_keys).agg(
        F.count("*").alias("moves"), F.count_distinct("user_id").alias("travellers")
    )
    flows = counts.join(median_per_group(moves, flow_keys, "gap"), flow_keys)
    median_gap_hours = (F.col("median") / MICROS_PER_HOUR).alias("median_gap_hours")
    return cities.named(flows, from_city="previous_no", to_city="city_no").select(
        "week", "from_city", "to_city", "moves", "travellers", median_gap_hours
    )


def top_routes(events: DataFrame, cities: CityIndex, count: int = 50) -> DataFrame:
    """Return the top ``count`` three-stop routes by distinct travellers.

    Routes may overlap, and round trips such as A -> B -> A are included.
    """
    stop_columns = {
        "first_city": "first_no",
        "second_city": "previous_no",
        "third_city": "city_no",
    }
    moves = tracks.moves(message_track(events, cities)).drop("previous_time")
    routes = (
        with_previous(moves, first_no="previous_no")
        .filter("first_no IS NOT NULL")
        .groupBy(*stop_columns.values())
        .agg(
            F.count_distinct("user_id").alias("travellers"),
            F.count("*").alias("occurrences"),
        )
    )
    sort_keys = [F.desc("travellers"), F.desc("occurrences"), *stop_columns.values()]
    rank = F.row_number().over(Window.orderBy(*sort_keys)).alias("route_rank")
    ranked = routes.orderBy(*sort_keys).limit(count).select("*", rank)
    return cities.named(ranked, **stop_columns).select(
        "route_rank", *stop_columns, "travellers", "occurrences"
    )


def detect_impossible_travel(
    events: DataFrame, min_km: float = 100, max_kmh: float = 1000
) -> DataFrame:
    """Find points over ``min_km`` from the user's previous one, reached faster than ``max_kmh``."""
    point_columns = ["user_id", "datetime", "lat", "lon"]
    points = key_by_user(filter_located(filter_timestamped(events))).select(
        point_columns
    )
    slicing = Slicing.plan(key_by_user(events))
    # Duplicates are zero distance apart and never flagged, so deduplicate only to handle bursts.
    segments = with_previous(
        slicing.apply(points.distinct() if slicing.has_bursts else points, POSITION),
        ties=POSITION,
        keep=F.expr(
            f"abs(lat - from_lat) + abs(lon - from_lon) > {min_km / _KM_PER_DEGREE}D"
        ),
        previous_time="datetime",
        from_lat="lat",
        from_lon="lon",
    )
    distance = haversine_km("from_lat", "from_lon", "lat", "lon").alias("distance_km")
    elapsed_hours = micros_between("previous_time", "datetime") / MICROS_PER_HOUR
    return (
        segments.select(*point_columns, "previous_time", distance)
        .filter(
            F.col("distance_km") > F.greatest(F.lit(min_km), max_kmh * elapsed_hours)
        )
        .withColumn("speed_kmh", F.try_divide("distance_km", elapsed_hours))
    )


def most_frequent_positions(positions: DataFrame) -> DataFrame:
    """Return each user's distinct position count and most frequent position.

    Expects the output of ``position_counts``.
    """
    top_position = F.expr("min(struct(-count, lat, lon)) AS usual")
    per_user = positions.groupBy("user_id").agg(
        F.expr("count(*) AS positions"), top_position
    )
    return per_user.selectExpr(
        "user_id", "positions", "usual.lat usual_lat", "usual.lon usual_lon"
    )


def position_counts(events: DataFrame) -> DataFrame:
    """Count events per ``user_id, lat, lon``."""
    return key_by_user(filter_located(events)).groupBy("user_id", *POSITION).count()


def mobility_range(events: DataFrame) -> DataFrame:
    """Return each user's most frequent position and the maximum and RMS event distance from it."""
    positions = materialize(position_counts(events))
    top_positions = materialize(most_frequent_positions(positions))
    return (
        skew_lookup_join(
            positions,
            top_positions,
            "user_id",
            is_hot=f"positions > {timeline.MIN_BUSY_ROWS}",
        )
        .withColumn("km", haversine_km("usual_lat", "usual_lon", "lat", "lon"))
        .groupBy("user_id", "usual_lat", "usual_lon")
        .agg(
            F.sum("count").alias("event_rows"),
            F.count("*").alias("positions"),
            F.max("km").alias("max_km"),
            F.expr("sqrt(sum(count * km * km) / sum(count)) AS rms_km"),
        )
        .select(
            "user_id",
            "event_rows",
            "positions",
            "usual_lat",
            "usual_lon",
            "max_km",
            "rms_km",
        )
    )


def fill_missing_cities(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Return timestamped events without valid coordinates, with the user's last known city.

    ``seen_at`` is the time that city was last observed.
    """
    user_events = key_by_user(filter_timestamped(events))
    slicing = Slicing.plan(user_events)
    tagged_events = cities.tag(user_events)
    unlocated = user_events.filter(~is_located().eqNullSafe(True)).select(
        *_USER_TIME_KEY, "event_type"
    )
    if slicing.has_bursts:
        # Time slicing cannot split a single timestamp, so look up each (user, timestamp) key once.
        known_locations = tracks.to_track(tagged_events).select(tracks.SIGHTING)
        location_lookup = as_of_join(
            unlocated.select(_USER_TIME_KEY).distinct(),
            known_locations,
            "seen",
            slicing,
        )
        filled = unlocated.join(location_lookup, _USER_TIME_KEY)
    else:
        filled = as_of_join(
            unlocated, tagged_events.select(tracks.SIGHTING), "seen", slicing
        )
    return cities.named(
        filled.select("*", city_no_from_key("seen.city_key"))
    ).selectExpr(
        "user_id", "event_type", "datetime", "seen.datetime AS seen_at", "city"
    )
