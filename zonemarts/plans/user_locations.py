"""The user mart: each user's current city, home city and travel history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonemarts.functions.times import local_time
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.stays import HOME_DAYS, with_home
from zonemarts.operators.tracks import summarize_journeys, message_track

SCHEMA = """
    user_id bigint, act_city string, home_city string, travel_array array<string>,
    travel_count bigint, local_time timestamp_ntz
"""


def current_cities(
    last_seen: DataFrame, cities: CityIndex, time_col: str = "datetime"
) -> DataFrame:
    """Add ``act_city`` and ``local_time`` based on each user's latest ``city_no`` and timestamp."""
    enriched = cities.describe(last_seen, act_city="city", timezone="timezone")
    return enriched.withColumn("local_time", local_time(time_col)).drop("timezone")


def user_locations(
    events: DataFrame, cities: CityIndex, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return one row per user who sent a message with coordinates and a timestamp.

    ``act_city`` and ``local_time`` come from the latest message. ``home_city`` is the most recent
    city where the user sent messages on ``home_days`` consecutive days, or null. ``travel_array``
    lists cities in visit order; returning to a city counts as a new visit. All columns are
    computed in a single pass, without a join.
    """
    users = with_home(
        summarize_journeys(message_track(events, cities), cities), home_days
    )
    with_city_names = cities.named(
        current_cities(users, cities, "last_time"), home_city="home_no"
    )
    return with_city_names.selectExpr(
        "user_id",
        "act_city",
        "home_city",
        "route AS travel_array",
        "bigint(size(route)) AS travel_count",
        "local_time",
    )
