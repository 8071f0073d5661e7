"""The footfall mart: weekly visit metrics for points of interest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.analytics.maps import nearest_places
from zonemarts.functions.geo import km_to_millimetres
from zonemarts.functions.times import MICROS_PER_HOUR, micros_between, minutes, week_of
from zonemarts.operators import joins
from zonemarts.operators.events import key_by_user, filter_located, filter_timestamped
from zonemarts.operators.proximity import POSITION
from zonemarts.operators.timeline import Slicing, with_next, with_previous
from zonemarts.sources import files
from zonemarts.sources.scratch import materialize, scratch_scope

GAP_MINUTES = 30
SCHEMA = """
    place_id bigint, week date, visits bigint, visitors bigint, new_visitors bigint,
    mean_minutes double
"""


def place_visits(
    events: DataFrame, places: DataFrame, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Sessionize events into one ``user_id, place_id, arrived_at, left_at`` row per visit.

    A visit ends on a gap longer than ``gap_minutes``, or on an event that matches a different
    place or no place.
    """

    def is_visit_boundary(
        adjacent_place_col: str, start_col: str, end_col: str
    ) -> Column:
        is_within_gap = F.col(end_col) - F.col(start_col) <= minutes(gap_minutes)
        return ~(
            F.col("place_id").eqNullSafe(F.col(adjacent_place_col)) & is_within_gap
        )

    is_start = is_visit_boundary("previous_place", "previous_time", "datetime")
    is_end = is_visit_boundary("next_place", "datetime", "next_time")
    user_events = key_by_user(filter_timestamped(filter_located(events))).select(
        "user_id", "datetime", *POSITION
    )
    track = Slicing.plan(user_events).apply(
        _deduplicate_simultaneous_events(user_events, places)
    )
    track = with_previous(track, previous_place="place_id", previous_time="datetime")
    is_boundary = F.isnotnull("place_id") & (is_start | is_end)
    boundaries = with_next(
        track, keep=is_boundary, next_place="place_id", next_time="datetime"
    )
    return with_next(boundaries, keep=is_start, next_end="datetime").select(
        "user_id",
        "place_id",
        F.col("datetime").alias("arrived_at"),
        F.when(is_end, F.col("datetime")).otherwise(F.col("next_end")).alias("left_at"),
    )


def _deduplicate_simultaneous_events(events: DataFrame, places: DataFrame) -> DataFrame:
    """Keep the nearest place per user and timestamp, breaking ties by lowest ``place_id``."""
    nearest = materialize(nearest_places(events, places))
    joined = joins.skew_lookup_join(
        events, nearest, POSITION, F.col("event_rows") > joins.HOT_KEY_ROWS
    )
    sort_key = F.when(
        F.isnotnull("place_id"), F.struct(km_to_millimetres("distance_km"), "place_id")
    )
    return joined.groupBy("user_id", "datetime").agg(
        F.min(sort_key).place_id.alias("place_id")
    )


def place_footfall(visits: DataFrame) -> DataFrame:
    """Aggregate visit count, distinct visitors and mean duration by place and arrival week.

    ``new_visitors`` counts users with no visit to the place in an earlier week.
    """
    first_week = F.min("week").over(Window.partitionBy("place_id", "user_id"))
    return (
        visits.withColumn("micros", micros_between("arrived_at", "left_at"))
        .groupBy("place_id", "user_id", week_of("arrived_at").alias("week"))
        .agg(F.expr("count(*) AS stays"), F.expr("sum(micros) AS micros"))
        .withColumn("first_week", first_week)
        .groupBy("place_id", "week")
        .agg(
            F.expr("sum(stays) AS visits"),
            F.expr("count(*) AS visitors"),
            F.expr("count_if(week = first_week) AS new_visitors"),
            F.expr(
                f"sum(double(micros)) / sum(stays) / {MICROS_PER_HOUR // 60} AS mean_minutes"
            ),
        )
    )


def publish_footfall(events: DataFrame, places: DataFrame, out_path: str) -> DataFrame:
    """Materialize the mart, then overwrite ``out_path/place_footfall`` and read it back."""
    spark = events.sparkSession
    mart_path = f"{out_path}/place_footfall"
    with scratch_scope(spark):
        files.write_folder(
            materialize(place_footfall(place_visits(events, places))), mart_path
        )
    return spark.read.schema(SCHEMA).parquet(mart_path)
