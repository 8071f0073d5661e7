"""Cluster positions into zones and users into segments."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonemarts.functions.geo import position_to_vector, unit_vector, vector_to_position
from zonemarts.operators.events import (
    MESSAGE,
    SUBSCRIPTION,
    key_by_user,
    is_type,
    filter_located,
)
from zonemarts.operators.grid import Grid
from zonemarts.operators.nearest_city import CityIndex, tag_by_positions
from zonemarts.sources.literals import create_dataframe
from zonemarts.sources.scratch import materialize, materialize_and_count

PROFILE = ["messages", "subscriptions", "active_days", "receivers", "city_count"]

_SUMMARY_CELL_KM = 8
# A centre has converged if it would move by less than about a millimetre (squared chord length).
_CONVERGENCE_CHORD = 1e-20

Position = tuple[float, float]


def _vector_sums() -> list[Column]:
    return [
        F.expr(f"sum({name}) AS {name}") for name in ("events", "at_x", "at_y", "at_z")
    ]


def _run_kmeans(
    points: DataFrame, centres: list[Position], tolerance: float
) -> tuple[list[Position], dict[int, Row]]:
    """Run spherical k-means until the relative cost improvement is at most ``tolerance``.

    Returns the centres and their totals by cluster number. Only those are collected to the driver.
    """
    while True:
        zones = tag_by_positions(points, centres).groupBy("city_no")
        totals = zones.agg(
            *_vector_sums(), F.avg("distance_km").alias("mean_km")
        ).collect()
        new_centres, cost, improvement = list(centres), 0.0, 0.0
        for zone in totals:
            vector_sum = (zone.at_x, zone.at_y, zone.at_z)
            if norm := math.hypot(*vector_sum):
                new_centres[zone.city_no - 1] = vector_to_position(*vector_sum)
            centre_vectors = (
                position_to_vector(*positions[zone.city_no - 1])
                for positions in (centres, new_centres)
            )
            squared_shift = math.dist(*centre_vectors) ** 2
            cost += 2 * max(zone.events - norm, 0) + norm * squared_shift
            improvement += (
                norm * squared_shift if squared_shift > _CONVERGENCE_CHORD else 0
            )
        if improvement <= tolerance * cost:
            return centres, {zone.city_no: zone for zone in totals}
        centres = new_centres


def fit_centres(
    events: DataFrame, cities: CityIndex, tolerance: float = 0.005
) -> DataFrame:
    """Fit zone centres to event positions with spherical k-means, initialised at the city centres.

    The cost, the sum of squared chord distances from events to their centres, never increases.
    Iteration stops when the next step would reduce it by at most the fraction ``tolerance``. Centres
    with no events are left unchanged.

    Most iterations run on grid cell aggregates, whose count is bounded by the Earth's surface area.
    The raw events are rescanned only to confirm convergence.
    """
    positions = filter_located(events).selectExpr("lat", "lon", "1L AS events")
    points = positions.withColumns(unit_vector("at_"))
    cells = materialize(
        cities.tag(points)
        .groupBy("city_no", Grid(_SUMMARY_CELL_KM).cell().alias("cell"))
        .agg(*_vector_sums())
        .selectExpr("*", "degrees(atan2(at_z, hypot(at_x, at_y))) AS lat")
        .selectExpr("* EXCEPT (city_no, cell)", "degrees(atan2(at_y, at_x)) AS lon")
    )
    centres = [(lat, lon) for _, lat, lon in sorted(cities.centres().collect())]
    centres, _ = _run_kmeans(cells, centres, tolerance / 2)
    centres, totals = _run_kmeans(points, centres, tolerance)
    zone_stats = {
        zone_no: (zone.events, zone.mean_km) for zone_no, zone in totals.items()
    }
    zones = [
        (n, *centre, *zone_stats.get(n, (0, None)))
        for n, centre in enumerate(centres, start=1)
    ]
    schema = "zone_no int, lat double, lon double, event_rows bigint, mean_km double"
    return create_dataframe(events.sparkSession, zones, schema)


def activity_profiles(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count each user's messages, subscriptions, active days, and distinct receivers and cities."""
    user_events = key_by_user(events)
    activity = user_events.groupBy("user_id").agg(
        F.count_if(is_type(MESSAGE)).alias("messages"),
        F.count_if(is_type(SUBSCRIPTION)).alias("subscriptions"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct(F.when(is_type(MESSAGE), F.col("message_to"))).alias(
            "receivers"
        ),
    )
    city_count = F.count_distinct("city_no").alias("city_count")
    cities_per_user = cities.tag(user_events).groupBy("user_id").agg(city_count)
    return activity.join(cities_per_user, "user_id", "left").fillna({"city_count": 0})


def segment_users(events: DataFrame, cities: CityIndex, segments: int = 6) -> DataFrame:
    """Add a 1-based ``segment`` to ``activity_profiles`` by k-means on standardised log counts."""
    profiles, n_users = materialize_and_count(activity_profiles(events, cities))
    if n_users < 2:
        return profiles.withColumn("segment", F.lit(1))
    log_profiles = profiles.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, PROFILE)))
    )
    scaled = (
        StandardScaler(inputCol="logs", outputCol="features")
        .fit(log_profiles)
        .transform(log_profiles)
    )
    model = KMeans(k=segments, seed=1, tol=0.02).fit(scaled)
    return model.transform(scaled).selectExpr(
        "user_id", *PROFILE, "prediction + 1 AS segment"
    )
