"""Geospatial event analyses: city distances, nearest places, heatmaps and hotspots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.geo import haversine_km
from zonemarts.functions.times import local_time
from zonemarts.operators.events import actor, key_by_user, filter_located
from zonemarts.operators.graph_groups import connected_components
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.proximity import POSITION, nearest_sites
from zonemarts.sources.scratch import materialize, materialize_all

MAP_CELL = ["lat_cell", "lon_cell"]
_EVENT_COLUMNS = ["event_type", "datetime", "lat", "lon"]


def tag_events(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Enrich geolocated events with the nearest city, distance to its centre and local time."""
    tagged_events = cities.describe(
        cities.tag(events), city_id="id", city="city", timezone="timezone"
    )
    local_timestamp = local_time("datetime").alias("local_time")
    return tagged_events.select(
        actor().alias("user_id"),
        *_EVENT_COLUMNS,
        "city_id",
        "city",
        "distance_km",
        local_timestamp,
    )


def city_distances(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Compute the distance from each geolocated event to every city.

    Use ``CityIndex.within`` to limit the result to nearby cities.
    """
    city_columns = {
        "city_id": "id",
        "city": "city",
        "city_lat": "lat_geo",
        "city_lon": "lon_geo",
    }
    pairs = cities.describe(cities.for_each(filter_located(events)), **city_columns)
    distance = haversine_km("lat", "lon", "city_lat", "city_lon").alias("distance_km")
    return pairs.select(
        actor().alias("user_id"), *_EVENT_COLUMNS, "city_id", "city", distance
    )


def radius_audience(
    events: DataFrame, cities: CityIndex, radii_km: Sequence[int] = (5, 25, 100)
) -> DataFrame:
    """Count events and distinct users strictly within each radius of each city centre."""
    radius = F.explode(F.lit(list(radii_km))).alias("radius_km")
    counts = (
        cities.within(events, max(radii_km))
        .select("city_no", actor().alias("user_id"), "distance_km", radius)
        .filter("distance_km < radius_km")
        .groupBy("city_no", "radius_km")
        .agg(
            F.count("*").alias("event_rows"), F.count_distinct("user_id").alias("users")
        )
    )
    all_city_radii = (
        cities.numbers()
        .select("*", radius)
        .join(counts, ["city_no", "radius_km"], "left")
    )
    return cities.named(all_city_radii.fillna(0)).select(
        "city", "radius_km", "event_rows", "users"
    )


def nearest_places(
    events: DataFrame, places: DataFrame, max_km: float = 5
) -> DataFrame:
    """Return each distinct position's event count and nearest place under ``max_km``, if any."""
    positions, sites = materialize_all(
        filter_located(events).groupBy(POSITION).agg(F.count("*").alias("event_rows")),
        places.selectExpr("place_id AS site_id", "lat_geo AS lat", "lon_geo AS lon"),
    )
    nearest = nearest_sites(positions, sites, max_km=max_km)
    return positions.join(nearest, POSITION, "left").selectExpr(
        *POSITION, "event_rows", "site_id AS place_id", "distance_km"
    )


def _map_cell(cells_per_degree: int) -> list[Column]:
    """Return cell index columns for a regular lat/lon grid. Longitude 180 wraps to -180."""
    return [
        F.expr(f"int(floor(lat * {cells_per_degree})) AS lat_cell"),
        F.expr(
            f"int(floor(IF(lon = 180, -180, lon) * {cells_per_degree})) AS lon_cell"
        ),
    ]


def heatmap(events: DataFrame, levels: Sequence[int] = (1, 8, 64)) -> DataFrame:
    """Count events and distinct users per grid cell at each resolution (cells per degree).

    Coarser levels are rolled up from the finest level, so each must divide it evenly.
    """
    finest_level = max(levels)
    if any(finest_level % level for level in levels):
        raise ValueError(f"every level must divide the finest one, but got {levels}")
    per_user = (
        filter_located(events)
        .groupBy(*_map_cell(finest_level), actor().alias("user_id"))
        .count()
    )
    rollup_keys = (
        F.expr(f"int(floor({c} / ({finest_level} / cells_per_degree))) AS {c}")
        for c in MAP_CELL
    )
    return (
        per_user.withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .groupBy("cells_per_degree", *rollup_keys)
        .agg(
            F.sum("count").alias("event_rows"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def hotspots(
    events: DataFrame, cells_per_degree: int = 128, min_users: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_users`` users into hotspots.

    Returns one row per dense cell, with its hotspot's lowest-numbered cell, cell count and
    distinct user count.
    """
    # Cell IDs are row-major from the south-west, so they sort the same as (lat_cell, lon_cell).
    grid_width = 360 * cells_per_degree
    lat_offset = 90 * cells_per_degree
    lon_offset = 180 * cells_per_degree
    cell_id_expr = f"bigint(lat_cell + {lat_offset}) * {grid_width} + lon_cell + {lon_offset} AS node"

    def decode_cell_id(id_column: str, prefix: str = "") -> list[str]:
        return [
            f"int({id_column} DIV {grid_width} - {lat_offset}) AS {prefix}lat_cell",
            f"int({id_column} % {grid_width} - {lon_offset}) AS {prefix}lon_cell",
        ]

    event_cells = key_by_user(filter_located(events)).select(
        "user_id", *_map_cell(cells_per_degree)
    )
    cell_users = materialize(event_cells.selectExpr(cell_id_expr, "user_id").distinct())
    dense_cells = materialize(
        cell_users.groupBy("node").count().filter(F.col("count") >= min_users)
    )
    neighbour_ids_sql = ", ".join(
        f"(node DIV {grid_width} + {dy}) * {grid_width} + pmod(node + {dx}, {grid_width})"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    edges = dense_cells.selectExpr(
        "node AS src", f"explode(array({neighbour_ids_sql})) AS dst"
    ).join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    components = materialize(connected_components(edges).join(dense_cells, "node"))
    hotspot_users = cell_users.join(components, "node").groupBy("group_id")
    hotspot_users = materialize(
        hotspot_users.agg(F.count_distinct("user_id").alias("hotspot_users"))
    )
    return components.join(hotspot_users, "group_id").selectExpr(
        *decode_cell_id("node"),
        "count AS users",
        *decode_cell_id("group_id", "hotspot_"),
        "group_size AS hotspot_cells",
        "hotspot_users",
    )
