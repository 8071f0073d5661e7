"""Friend recommendations: users with a shared channel, nearby points and no messages exchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import canonical_pair
from zonemarts.operators.events import user_points
from zonemarts.operators.joins import broadcast_if_small
from zonemarts.operators.nearest_city import CityIndex, city_no_from_key
from zonemarts.operators.proximity import near_member_pairs, find_nearby_users
from zonemarts.operators.social import never_messaged, subscriptions
from zonemarts.sources.scratch import materialize_all, materialize_and_count

NEAR_KM = 1.0

# A user with more distinct points or channels than this is treated as a *heavy* user.
ORDINARY_SIZE = 1024


def nearby_co_subscribers(
    points: DataFrame,
    channels: DataFrame,
    radius_km: float = NEAR_KM,
    focus: str | None = None,
) -> DataFrame:
    """Return ``shared_channels, min_km`` for co-subscribers with points under ``radius_km`` apart.

    Channel and grid cell form a composite join key, which avoids generating all pairs in a large
    channel or a dense area. Heavy users, whose points are too costly to replicate per channel, are
    joined on location alone and then filtered by shared channels.

    Both inputs must be materialized and deduplicated. If ``focus``, a predicate on the points, is
    given, only matches with a point that satisfies it are guaranteed to be found.
    """
    heavy_users = _find_heavy_users(points, channels)
    if heavy_users.isEmpty():
        pairs = near_member_pairs(points, channels, radius_km, focus)
    else:
        heavy_users = broadcast_if_small(*materialize_and_count(heavy_users))
        regular_pairs = near_member_pairs(
            points.join(heavy_users, "user_id", "left_anti"), channels, radius_km, focus
        )
        nearby_pairs = find_nearby_users(
            points.join(heavy_users, "user_id", "left_semi"), points, radius_km
        )
        pairs = regular_pairs.unionByName(
            _match_shared_channels(nearby_pairs, channels)
        )
    return pairs.withColumnRenamed("shared", "shared_channels")


def _find_heavy_users(points: DataFrame, channels: DataFrame) -> DataFrame:
    rows = points.selectExpr("user_id", "true AS is_point").union(
        channels.selectExpr("user_id", "false AS is_point")
    )
    size = F.expr("greatest(count_if(is_point), count_if(NOT is_point)) AS size")
    return (
        rows.groupBy("user_id").agg(size).filter(f"size > {ORDINARY_SIZE}").drop("size")
    )


def _match_shared_channels(nearby_pairs: DataFrame, channels: DataFrame) -> DataFrame:
    """Count shared channels by looking up each channel of ``other_id`` for the heavy ``user_id``."""
    return (
        nearby_pairs.hint("merge")
        .join(channels.toDF("other_id", "channel_id"), "other_id")
        .join(channels, ["user_id", "channel_id"], "left_semi")
        .groupBy(*canonical_pair("user_id", "other_id"))
        .agg(
            F.expr("count(DISTINCT channel_id) AS shared"),
            F.expr("min(min_km) AS min_km"),
        )
    )


def materialize_points_and_subscriptions(
    events: DataFrame, times: bool = False
) -> list[DataFrame]:
    """Materialize ``user_points`` (with timestamps if ``times`` is set) and ``subscriptions``."""
    points = user_points(events)
    return materialize_all(
        points if times else points.drop("datetime"), subscriptions(events)
    )


def recommended_pairs(
    events: DataFrame,
    radius_km: float = NEAR_KM,
    evidence: list[DataFrame] | None = None,
) -> DataFrame:
    """Return friend recommendations as ``user_left, user_right, shared_channels, min_km``.

    To reuse the result of ``materialize_points_and_subscriptions(events)``, pass it as ``evidence``.
    """
    points, channels = evidence or materialize_points_and_subscriptions(events)
    return never_messaged(nearby_co_subscribers(points, channels, radius_km), events)


def central_points(points: DataFrame, cities: CityIndex) -> DataFrame:
    """Return the ``point`` closest to a city for each user.

    Ties are broken by lowest city id, then earliest timestamp, with nulls last.
    """
    closest_point = F.expr(
        "min(struct(city_key, datetime IS NULL AS untimed, datetime)) AS point"
    )
    return cities.tag(points).groupBy("user_id").agg(closest_point)


def with_pair_zone(pairs: DataFrame, closest_points: DataFrame) -> DataFrame:
    """Add ``city_no`` and ``datetime`` from the closer of a pair's materialized ``central_points``."""
    return (
        pairs.join(closest_points.toDF("user_left", "left_point"), "user_left")
        .join(closest_points.toDF("user_right", "right_point"), "user_right")
        .withColumn("point", F.least("left_point", "right_point"))
        .select(*pairs.columns, city_no_from_key("point.city_key"), "point.datetime")
    )
