"""User proximity analyses and evaluation of proximity-based friend recommendations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.analytics.mobility import position_counts, most_frequent_positions
from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR, canonical_pair
from zonemarts.functions.geo import haversine_km, km_to_millimetres
from zonemarts.functions.times import day_of
from zonemarts.operators import friends, social
from zonemarts.operators.events import (
    key_by_user,
    filter_partitions_after,
    filter_partitions_until,
    filter_located,
    filter_timestamped,
    user_points,
)
from zonemarts.operators.friends import NEAR_KM, recommended_pairs
from zonemarts.operators.graph_walks import HUB_DEGREE
from zonemarts.operators.joins import skew_lookup_join
from zonemarts.operators.proximity import (
    POSITION,
    spatiotemporal_self_join,
    near_user_pairs,
    nearest_sites,
)
from zonemarts.operators.ranking import top_per_group
from zonemarts.sources.scratch import materialize


def pairs_within(events: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """Return user pairs with events strictly under ``km`` apart, ignoring time, with ``min_km``."""
    return near_user_pairs(materialize(user_points(events).drop("datetime")), km)


def encounters(
    events: DataFrame, km: float = NEAR_KM, max_minutes: int = 30
) -> DataFrame:
    """Return the encounter count, distinct days and first and last timestamps per user pair.

    An encounter is a pair of events within ``km`` and ``max_minutes`` of each other.
    """
    points = (
        key_by_user(filter_located(filter_timestamped(events)))
        .select("user_id", "datetime", *POSITION)
        .distinct()
    )
    return (
        spatiotemporal_self_join(points, km, max_minutes)
        .groupBy(*canonical_pair("user_id", "earlier_user_id"))
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct(day_of()).alias("days"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )


def nearest_neighbours(
    events: DataFrame, count: int = 5, max_km: float = 5
) -> DataFrame:
    """Find each user's ``count`` nearest neighbours under ``max_km``, by last known position."""
    latest_position = F.expr(
        "max(struct(datetime, -lat AS south, -lon AS west)) AS latest"
    )
    users = (
        key_by_user(filter_located(filter_timestamped(events)))
        .groupBy("user_id")
        .agg(latest_position)
    )
    users = materialize(
        users.selectExpr("user_id", "-latest.south AS lat", "-latest.west AS lon")
    )
    # Search once per distinct position, fetching one extra neighbour to allow for a self-match.
    candidates = nearest_sites(
        materialize(users.select(POSITION).distinct()),
        users.withColumnRenamed("user_id", "site_id"),
        count + 1,
        max_km,
    )
    neighbours = users.join(materialize(candidates), POSITION).filter(
        "site_id <> user_id"
    )
    ranked = top_per_group(neighbours, ["user_id"], ["rank"], count, "neighbour_rank")
    return ranked.selectExpr(
        "user_id", "neighbour_rank", "site_id AS neighbour_id", "distance_km"
    )


def top_recommendations(
    events: DataFrame, count: int = 10, km: float = NEAR_KM
) -> DataFrame:
    """Return each user's top recommendations, by most shared channels, then shortest distance."""
    candidates = social.symmetrize_pairs(
        recommended_pairs(events, km), "user_id", "suggested_id"
    )
    sort_keys = [F.desc("shared_channels"), km_to_millimetres("min_km"), "suggested_id"]
    ranked = top_per_group(candidates, ["user_id"], sort_keys, count, "suggestion_rank")
    return ranked.select(
        "user_id", "suggestion_rank", "suggested_id", "shared_channels", "min_km"
    )


def correspondent_distances(
    events: DataFrame, bands_km: Sequence[int] = (0, 1, 5, 25, 100, 1000)
) -> DataFrame:
    """Bucket messaging pairs by the distance between the users' most frequent positions.

    Shows how many actual contacts fall within the friend recommendation radius. ``from_km`` is the
    bucket's lower bound, or null if either user has no position. A pair is mutual if messages were
    sent in both directions.
    """
    top_positions = most_frequent_positions(position_counts(events)).drop("positions")
    bucket_clauses = " ".join(
        f"WHEN km >= {start} THEN {start}" for start in sorted(bands_km, reverse=True)
    )
    pairs = materialize(social.messaged_pairs(events))
    participants = (
        pairs.select(F.explode(F.array(PAIR)).alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    participants = materialize(participants.join(top_positions, "user_id", "left"))
    for side in ("left", "right"):
        position_lookup = participants.toDF(
            f"user_{side}", "count", f"{side}_lat", f"{side}_lon"
        )
        pairs = skew_lookup_join(
            pairs, position_lookup, f"user_{side}", f"count > {HUB_DEGREE}"
        ).drop("count")
    return (
        pairs.withColumn(
            "km", haversine_km("left_lat", "left_lon", "right_lat", "right_lon")
        )
        .groupBy(F.expr(f"CASE {bucket_clauses} END AS from_km"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("count_if(left_to_right > 0 AND right_to_left > 0) AS mutual_pairs"),
            F.expr("sum(left_to_right + right_to_left) AS messages"),
        )
    )


def _nearby_and_shared_channel_pairs(events: DataFrame, km: float) -> list[DataFrame]:
    """Return all user pairs under ``km`` apart, and the subset that shares a channel.

    The full set is much larger, so it is never joined to the subscriptions.
    """
    points, subscriptions = friends.materialize_points_and_subscriptions(events)
    return run_in_parallel(
        events.sparkSession,
        lambda: near_user_pairs(points, km),
        lambda: friends.nearby_co_subscribers(points, subscriptions, km),
    )


def radius_funnel(
    events: DataFrame, radii_m: Sequence[int] = (250, 500, 1000, 2000)
) -> DataFrame:
    """Count the pairs passing each friend recommendation filter, and the users served, per radius.

    The distance joins run at the largest radius and are reused for the smaller ones.
    """
    radius = F.explode(F.lit(list(radii_m))).alias("radius_m")
    nearby_pairs, shared_channel_pairs = _nearby_and_shared_channel_pairs(
        events, max(radii_m) / 1000
    )

    def aggregate_by_radius(pairs: DataFrame, *agg_exprs: str) -> DataFrame:
        within_radius = pairs.select("*", radius).filter("min_km < radius_m / 1000")
        return within_radius.groupBy("radius_m").agg(*map(F.expr, agg_exprs))

    funnel_counts = aggregate_by_radius(
        social.symmetrize_pairs(
            social.with_messaged(shared_channel_pairs, events, "wrote"),
            "user_id",
            "other_id",
        ),
        "count_if(user_id > other_id) AS channel_pairs",
        "count_if(user_id > other_id AND NOT wrote) AS recommended_pairs",
        "count(DISTINCT IF(wrote, NULL, user_id)) AS users_served",
    )
    return (
        events.sparkSession.range(1)
        .select(radius)
        .join(
            aggregate_by_radius(nearby_pairs, "count(*) AS near_pairs"),
            "radius_m",
            "left",
        )
        .join(funnel_counts, "radius_m", "left")
        .fillna(0)
    )


def backtest(
    events: DataFrame, cutoff: dt.date, km: float = NEAR_KM, top_group: int = 3
) -> DataFrame:
    """Compute how often nearby pairs with no messages as of ``cutoff`` messaged afterwards.

    Pairs are bucketed by shared channel count. The last bucket covers ``top_group`` or more.
    """
    history = filter_partitions_until(events, cutoff)
    nearby_pairs, shared_channel_pairs = _nearby_and_shared_channel_pairs(history, km)
    unconnected_pairs = social.never_messaged(nearby_pairs.select(PAIR), history).join(
        shared_channel_pairs, PAIR, "left"
    )
    counts = (
        social.with_messaged(
            unconnected_pairs, filter_partitions_after(events, cutoff), "wrote"
        )
        .groupBy(F.expr(f"least(coalesce(shared_channels, 0), {top_group}) AS id"))
        .agg(F.expr("count(*) AS pairs"), F.expr("count_if(wrote) AS connected"))
    )
    buckets = (
        events.sparkSession.range(top_group + 1).join(counts, "id", "left").fillna(0)
    )
    return buckets.selectExpr(
        "int(id) AS shared_channels",
        "pairs",
        "connected",
        "try_divide(connected, pairs) AS connect_rate",
    )
