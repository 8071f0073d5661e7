"""The friend mart: users who share a channel and have been near each other, but haven't messaged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR
from zonemarts.functions.times import local_time
from zonemarts.operators import friends
from zonemarts.operators.friends import NEAR_KM, recommended_pairs
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.social import with_messaged
from zonemarts.sources.scratch import materialize

SCHEMA = """
    user_left bigint, user_right bigint, local_time timestamp_ntz, zone_id string,
    processed_dttm date
"""


def zoned_recommendations(
    events: DataFrame, cities: CityIndex, km: float = NEAR_KM
) -> DataFrame:
    """Return recommended pairs with the ``datetime, zone_id, timezone`` of their most central point."""
    points, _ = inputs = friends.materialize_points_and_subscriptions(
        events, times=True
    )
    pairs, central_points = run_in_parallel(
        events.sparkSession,
        lambda: recommended_pairs(events, km, inputs).select(PAIR),
        lambda: materialize(friends.central_points(points, cities)),
    )
    pairs_with_zone = friends.with_pair_zone(pairs, central_points)
    return cities.describe(pairs_with_zone, zone_id="city", timezone="timezone").drop(
        "city_no"
    )


def friend_recommendations(
    events: DataFrame,
    cities: CityIndex,
    km: float = NEAR_KM,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Return one row per recommended pair, with ``as_of`` (default: today) as the processing date."""
    processed_date = F.lit(as_of) if as_of else F.current_date()
    return zoned_recommendations(events, cities, km).select(
        *PAIR,
        local_time("datetime").alias("local_time"),
        "zone_id",
        processed_date.alias("processed_dttm"),
    )


def recommendation_changes(
    old_events: DataFrame, new_events: DataFrame, km: float = NEAR_KM
) -> DataFrame:
    """Diff two runs so that only new pairs are announced and stale ones are withdrawn.

    ``change`` is ``kept``, ``new``, ``messaged`` (dropped because the users have since messaged)
    or ``expired`` (dropped because the supporting events are now outside the window).
    """
    old_pairs, new_pairs = run_in_parallel(
        new_events.sparkSession,
        lambda: recommended_pairs(old_events, km).selectExpr(*PAIR, "true AS in_old"),
        lambda: recommended_pairs(new_events, km).selectExpr(*PAIR, "true AS in_new"),
    )
    change_type = """
        CASE WHEN in_old AND in_new THEN 'kept' WHEN in_new THEN 'new'
             WHEN wrote THEN 'messaged' ELSE 'expired' END AS change
    """
    return with_messaged(
        old_pairs.join(new_pairs, PAIR, "full"), new_events, "wrote"
    ).selectExpr(*PAIR, change_type)
