"""Streaming jobs for user pairs: nearby-subscriber alerts and friend recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR, canonical_pair
from zonemarts.functions.times import day_of, minutes
from zonemarts.operators import social
from zonemarts.operators.events import flatten, filter_located, user_points
from zonemarts.operators.friends import NEAR_KM, nearby_co_subscribers
from zonemarts.operators.grid import Grid
from zonemarts.operators.joins import with_salt
from zonemarts.operators.proximity import spatiotemporal_self_join, points_around
from zonemarts.sources.scratch import materialize
from zonemarts.sources.tables import (
    BUCKETS,
    KeyedTable,
    AppendOnlyTable,
    hash_bucket,
    get_partition_values,
)
from zonemarts.streaming.jobs import BufferedStreamJob, StreamJob

_PAIR_SCHEMA = "user_left bigint, user_right bigint"


class NearbySubscribers(BufferedStreamJob):
    """Emits an alert when two users subscribe to the same channel close in space and time.

    An alert is appended in the batch that completes the match. The state holds the subscriptions
    that a future row could still match.
    """

    state_schema = """
        channel_id bigint, user_id bigint, datetime timestamp_ntz, lat double, lon double
    """
    SCHEMA = f"""
        channel_id bigint, {_PAIR_SCHEMA}, left_time timestamp_ntz, right_time timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        radius_km: float = NEAR_KM,
        max_minutes: int = 24 * 60,
    ) -> None:
        super().__init__(spark, path)
        self.km, self.max_minutes = radius_km, max_minutes
        self.alerts = AppendOnlyTable(spark, f"{path}/alerts", self.SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        subscriptions = filter_located(social.subscription_events(flatten(stream)))
        return subscriptions.select("channel_id", "user_id", "datetime", "lat", "lon")

    def advance(
        self, state: DataFrame, df: DataFrame, watermark: dt.date, batch_id: int
    ) -> None:
        flagged = state.selectExpr("*", "true AS known").union(
            df.selectExpr("*", "false")
        )
        subscriptions = flagged.groupBy(df.columns).agg(
            F.expr("bool_or(known) AS known")
        )
        # A match between two rows already in the state was emitted in an earlier batch.
        alerts = (
            spatiotemporal_self_join(
                with_salt(subscriptions, *df.columns),
                self.km,
                self.max_minutes,
                ["channel_id"],
            )
            .groupBy(
                "channel_id",
                *canonical_pair("user_id", "earlier_user_id"),
                F.expr(
                    "IF(user_id > earlier_user_id, datetime, earlier_datetime) AS left_time"
                ),
                F.expr(
                    "IF(user_id > earlier_user_id, earlier_datetime, datetime) AS right_time"
                ),
            )
            .agg(F.expr("bool_or(known AND earlier_known) AS was_sent"))
        )
        still_matchable = (
            day_of(F.col("datetime") + minutes(self.max_minutes)) >= watermark
        )
        run_in_parallel(
            self.spark,
            lambda: self.alerts.append(alerts.filter("NOT was_sent"), batch_id),
            lambda: self.state.replace(subscriptions.filter(still_matchable), batch_id),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class FriendRecommendations(StreamJob):
    """Maintains the recommended pairs incrementally, regardless of event arrival order.

    Each batch searches for pairs only near new points and users with new subscriptions, and
    retracts pairs that have messaged. History is bucketed by user, and points also by region, so
    a batch reads only the affected buckets.
    """

    _POINT_SCHEMA = "user_id bigint, lat double, lon double"
    _REGIONS = Grid(50)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        radius_km: float = NEAR_KM,
        num_buckets: int = BUCKETS,
    ) -> None:
        super().__init__(spark, path)
        self.km, self._buckets = radius_km, num_buckets
        user_bucket = hash_bucket("user_id", num_buckets)
        pair_bucket = hash_bucket("user_left", num_buckets)
        region_bucket = hash_bucket(self._REGIONS.cell(), num_buckets)
        self._points = AppendOnlyTable(
            spark, f"{path}/points", self._POINT_SCHEMA, user_bucket
        )
        self._places = AppendOnlyTable(
            spark, f"{path}/places", self._POINT_SCHEMA, region_bucket
        )
        schema = "user_id bigint, channel_id bigint"
        self._channels = AppendOnlyTable(
            spark, f"{path}/subscriptions", schema, user_bucket
        )
        self._messaged = AppendOnlyTable(
            spark, f"{path}/messaged", _PAIR_SCHEMA, pair_bucket
        )
        schema = f"{_PAIR_SCHEMA}, withdrawn boolean"
        self.table = KeyedTable(
            spark, f"{path}/pairs", schema, self._standing, pair_bucket
        )

    @staticmethod
    def _standing(df: DataFrame) -> DataFrame:
        pairs = df.groupBy(PAIR).agg(F.expr("bool_or(withdrawn) AS withdrawn"))
        return pairs.filter("NOT withdrawn")

    def transform(self, stream: DataFrame) -> DataFrame:
        return flatten(stream)

    @staticmethod
    def _record(table: AppendOnlyTable, df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the rows that are not already in the table."""
        if not table.batches(before=batch_id):
            return table.append(df, batch_id)
        df = materialize(df)
        existing = table.read_beside(df, before=batch_id)
        return table.append(df.join(existing, existing.columns, "left_anti"), batch_id)

    def _newly_matched(
        self, points: DataFrame, subscriptions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return candidate pairs that may now qualify given a batch's new points and subscriptions."""
        if not self._points.batches(before=batch_id):
            return nearby_co_subscribers(points, subscriptions, self.km)
        stored_points = self._points.read_beside(subscriptions, before=batch_id)
        changed = materialize(
            stored_points.join(subscriptions, "user_id", "left_semi").union(points)
        )
        regions = self._REGIONS.cells_in_reach(changed, self.km)
        region_points = self._places.read(
            batch_id, get_partition_values(regions, hash_bucket("cell", self._buckets))
        )
        unchanged = region_points.join(
            subscriptions, "user_id", "left_anti"
        ).selectExpr("*", "false changed")
        all_points = unchanged.union(changed.selectExpr("*", "true"))
        nearby = materialize(points_around(all_points, "changed", self.km))
        users = nearby.select("user_id").distinct()
        stored_subscriptions = self._channels.read_beside(nearby, before=batch_id + 1)
        nearby_subscriptions = stored_subscriptions.join(users, "user_id", "left_semi")
        return nearby_co_subscribers(
            nearby, materialize(nearby_subscriptions), self.km, focus="changed"
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        new_points, new_subscriptions, new_messaged_pairs = run_in_parallel(
            self.spark,
            lambda: self._record(self._points, user_points(df), batch_id),
            lambda: self._record(self._channels, social.subscriptions(df), batch_id),
            lambda: self._record(self._messaged, social.messaged_pairs(df), batch_id),
        )
        candidates, affected_buckets, _ = run_in_parallel(
            self.spark,
            lambda: materialize(
                self._newly_matched(new_points, new_subscriptions, batch_id).select(
                    PAIR
                )
            ),
            lambda: get_partition_values(new_messaged_pairs, self._messaged.part),
            lambda: self._places.append(new_points, batch_id),
        )
        added = candidates.join(
            self._messaged.read_beside(candidates, before=batch_id + 1),
            PAIR,
            "left_anti",
        )
        retracted = self.table.read(batch_id, affected_buckets).join(
            new_messaged_pairs, PAIR, "left_semi"
        )
        changes = added.selectExpr(*PAIR, "false AS withdrawn").union(
            retracted.selectExpr(*PAIR, "true AS withdrawn")
        )
        self.table.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(PAIR)
