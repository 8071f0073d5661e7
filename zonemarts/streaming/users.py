"""Per-user streaming jobs: current city, registration, home city, arrivals and sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.times import day_of, minutes, slot_of, week_of
from zonemarts.operators import stays, tracks
from zonemarts.operators.events import (
    MESSAGE,
    key_by_user,
    flatten,
    is_type,
    sent_messages,
)
from zonemarts.operators.nearest_city import CityIndex, city_no_from_key
from zonemarts.operators.ranking import top_per_group
from zonemarts.operators.timeline import Slicing
from zonemarts.plans.user_locations import current_cities
from zonemarts.sources.tables import (
    BUCKETS,
    KeyedTable,
    AppendOnlyTable,
    hash_bucket,
    get_partition_values,
)
from zonemarts.streaming.jobs import BufferedStreamJob, StreamJob


def _select_messages(stream: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns for city tagging, which runs per batch to support any number of cities."""
    return sent_messages(flatten(stream)).select(
        "user_id", "datetime", "lat", "lon", *extra_cols
    )


class CurrentCity(StreamJob):
    """Tracks each user's latest city and local time. Older messages never overwrite newer ones."""

    SCHEMA = """
        user_id bigint, act_city string, last_time timestamp_ntz, local_time timestamp_ntz,
        city_key bigint
    """

    def __init__(self, spark: SparkSession, path: str, cities: CityIndex) -> None:
        super().__init__(spark, path)
        self.cities = cities
        self.table = KeyedTable(spark, f"{path}/users", self.SCHEMA, self._latest)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return top_per_group(df, ["user_id"], [F.desc("last_time"), "city_key"], 1)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _select_messages(stream)

    def store(self, df: DataFrame, batch_id: int) -> None:
        latest = current_cities(tracks.last_sighting(self.cities.tag(df)), self.cities)
        self.table.upsert(latest.withColumnRenamed("datetime", "last_time"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("city_key")


class Registrations(StreamJob):
    """Tracks the city and time of each user's first message, corrected for late data."""

    SCHEMA = """
        user_id bigint, registered_at timestamp_ntz, city string, first_filed date, city_key bigint
    """

    def __init__(self, spark: SparkSession, path: str, cities: CityIndex) -> None:
        super().__init__(spark, path)
        self.cities = cities
        self.table = KeyedTable(spark, f"{path}/users", self.SCHEMA, self._earliest)

    def _earliest(self, df: DataFrame) -> DataFrame:
        first_messages = df.groupBy("user_id").agg(
            F.expr("min(struct(registered_at, city_key)) AS first"),
            F.expr("min(first_filed) AS first_filed"),
        )
        users = first_messages.select(
            "user_id", "first.*", "first_filed", city_no_from_key("first.city_key")
        )
        return self.cities.named(users)

    def transform(self, stream: DataFrame) -> DataFrame:
        renames = {"datetime": "registered_at", "date": "first_filed"}
        return _select_messages(stream, "date").withColumnsRenamed(renames)

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._earliest(self.cities.tag(df)), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("city_key")


class HomeCity(StreamJob):
    """Tracks each user's home city, accepting arbitrarily late messages.

    A late message can fill a gap in a run of consecutive days. It can also create one by superseding
    a message from another city with the same timestamp. Each batch therefore appends signed deltas
    to the daily counts, then recomputes the affected users' home cities from those counts.
    """

    SCHEMA = (
        "user_id bigint, home_city string, first_day date, last_day date, as_of bigint"
    )
    _DAYS_SCHEMA = "user_id bigint, city_no int, day date, messages bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cities: CityIndex,
        home_days: int = stays.HOME_DAYS,
        num_buckets: int = BUCKETS,
    ) -> None:
        super().__init__(spark, path)
        self.cities, self.home_days = cities, home_days
        self._tracks = AppendOnlyTable(
            spark, f"{path}/tracks", tracks.SIGHTING_SCHEMA, week_of()
        )
        self._days = AppendOnlyTable(
            spark,
            f"{path}/days",
            self._DAYS_SCHEMA,
            hash_bucket("user_id", num_buckets),
        )
        self.table = KeyedTable(spark, f"{path}/homes", self.SCHEMA, self._newest)

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return top_per_group(df, ["user_id"], [F.desc("as_of")], 1).filter(
            "home_city IS NOT NULL"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _select_messages(stream)

    def _day_changes(self, track: DataFrame, batch_id: int) -> DataFrame:
        join_keys = ["user_id", "datetime"]
        existing = (
            self._tracks.read_beside(track, before=batch_id)
            .join(track, join_keys, "left_semi")
            .groupBy(join_keys)
            .agg(F.expr("min(city_key) AS rival_key"))
        )
        return (
            track.join(existing, join_keys, "left")
            .filter("rival_key IS NULL OR city_key < rival_key")
            .selectExpr(
                *join_keys,
                "stack(2, city_key, 1, rival_key, -1) AS (city_key, messages)",
            )
            .filter("city_key IS NOT NULL")
            .groupBy("user_id", city_no_from_key(), day_of().alias("day"))
            .agg(F.expr("sum(messages) AS messages"))
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        track = self._tracks.append(tracks.to_track(self.cities.tag(df)), batch_id)
        deltas = self._days.append(self._day_changes(track, batch_id), batch_id)
        daily_counts = (
            self._days.read_beside(deltas, before=batch_id + 1)
            .join(deltas.select("user_id").distinct(), "user_id", "left_semi")
            .repartition("user_id")
            .groupBy("user_id", "city_no", "day")
            .agg(F.expr("sum(messages) AS messages"))
            .filter("messages > 0")
        )
        users = stays.with_home(
            stays.build_calendars(daily_counts, "day"), self.home_days
        )
        homes = self.cities.named(users, home_city="home_no")
        self.table.upsert(homes.withColumn("as_of", F.lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("as_of")


class CityArrivals(BufferedStreamJob):
    """Emits a notification when a user changes city, once no earlier message can still arrive.

    The state buffers messages for days still open. For finalized days, only each user's last
    message is retained.
    """

    state_schema = tracks.SIGHTING_SCHEMA
    SCHEMA = """
        user_id bigint, arrived_time timestamp_ntz, to_city string, left_time timestamp_ntz,
        from_city string
    """
    _FINAL_BATCH = 2**63 - 1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cities: CityIndex,
        num_buckets: int = BUCKETS,
    ) -> None:
        super().__init__(spark, path)
        self.cities = cities
        self._bucket = hash_bucket("user_id", num_buckets)
        self.notices = AppendOnlyTable(spark, f"{path}/arrivals", self.SCHEMA)
        self._last_sealed = KeyedTable(
            spark,
            f"{path}/last_sealed",
            tracks.SIGHTING_SCHEMA,
            tracks.last_sighting,
            self._bucket,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        if self.notices.has(self._FINAL_BATCH):
            raise RuntimeError(
                f"the arrivals in {self.path} were finished and can't be resumed"
            )
        return _select_messages(stream)

    def store(self, df: DataFrame, batch_id: int) -> None:
        super().store(self.cities.tag(df).select(tracks.SIGHTING), batch_id)

    def _announce(self, sightings: DataFrame, batch_id: int) -> None:
        users = sightings.select("user_id").distinct()
        previous = self._last_sealed.read(
            batch_id, get_partition_values(sightings, self._bucket)
        )
        previous = previous.join(users, "user_id", "left_semi")
        moves = tracks.moves(
            tracks.sliced_track(previous.union(sightings), Slicing.plan(sightings))
        )
        moves = self.cities.named(moves, to_city="city_no", from_city="previous_no")
        renames = {"datetime": "arrived_time", "previous_time": "left_time"}
        self.notices.append(moves.withColumnsRenamed(renames), batch_id)

    def advance(
        self, state: DataFrame, df: DataFrame, watermark: dt.date, batch_id: int
    ) -> None:
        sightings = state.union(df)
        is_open = day_of() >= watermark
        finalized = sightings.filter(~is_open)
        run_in_parallel(
            self.spark,
            lambda: self._announce(finalized, batch_id),
            lambda: self._last_sealed.upsert(tracks.last_sighting(finalized), batch_id),
            lambda: self.state.replace(
                sightings.filter(is_open).hint("rebalance"), batch_id
            ),
        )

    def finish(self) -> None:
        """Mark the input as complete and flush the arrivals for days still open."""
        self._announce(self.state.read(), self._FINAL_BATCH)

    def result(self) -> DataFrame:
        return self.notices.read()


class UserSessions(BufferedStreamJob):
    """Sessionizes each user's events, splitting on inactivity gaps longer than ``gap_minutes``.

    The state holds the sessions that a future row could still extend or merge; the rest are final.
    A session's ``datetime`` is the timestamp of its last event.
    """

    state_schema = """
        user_id bigint, started_at timestamp_ntz, datetime timestamp_ntz, event_rows bigint,
        messages bigint
    """

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, path)
        self.gap_minutes = gap_minutes
        self._sessions = AppendOnlyTable(
            spark, f"{path}/sessions", f"{self.state_schema}, is_final boolean"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = key_by_user(flatten(stream))
        return events.select(
            "user_id", "datetime", is_type(MESSAGE).alias("is_message")
        )

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("started_at", "datetime")
        previous_end = F.max("datetime").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "opens", F.col("started_at") - previous_end > minutes(self.gap_minutes)
            )
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("datetime").alias("datetime"),
                F.sum("event_rows").alias("event_rows"),
                F.sum("messages").alias("messages"),
            )
        )

    def advance(
        self, state: DataFrame, df: DataFrame, watermark: dt.date, batch_id: int
    ) -> None:
        # Events in the same gap-sized time slot always share a session, so pre-aggregate by slot.
        # This reduces even the most active user to a few dozen rows per day.
        partial_sessions = df.groupBy(
            "user_id", slot_of("datetime", self.gap_minutes).alias("slot")
        ).agg(
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("datetime"),
            F.count("*").alias("event_rows"),
            F.count_if("is_message").alias("messages"),
        )
        is_final = day_of(F.col("datetime") + minutes(self.gap_minutes)) < watermark
        merged = self._merge(state.unionByName(partial_sessions.drop("slot")))
        sessions = self._sessions.append(
            merged.withColumn("is_final", is_final), batch_id
        )
        self.state.replace(sessions.filter("NOT is_final"), batch_id)

    def result(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        next_batch_id = max(self.state.batches(), default=-1) + 1
        finalized = (
            self._sessions.read(before=next_batch_id)
            .filter("is_final")
            .drop("is_final")
        )
        sessions = finalized.unionByName(self.state.read(before=next_batch_id))
        return sessions.withColumnRenamed("datetime", "ended_at")
