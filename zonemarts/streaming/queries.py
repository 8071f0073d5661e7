"""Named queries that replay a snapshot through a streaming job and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemarts.sources.scratch import new_scratch_path
from zonemarts.sources.snapshot import Snapshot
from zonemarts.streaming import landing, pairs, users, zones
from zonemarts.streaming.jobs import StreamJob
from zonemarts.streaming.replay import replay


def _replay_and_get_result(
    job: StreamJob, df: DataFrame, by: str = "date"
) -> DataFrame:
    replay(job, df, by)
    return job.result()


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries in arrival order and return ingestion counts per partition date."""
    job = landing.LandingIngest(spark, new_scratch_path(spark, "landing-ingest"))
    return _replay_and_get_result(
        job, Snapshot(spark, data_dir).landing, by="arrived_at"
    )


def stream_zone_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute weekly event and distinct sender counts per zone."""
    snapshot = Snapshot(spark, data_dir)
    job = zones.ZoneStatistics(
        spark, new_scratch_path(spark, "zone-statistics"), snapshot.cities
    )
    return _replay_and_get_result(job, snapshot.log)


def stream_zone_sliding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's on-time events over sliding 24-hour windows."""
    snapshot = Snapshot(spark, data_dir)
    job = zones.SlidingLoad(
        spark, new_scratch_path(spark, "sliding-load"), snapshot.cities
    )
    return _replay_and_get_result(job, snapshot.log)


def stream_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's current city and local time."""
    snapshot = Snapshot(spark, data_dir)
    job = users.CurrentCity(
        spark, new_scratch_path(spark, "current-city"), snapshot.cities
    )
    return _replay_and_get_result(job, snapshot.log)


def stream_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city, with late messages filling gaps in runs of consecutive days."""
    snapshot = Snapshot(spark, data_dir)
    job = users.HomeCity(spark, new_scratch_path(spark, "home-city"), snapshot.cities)
    return _replay_and_get_result(job, snapshot.log)


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and time of each user's first message, corrected for late data."""
    snapshot = Snapshot(spark, data_dir)
    job = users.Registrations(
        spark, new_scratch_path(spark, "registrations"), snapshot.cities
    )
    return _replay_and_get_result(job, snapshot.log)


def stream_city_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notification for each on-time message that shows a user has changed city."""
    snapshot = Snapshot(spark, data_dir)
    job = users.CityArrivals(
        spark, new_scratch_path(spark, "city-arrivals"), snapshot.cities
    )
    replay(job, snapshot.log)
    job.finish()
    return job.result()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's on-time events as they arrive."""
    job = users.UserSessions(spark, new_scratch_path(spark, "user-sessions"))
    return _replay_and_get_result(job, Snapshot(spark, data_dir).log)


def stream_nearby_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users who subscribe to a channel within 1 km and 24 hours of each other."""
    job = pairs.NearbySubscribers(spark, new_scratch_path(spark, "nearby-subscribers"))
    return _replay_and_get_result(job, Snapshot(spark, data_dir).log)


def stream_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommended pairs, added as they qualify and retracted once they have messaged."""
    job = pairs.FriendRecommendations(
        spark, new_scratch_path(spark, "friend-recommendations")
    )
    return _replay_and_get_result(job, Snapshot(spark, data_dir).log)
