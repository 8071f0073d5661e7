"""Named queries that read, validate and merge the inputs in a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.ingest import dedup, landing, places, reports
from zonemarts.operators.events import (
    MESSAGE,
    key_by_user,
    flatten,
    is_type,
    filter_located,
    filter_timestamped,
)
from zonemarts.sources.cities import read_cities
from zonemarts.sources.event_log import (
    read_log,
    read_log_window,
    overwrite_day_partitions,
)
from zonemarts.sources.scratch import new_scratch_path
from zonemarts.sources.snapshot import RUN_DATE, RUN_WINDOW, Snapshot


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed city dimension from the semicolon-delimited file."""
    return read_cities(spark, Snapshot(spark, data_dir).restore_city_file())


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the place list and return the validation result for each line."""
    lines = Snapshot(spark, data_dir).place_lines
    out_dir = new_scratch_path(spark, "places")
    return places.import_places(
        lines, f"{out_dir}/places", f"{out_dir}/quarantine"
    ).drop("line")


def event_log_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by date, overwrite the run date, and summarize each partition."""
    snapshot = Snapshot(spark, data_dir)
    log_path = snapshot.restore_log()
    overwrite_day_partitions(snapshot.log.filter(F.col("date") == RUN_DATE), log_path)
    return reports.summarize_days(read_log(spark, log_path))


def scan_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened events in the run window, scanning only its date partitions."""
    return flatten(
        read_log_window(spark, Snapshot(spark, data_dir).restore_log(), RUN_WINDOW)
    )


def event_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log as flattened events, without the message bodies."""
    return Snapshot(spark, data_dir).events


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message events with a non-null timestamp."""
    messages = filter_timestamped(Snapshot(spark, data_dir).events).filter(
        is_type(MESSAGE)
    )
    return messages.select("message_from", "message_to", "datetime", "lat", "lon")


def located_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have a user id and valid coordinates."""
    events = key_by_user(filter_located(Snapshot(spark, data_dir).events))
    return events.select("user_id", "datetime", "lat", "lon")


def landing_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the deliveries to the log schema and return their validation status and values."""
    deliveries = Snapshot(spark, data_dir).landing
    out_dir = new_scratch_path(spark, "landing")
    validated = landing.convert_deliveries(
        deliveries, f"{out_dir}/typed", f"{out_dir}/quarantine"
    )
    flattened = validated.select("delivery_id", "status", "typed.*").drop("message")
    return flattened.withColumnRenamed("user", "subscriber")


def landing_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into a copy of the log and return merge counts per day."""
    snapshot = Snapshot(spark, data_dir)
    quarantine_path = new_scratch_path(spark, "quarantine")
    return landing.merge_deliveries(
        snapshot.landing, snapshot.restore_log(), quarantine_path
    )


def event_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and report the number of rows removed per day."""
    return dedup.deduplicate_log(
        Snapshot(spark, data_dir).log, new_scratch_path(spark, "clean-log")
    )


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that arrive late or are unusable by the marts, per day and reason."""
    return reports.event_quality(Snapshot(spark, data_dir).events)
