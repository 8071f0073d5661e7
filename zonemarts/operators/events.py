"""Event flattening and filters shared by all jobs.

The projections and filters here are pushed down to the Parquet scan, so a job reads only the
nested fields that it uses, and never the message bodies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.geo import is_located

MESSAGE, REACTION, SUBSCRIPTION = EVENT_TYPES = ("message", "reaction", "subscription")


def flatten(raw_events: DataFrame) -> DataFrame:
    """Flatten raw log rows into the event schema that all operators expect."""
    return raw_events.selectExpr(
        "date",
        "event_type",
        "event.message_from",
        "event.message_to",
        "event.user AS subscriber",
        "event.subscription_channel",
        "event.datetime",
        "lat",
        "lon",
    )


def is_type(*event_types: str) -> Column:
    """Match any of ``event_types`` exactly; ``Message`` and ``message `` are unknown types."""
    return F.col("event_type").isin(*event_types)


def count_by_type(alias_template: str = "{}s") -> list[Column]:
    """Return one count aggregate per known event type, named using ``alias_template``."""
    return [
        F.count_if(is_type(event_type)).alias(alias_template.format(event_type))
        for event_type in EVENT_TYPES
    ]


def actor() -> Column:
    """Return the acting user: the subscriber, else the sender. Normally null for reactions."""
    return F.coalesce("subscriber", "message_from")


def filter_located(events: DataFrame) -> DataFrame:
    return events.filter(is_located())


def filter_timestamped(events: DataFrame) -> DataFrame:
    return events.filter("datetime IS NOT NULL")


def filter_partitions_until(events: DataFrame, cutoff: dt.date) -> DataFrame:
    return events.filter(F.col("date") <= cutoff)


def filter_partitions_after(events: DataFrame, cutoff: dt.date) -> DataFrame:
    return events.filter(F.col("date") > cutoff)


def key_by_user(events: DataFrame) -> DataFrame:
    """Add the actor as ``user_id`` to events of any type, dropping those without one."""
    return events.withColumn("user_id", actor()).filter("user_id IS NOT NULL")


def sent_messages(events: DataFrame) -> DataFrame:
    """Return messages with a timestamp and a sender, renaming the sender to ``user_id``."""
    messages = (
        filter_timestamped(events)
        .filter(is_type(MESSAGE))
        .filter("message_from IS NOT NULL")
    )
    return messages.withColumnRenamed("message_from", "user_id")


def user_points(events: DataFrame) -> DataFrame:
    """Return each user's distinct positions with the earliest ``datetime`` (nullable) at each."""
    positions = key_by_user(filter_located(events)).groupBy("user_id", "lat", "lon")
    return positions.agg(F.min("datetime").alias("datetime"))


def partition_date_range(events: DataFrame, output_col: str) -> DataFrame:
    """Return every date from the first to the last partition date, including gaps."""
    bounds = events.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return bounds.select(F.explode(F.sequence("first", "last")).alias(output_col))
