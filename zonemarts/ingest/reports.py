"""Event log reports, aggregated by partition date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.geo import is_located
from zonemarts.functions.times import day_of
from zonemarts.operators.events import (
    EVENT_TYPES,
    MESSAGE,
    SUBSCRIPTION,
    count_by_type,
    is_type,
)


def count_per_day(**tables: DataFrame) -> DataFrame:
    """Count rows for each ``date`` found in any table, with one count column per table."""
    labelled_dfs = (
        df.select("date", F.lit(name).alias("origin")) for name, df in tables.items()
    )
    counts = (F.count_if(F.col("origin") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, labelled_dfs).groupBy("date").agg(*counts)


def summarize_days(event_log: DataFrame) -> DataFrame:
    """Return row counts by type, message size in bytes and the event time range for each date."""
    return event_log.groupBy("date").agg(
        F.count("*").alias("event_rows"),
        *count_by_type(),
        F.coalesce(F.sum(F.octet_length("event.message")), F.lit(0)).alias(
            "body_bytes"
        ),
        F.min("event.datetime").alias("first_time"),
        F.max("event.datetime").alias("last_time"),
    )


def event_quality(events: DataFrame) -> DataFrame:
    """Count invalid, late, early and usable events per date. A row may fail several checks."""
    known_type = is_type(*EVENT_TYPES)
    has_position = F.expr("lat IS NOT NULL AND lon IS NOT NULL")
    checks = {
        "unknown_type": ~known_type.eqNullSafe(True),
        "no_time": F.isnull("datetime"),
        "no_position": ~has_position,
        "bad_position": has_position & ~is_located(),
        "no_user": (is_type(MESSAGE) & F.isnull("message_from"))
        | (is_type(SUBSCRIPTION) & F.isnull("subscriber")),
        "two_users": F.expr("subscriber <> message_from"),
        "late_rows": day_of() < F.col("date"),
        "early_rows": day_of() > F.col("date"),
        "usable_rows": known_type & F.isnotnull("datetime") & is_located(),
    }
    counts = (F.count_if(condition).alias(name) for name, condition in checks.items())
    return events.groupBy("date").agg(F.count("*").alias("event_rows"), *counts)
