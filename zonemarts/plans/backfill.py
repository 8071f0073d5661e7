"""Validate backfill requests and publish the zone mart for all of them in a single pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.parsing import parse_day, parse_digits
from zonemarts.operators.joins import broadcast_if_small
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.plans import zone_statistics as zones
from zonemarts.plans.publishing import ZONE_STATISTICS
from zonemarts.sources.scratch import materialize, scratch_scope

DEPTH_DIGITS = 4


def check_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` (``ok``, ``bad_date``, ``bad_depth``) and, if valid, its window."""
    parsed = requests.select(
        "request_id",
        parse_day("run_date").alias("day"),
        parse_digits("depth", DEPTH_DIGITS).cast("int").alias("days"),
    )
    status = "CASE WHEN day IS NULL THEN 'bad_date' WHEN days >= 1 THEN 'ok' ELSE 'bad_depth' END"
    return parsed.withColumn("status", F.expr(status)).selectExpr(
        "request_id",
        "status",
        "IF(status = 'ok', date_sub(day, days - 1), NULL) AS first_day",
        "IF(status = 'ok', day, NULL) AS last_day",
    )


def _explode_window_days(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "date", F.explode_outer(F.sequence("first_day", "last_day"))
    )


def request_windows(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Extend ``check_requests`` with each window's input row count and number of empty days."""
    daily_counts = events.groupBy("date").count()
    return (
        _explode_window_days(check_requests(requests))
        .join(daily_counts, "date", "left")
        .groupBy("request_id", "status", "first_day", "last_day")
        .agg(
            F.expr("IF(status = 'ok', coalesce(sum(count), 0), NULL) AS event_rows"),
            F.expr("IF(status = 'ok', count_if(count IS NULL), NULL) AS missing_days"),
        )
    )


def backfill_zone_statistics(
    requests: DataFrame, events: DataFrame, cities: CityIndex, out_path: str
) -> list[dt.date]:
    """Publish the zone mart for the latest valid request per run date, and return those dates.

    The log is read and tagged once, even when windows overlap. It is pre-aggregated by partition
    date, and only those counts are replicated for each window that covers the date.
    """
    with scratch_scope(requests.sparkSession):
        windows = materialize(
            check_requests(requests)
            .filter("status = 'ok'")
            .groupBy("last_day")
            .agg(F.max_by("first_day", "request_id").alias("first_day"))
        )
        runs = sorted(windows.collect())
        if not runs:
            return []
        in_date_range = F.col("date").between(
            min(run.first_day for run in runs), runs[-1].last_day
        )
        window_days = _explode_window_days(windows).selectExpr(
            "last_day AS run_date", "date"
        )
        day_count = sum((run.last_day - run.first_day).days + 1 for run in runs)
        keys = ["run_date"]
        run_dates = [run.last_day for run in runs]
        senders = (
            zones.sender_months(events.filter(in_date_range), cities, ["date"])
            .join(broadcast_if_small(window_days, day_count), "date")
            .groupBy(*keys, *zones.SENDER_MONTH)
            .agg(*(F.sum(name).alias(name) for name in zones.MONTH_WEEKS))
        )
        totals = zones.with_month_totals(
            zones.weekly_counts(senders, keys), cities, keys
        )
        ZONE_STATISTICS.write_runs(
            zones.weeks_with_messages(totals), out_path, run_dates
        )
    return run_dates
