"""Deduplicate the event log within and across date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.ingest.identity import OUTER_FIELDS, event_hash, filter_by_event_hash
from zonemarts.ingest.reports import count_per_day
from zonemarts.sources.event_log import read_log, write_log
from zonemarts.sources.schemas import EVENT_FIELDS


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one row per event, in the log schema, keeping its earliest partition date."""
    events = (
        log.selectExpr("event.*", "event IS NULL AS is_blank", *OUTER_FIELDS, "date")
        .groupBy(*EVENT_FIELDS, *OUTER_FIELDS)
        .agg(F.min("date").alias("date"), F.bool_and("is_blank").alias("is_blank"))
    )
    event = F.when(~F.col("is_blank"), F.struct(*EVENT_FIELDS)).alias("event")
    return events.select(event, *OUTER_FIELDS, "date")


def count_resent_per_day(log: DataFrame) -> DataFrame:
    """Count rows whose event also appears in an earlier partition, as ``date, resent_rows``.

    A hash-only pass finds the few candidate duplicates, and only those are compared by full key.
    """
    hash_flags = log.groupBy(event_hash()).agg(
        F.expr("min(date) < max(date) AS recurs")
    )
    key_counts = (
        filter_by_event_hash(log, hash_flags.filter("recurs").select("hash"))
        .groupBy("key", "date")
        .count()
    )
    return (
        key_counts.withColumn(
            "first_filed", F.min("date").over(Window.partitionBy("key"))
        )
        .filter("date > first_filed")
        .groupBy("date")
        .agg(F.sum("count").alias("resent_rows"))
    )


def deduplicate_log(log: DataFrame, out_path: str) -> DataFrame:
    """Overwrite ``out_path`` with the deduplicated log and return duplicate counts per day."""
    spark = log.sparkSession
    _, resent_counts = run_in_parallel(
        spark,
        lambda: write_log(deduplicate_events(log), out_path),
        lambda: count_resent_per_day(log),
    )
    counts = count_per_day(rows_before=log, rows_after=read_log(spark, out_path))
    repeated_expr = "rows_before - resent_rows - rows_after AS repeated_rows"
    report = counts.join(resent_counts, "date", "left").fillna(0)
    return report.selectExpr(
        "date", "rows_before", "resent_rows", repeated_expr, "rows_after"
    )
