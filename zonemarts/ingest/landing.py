"""Validate and merge late-arriving events whose ids and timestamps are delivered as strings."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.parsing import trim_to_null
from zonemarts.ingest.identity import find_new_deliveries
from zonemarts.ingest.reports import count_per_day
from zonemarts.sources import files
from zonemarts.sources.event_log import (
    append_to_day_partitions,
    read_log,
    cast_event_fields,
)
from zonemarts.sources.literals import create_empty_dataframe
from zonemarts.sources.schemas import ID_FIELDS, LANDING_SCHEMA
from zonemarts.sources.scratch import materialize


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add ``typed``, the event cast to the log schema, and a validation ``status``.

    Values are trimmed and empty strings become null, which is ``ok``. A non-empty field that fails
    to parse is null in ``typed`` and sets the status to ``bad_id`` or ``bad_time``.
    """

    def failed_to_parse(field: str) -> Column:
        return F.isnull(f"typed.{field}") & trim_to_null(f"event.{field}").isNotNull()

    status = (
        F.when(reduce(operator.or_, map(failed_to_parse, ID_FIELDS)), "bad_id")
        .when(failed_to_parse("datetime"), "bad_time")
        .otherwise("ok")
    )
    return deliveries.withColumn("typed", cast_event_fields()).withColumn(
        "status", status
    )


def select_valid_deliveries(validated: DataFrame) -> DataFrame:
    """Return the valid deliveries in the log schema, keeping ``delivery_id``."""
    return validated.filter("status = 'ok'").selectExpr(
        "delivery_id",
        "IF(event IS NULL, NULL, typed) AS event",
        "event_type",
        "lat",
        "lon",
        "date",
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid deliveries in their raw form, with their ``status``."""
    return validated.filter("status <> 'ok'").drop("typed")


def quarantine(validated: DataFrame, path: str) -> None:
    """Append invalid deliveries that are not already quarantined, preserving existing rows."""
    spark = validated.sparkSession
    rejected_rows = rejected(validated)
    if files.exists(spark, path):
        existing_rows = spark.read.schema(rejected_rows.schema).parquet(path)
        rejected_rows = rejected_rows.join(existing_rows, "delivery_id", "left_anti")
    files.append(rejected_rows.write, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined deliveries with their ``status``; empty before the first merge."""
    schema = f"{LANDING_SCHEMA}, status string"
    if not files.exists(spark, path):
        return create_empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def convert_deliveries(
    deliveries: DataFrame, typed_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows in the log schema, quarantine the rest, and return all rows with status."""
    validated = materialize(validate_deliveries(deliveries))
    files.write_folder(
        select_valid_deliveries(validated).drop("delivery_id"), typed_path
    )
    quarantine(validated, quarantine_path)
    return validated


def merge_deliveries(
    deliveries: DataFrame, log_path: str, quarantine_path: str
) -> DataFrame:
    """Append new valid events, deduplicated, to their date partitions and return counts per day.

    New rows go into new files, so existing files and partitions without inserts are untouched.
    The merge is idempotent: deliveries are checked against the log itself, so a rerun, even after
    an interruption, inserts only the events that are still missing.
    """
    spark = deliveries.sparkSession
    log = read_log(spark, log_path)
    validated = materialize(validate_deliveries(deliveries))
    inserts, counts_before, _ = run_in_parallel(
        spark,
        lambda: materialize(
            find_new_deliveries(select_valid_deliveries(validated), log)
        ),
        lambda: materialize(count_per_day(rows_before=log)),
        lambda: quarantine(validated, quarantine_path),
    )
    append_to_day_partitions(inserts, log_path)
    counts = count_per_day(
        valid=select_valid_deliveries(validated),
        inserted=inserts,
        rejected=rejected(validated),
        rows_after=read_log(spark, log_path),
    )
    return counts.join(counts_before, "date", "left").selectExpr(
        "date",
        "coalesce(rows_before, 0) AS rows_before",
        "inserted",
        "valid - inserted AS skipped",
        "rejected",
        "rows_after",
    )
