"""Streaming ingestion of delivered events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.ingest.identity import find_new_deliveries
from zonemarts.ingest.landing import (
    select_valid_deliveries,
    validate_deliveries,
    rejected,
)
from zonemarts.ingest.reports import count_per_day
from zonemarts.sources import files
from zonemarts.sources.event_log import (
    append_to_day_partitions,
    read_log,
    read_log_days,
)
from zonemarts.sources.literals import create_empty_dataframe
from zonemarts.sources.schemas import LANDING_SCHEMA, LOG_SCHEMA
from zonemarts.sources.scratch import materialize
from zonemarts.sources.tables import AppendOnlyTable
from zonemarts.streaming.jobs import StreamJob


class LandingIngest(StreamJob):
    """Quarantines invalid deliveries and appends the rest, deduplicated, to daily partitions.

    A redelivery can arrive arbitrarily late, so no watermark could safely evict an event from a
    state store. Instead, each batch is deduplicated against the log partitions for its dates.
    """

    input_schema = LANDING_SCHEMA

    def __init__(
        self, spark: SparkSession, path: str, log_path: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.log_path = log_path or f"{path}/log"
        self.quarantine = AppendOnlyTable(
            spark, f"{path}/quarantine", f"{LANDING_SCHEMA}, status string"
        )
        self._receipts = AppendOnlyTable(
            spark, f"{path}/receipts", "date date, count bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return validate_deliveries(stream)

    def _log(self, days: list[dt.date] | None = None) -> DataFrame:
        if not files.exists(self.spark, self.log_path):
            return create_empty_dataframe(self.spark, LOG_SCHEMA)
        if days is None:
            return read_log(self.spark, self.log_path)
        return read_log_days(self.spark, self.log_path, days)

    def store(self, df: DataFrame, batch_id: int) -> None:
        validated = materialize(df)
        daily_counts, _ = run_in_parallel(
            self.spark,
            lambda: self._receipts.append(validated.groupBy("date").count(), batch_id),
            lambda: self.quarantine.append(rejected(validated), batch_id),
        )
        existing = self._log([row.date for row in daily_counts.collect()])
        append_to_day_partitions(
            find_new_deliveries(
                select_valid_deliveries(validated), existing, per_day=True
            ),
            self.log_path,
        )

    def result(self) -> DataFrame:
        """Return the delivered, written, quarantined and dropped counts per partition date."""
        received = (
            self._receipts.read()
            .groupBy("date")
            .agg(F.sum("count").alias("deliveries"))
        )
        stored = count_per_day(written=self._log(), quarantined=self.quarantine.read())
        counts = received.join(stored, "date", "left").fillna(0)
        return counts.withColumn(
            "dropped_copies", F.expr("deliveries - written - quarantined")
        )
