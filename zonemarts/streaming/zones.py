"""Streaming aggregations per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.operators.events import MESSAGE, count_by_type, flatten, is_type
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.plans.zone_statistics import (
    MEASURES,
    ZONE_WEEK,
    message_sender,
    zone_events,
)
from zonemarts.sources.scratch import materialize
from zonemarts.sources.tables import AppendOnlyTable, VersionedTable
from zonemarts.streaming.jobs import OnTimeJob, StreamJob


class ZoneStatistics(StreamJob):
    """Counts weekly events and exact distinct senders per city, accepting arbitrarily late rows.

    A streaming ``dropDuplicates`` would shuffle all of a high-volume sender's rows to one task. To
    avoid that skew, each batch is pre-aggregated to one row per sender, city and week, then
    anti-joined against the senders already stored for those weeks.
    """

    KEY = ["month", "week", "city"]
    COUNTS = [f"week_{measure}" for measure in MEASURES]

    def __init__(self, spark: SparkSession, path: str, cities: CityIndex) -> None:
        super().__init__(spark, path)
        self.cities = cities
        period_schema = "month date, week date"
        counts_schema = ", ".join(f"{name} bigint" for name in self.COUNTS)
        sender_schema = f"{period_schema}, city_no int, sender bigint"
        self._senders = AppendOnlyTable(
            spark, f"{path}/senders", sender_schema, F.col("week")
        )
        self.table = VersionedTable(
            spark, f"{path}/weeks", f"{period_schema}, city string, {counts_schema}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return flatten(stream).select(
            "event_type", "message_from", "datetime", "lat", "lon"
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        grouped = zone_events(df, self.cities).groupBy(*ZONE_WEEK, message_sender())
        sender_counts = materialize(grouped.agg(*count_by_type("week_{}")))
        existing = self._senders.read_beside(sender_counts, before=batch_id)
        unseen = sender_counts.filter("sender IS NOT NULL").join(
            existing, existing.columns, "left_anti"
        )
        new_senders = self._senders.append(unseen, batch_id).withColumn(
            "week_user", F.lit(1)
        )
        deltas = self.cities.named(
            sender_counts.unionByName(new_senders, allowMissingColumns=True)
        )
        weekly_counts = self.table.read(before=batch_id).unionByName(
            deltas, allowMissingColumns=True
        )
        totals = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in self.COUNTS)
        self.table.replace(weekly_counts.groupBy(self.KEY).agg(*totals), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class SlidingLoad(OnTimeJob):
    """Counts events and messages per city in 24-hour windows that slide every 6 hours.

    Each batch is added to the stored counts, so files may arrive in any order.
    """

    KEY = ["city", "window_start"]

    def __init__(self, spark: SparkSession, path: str, cities: CityIndex) -> None:
        super().__init__(spark, path)
        self.cities = cities
        schema = "city string, window_start timestamp_ntz, event_rows bigint, messages bigint"
        self.table = VersionedTable(spark, f"{path}/windows", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return flatten(stream).select("event_type", "datetime", "lat", "lon")

    def store(self, df: DataFrame, batch_id: int) -> None:
        window = F.window("datetime", "24 hours", "6 hours")
        deltas = (
            self.cities.tag(df)
            .groupBy("city_no", window.start.alias("window_start"))
            .agg(
                F.count("*").alias("event_rows"),
                F.count_if(is_type(MESSAGE)).alias("messages"),
            )
        )
        stored = self.table.read(before=batch_id)
        window_counts = stored.union(
            self.cities.named(materialize(deltas)).select(stored.columns)
        )
        self.table.replace(
            window_counts.groupBy(self.KEY).sum().toDF(*stored.columns), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
