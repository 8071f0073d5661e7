"""Ingest late-arriving deliveries and propagate them to every table downstream of the log."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR
from zonemarts.ingest.landing import merge_deliveries, read_quarantine
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.plans.incremental import CityHistoryTable, ZoneCountTable, compare_rows
from zonemarts.plans.publishing import MARTS, MartRun, publish_marts
from zonemarts.sources.cities import read_cities
from zonemarts.sources.scratch import LoopState, materialize_all, scratch_scope

KEYS = {
    "user_locations": ["user_id"],
    "zone_statistics": ["month", "week", "city"],
    "friend_recommendations": PAIR,
    "zone_counts": ZoneCountTable.KEY,
    "user_city_history": ["user_id", "valid_from"],
    "quarantine": ["delivery_id"],
}


class DerivedTables:
    """A run's marts, plus the zone count, city history and quarantine tables under ``tables_path``."""

    def __init__(self, spark: SparkSession, run: MartRun, tables_path: str) -> None:
        if run.as_text:
            raise ValueError("deliveries can be merged only into a typed log")
        self.spark, self.run = spark, run
        self.counts = ZoneCountTable(spark, f"{tables_path}/zone_counts")
        self.history = CityHistoryTable(spark, f"{tables_path}/user_city_history")
        self.quarantine_path = f"{tables_path}/quarantine"

    def refresh(self) -> None:
        """Republish the marts and merge new log files into the zone counts and city history."""
        cities = CityIndex(read_cities(self.spark, self.run.cities_path))
        run_in_parallel(
            self.spark,
            lambda: publish_marts(self.spark, self.run),
            lambda: self.counts.merge(self.run.events_path, cities, dt.date.max),
            lambda: self.history.merge(self.run.events_path, cities, dt.date.max),
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name, excluding load metadata columns."""
        out_path = self.run.out_path
        run_date = self.run.window.last_day
        marts = {mart.name: mart.read(self.spark, out_path, run_date) for mart in MARTS}
        return {
            **{name: df.drop("processed_dttm") for name, df in marts.items()},
            "zone_counts": self.counts.table.read().drop("events_before"),
            "user_city_history": self.history.read(),
            "quarantine": read_quarantine(self.spark, self.quarantine_path),
        }

    def take_in(self, deliveries: DataFrame) -> DataFrame:
        """Merge a batch into the log of a published run, then ``refresh`` the derived tables.

        Returns one row per ``table_name`` with its ``row_count`` and the number of keys
        ``inserted``, ``deleted`` and ``updated`` by this call. Each step is idempotent, so a batch
        can be retried, even after an interruption. The marts remain readable on failure.
        """
        report = LoopState(self.spark)
        with scratch_scope(self.spark):
            tables = self.read()
            snapshots = dict(zip(tables, materialize_all(*tables.values())))
            merge_deliveries(deliveries, self.run.events_path, self.quarantine_path)
            self.refresh()
            change_counts = (
                _changes(name, snapshots[name], df) for name, df in self.read().items()
            )
            return report.advance(reduce(DataFrame.union, change_counts))


def _changes(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    return compare_rows(before, after, *KEYS[table_name]).select(
        F.lit(table_name).alias("table_name"),
        F.expr("count_if(change = 'insert') AS inserted"),
        F.expr("count_if(change = 'delete') AS deleted"),
        F.expr("count_if(change = 'update') AS updated"),
        F.expr("count_if(change <> 'delete') AS row_count"),
    )
