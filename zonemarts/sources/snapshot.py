"""Snapshots: directories with one Parquet table per input, exported for analysis.

The named queries take a snapshot directory. They cover the March 2022 run: the 31 days ending on
``RUN_DATE``. Later days provide the subsequent updates and outcomes.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonemarts.operators.events import filter_partitions_until, flatten
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.sources import schemas
from zonemarts.sources.cities import parse_cities, write_city_file
from zonemarts.sources.event_log import DateWindow, is_clustered_by_day, write_log
from zonemarts.sources.scratch import new_scratch_path

RUN_DATE = dt.date(2022, 3, 31)
RUN_WINDOW = DateWindow(RUN_DATE, 31)
NEXT_RUN_WINDOW = DateWindow(RUN_DATE + dt.timedelta(weeks=1), 31)


class Snapshot:
    """The five input tables in a snapshot directory, each read with an explicit schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def log(self) -> DataFrame:
        return self._table("geo_events", schemas.LOG_SCHEMA)

    @cached_property
    def events(self) -> DataFrame:
        return flatten(self.log)

    @property
    def history(self) -> DataFrame:
        """Events with a partition date on or before the run date."""
        return filter_partitions_until(self.events, RUN_DATE)

    def events_in(self, window: DateWindow) -> DataFrame:
        return self.events.filter(window.holds())

    @property
    def city_fields(self) -> DataFrame:
        return self._table("cities", schemas.CITY_FILE_SCHEMA)

    @cached_property
    def cities(self) -> CityIndex:
        return CityIndex(parse_cities(self.city_fields))

    @property
    def landing(self) -> DataFrame:
        return self._table("landing_events", schemas.LANDING_SCHEMA)

    @property
    def place_lines(self) -> DataFrame:
        return self._table("place_lines", schemas.PLACE_LINES_SCHEMA)

    @property
    def run_requests(self) -> DataFrame:
        return self._table("run_requests", schemas.RUN_REQUESTS_SCHEMA)

    def restore_log(self, window: DateWindow | None = None) -> str:
        """Copy the log, or a window of it, to scratch day partitions and return the root path."""
        path = new_scratch_path(self.spark, "log")
        rows = self.log.filter(window.holds()) if window else self.log
        write_log(rows, path, regroup=not is_clustered_by_day(rows))
        return path

    def restore_city_file(self) -> str:
        """Write the raw cities to a semicolon-delimited scratch CSV and return its path."""
        path = new_scratch_path(self.spark, "cities")
        write_city_file(self.city_fields, path)
        return path
