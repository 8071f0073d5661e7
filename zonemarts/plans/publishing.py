"""Publish marts to ``OUT/MART/date=RUN_DATE`` partitions and read them back."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.functions.columns import PAIR
from zonemarts.operators.events import flatten
from zonemarts.operators.joins import broadcast_if_small
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.plans import friend_recommendations, user_locations, zone_statistics
from zonemarts.sources import files
from zonemarts.sources.cities import read_cities
from zonemarts.sources.event_log import DateWindow, read_log_window
from zonemarts.sources.literals import create_empty_dataframe
from zonemarts.sources.scratch import materialize, materialize_and_count, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A published table, defined by its directory name, schema and build function."""

    name: str
    schema: str
    build: Callable[[DataFrame, CityIndex], DataFrame]

    def folder(self, out_path: str, run_date: dt.date) -> str:
        return f"{out_path}/{self.name}/date={run_date.isoformat()}"

    def write(self, rows: DataFrame, out_path: str, run_date: dt.date) -> None:
        """Overwrite only the ``run_date`` partition, even if ``rows`` is empty.

        The existing partition stays intact until all new rows have been staged.
        """
        spark = rows.sparkSession
        partition_path = self.folder(out_path, run_date)
        old_files = set(files.list_directory(spark, partition_path))
        self._swap_in(rows.withColumn("date", F.lit(run_date)), out_path)
        if set(files.list_directory(spark, partition_path)) == old_files:
            files.write_folder(
                create_empty_dataframe(spark, self.schema), partition_path
            )
        else:
            files.touch(spark, f"{partition_path}/{files.SUCCESS_MARKER}")

    def _swap_in(self, rows: DataFrame, out_path: str) -> None:
        """Overwrite only the date partitions present in ``rows``."""
        writer = rows.write.partitionBy("date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(f"{out_path}/{self.name}")

    def write_runs(
        self, rows: DataFrame, out_path: str, run_dates: Sequence[dt.date]
    ) -> None:
        """Like ``write``, but for multiple runs identified by a ``run_date`` column."""
        spark, rows = rows.sparkSession, materialize(
            rows.withColumnRenamed("run_date", "date")
        )
        self._swap_in(rows.hint("rebalance", "date"), out_path)
        written_dates = {row.date for row in rows.select("date").distinct().collect()}
        for run_date in run_dates:
            if run_date in written_dates:
                files.touch(
                    spark, f"{self.folder(out_path, run_date)}/{files.SUCCESS_MARKER}"
                )
            else:
                self.write(rows.drop("date").limit(0), out_path, run_date)

    def run_dates(self, spark: SparkSession, out_path: str) -> list[dt.date]:
        """Return the existing partition dates in ascending order."""
        paths = files.matching(spark, f"{out_path}/{self.name}/date=*")
        return sorted(dt.date.fromisoformat(path.rpartition("=")[2]) for path in paths)

    def read(self, spark: SparkSession, out_path: str, run_date: dt.date) -> DataFrame:
        """Read one run's partition, raising ``FileNotFoundError`` if missing or incomplete."""
        return self.read_runs(spark, out_path, [run_date]).drop("run_date")

    def read_runs(
        self, spark: SparkSession, out_path: str, run_dates: Sequence[dt.date]
    ) -> DataFrame:
        """Read multiple runs, identified by a leading ``run_date`` column."""
        paths = [self.folder(out_path, run_date) for run_date in run_dates]
        if not paths:
            return create_empty_dataframe(spark, f"run_date date, {self.schema}")
        for path in paths:
            if not files.is_complete(spark, path):
                raise FileNotFoundError(
                    f"{path} is missing or was not written to its end"
                )
        reader = spark.read.schema(f"{self.schema}, date date")
        rows = reader.option("basePath", f"{out_path}/{self.name}").parquet(*paths)
        return rows.select(F.col("date").alias("run_date"), "*").drop("date")


USER_LOCATIONS = Mart(
    "user_locations", user_locations.SCHEMA, user_locations.user_locations
)
ZONE_STATISTICS = Mart(
    "zone_statistics", zone_statistics.SCHEMA, zone_statistics.zone_statistics
)
FRIEND_RECOMMENDATIONS = Mart(
    "friend_recommendations",
    friend_recommendations.SCHEMA,
    friend_recommendations.friend_recommendations,
)
MARTS = (USER_LOCATIONS, ZONE_STATISTICS, FRIEND_RECOMMENDATIONS)
# Published only when explicitly requested.
ZONE_STATISTICS_INSTANT = Mart(
    "zone_statistics_instant",
    zone_statistics.SCHEMA,
    zone_statistics.instant_zone_statistics,
)


@dataclass(frozen=True)
class MartRun:
    """Run configuration: the date window and the input and output paths.

    Set ``as_text`` if the log may store IDs or timestamps as strings.
    """

    window: DateWindow
    events_path: str
    cities_path: str
    out_path: str
    as_text: bool = False


def publish_marts(
    spark: SparkSession,
    run: MartRun,
    marts: Sequence[Mart] = MARTS,
    run_id: str | None = None,
) -> list[str]:
    """Publish the marts sequentially and return the names of those that were built.

    Without a ``run_id``, every mart is rebuilt. With one, each completed partition gets a marker
    file for that ID and run configuration, and a restart skips only partitions with that marker.
    Partially written partitions and those published by another run lack it and are rebuilt.
    """
    events = flatten(read_log_window(spark, run.events_path, run.window, run.as_text))
    cities = CityIndex(read_cities(spark, run.cities_path))
    run_hash = hashlib.sha256(repr((run_id, run)).encode()).hexdigest()[:16]
    built_marts = []
    for mart in marts:
        partition_path = mart.folder(run.out_path, run.window.last_day)
        marker_path = f"{partition_path}/_RUN_{run_hash}"
        if run_id and files.exists(spark, marker_path):
            logger.info("%s was already published by run %s", partition_path, run_id)
            continue
        with scratch_scope(spark):
            mart.write(mart.build(events, cities), run.out_path, run.window.last_day)
        if run_id:
            files.touch(spark, marker_path)
        logger.info("published %s", partition_path)
        built_marts.append(mart.name)
    return built_marts


def published_counts(
    spark: SparkSession, out_path: str, run_date: dt.date
) -> DataFrame:
    """Return each mart's row count for ``run_date`` and its position in the publishing order."""
    counts = (
        mart.read(spark, out_path, run_date).select(
            F.lit(position).alias("position"),
            F.lit(mart.name).alias("mart"),
            F.lit(run_date).alias("run_date"),
            F.count("*").alias("row_count"),
        )
        for position, mart in enumerate(MARTS, start=1)
    )
    return reduce(DataFrame.union, counts)


def city_overview(cities: CityIndex, out_path: str, run_date: dt.date) -> DataFrame:
    """Aggregate user, message and recommendation counts from the marts for each listed city."""
    users, zones, friends = (
        mart.read(cities.spark, out_path, run_date) for mart in MARTS
    )
    metric_specs = {
        "current_users": (users, "act_city", "1L"),
        "home_users": (users, "home_city", "1L"),
        "seen_users": (users, "explode(array_distinct(travel_array))", "1L"),
        "messages": (zones, "city", "week_message"),
        "recommendations": (friends, "zone_id", "1L"),
    }
    rows = cities.named(cities.numbers()).selectExpr("city", "true AS listed")
    for name, (mart, city_expr, value_expr) in metric_specs.items():
        metric_rows = mart.selectExpr(f"{city_expr} AS city", f"{value_expr} AS {name}")
        rows = rows.unionByName(metric_rows, allowMissingColumns=True)
    totals = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_specs)
    overview = rows.groupBy("city").agg(*totals, F.bool_or("listed").alias("listed"))
    return overview.filter("listed").drop("listed")


def user_overview(spark: SparkSession, out_path: str, run_date: dt.date) -> DataFrame:
    """Enrich the user mart with ``city_messages`` and per-user ``recommendations`` counts.

    Users who appear only in a recommended pair are included, with nulls in the other columns.
    """
    users, zones, friends = (mart.read(spark, out_path, run_date) for mart in MARTS)
    message_counts = (
        zones.groupBy("city").sum("week_message").toDF("act_city", "city_messages")
    )
    pair_counts = (
        friends.select(F.explode(F.array(PAIR)).alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    return (
        users.join(
            broadcast_if_small(*materialize_and_count(message_counts)),
            "act_city",
            "left",
        )
        .join(pair_counts, "user_id", "full")
        .selectExpr(
            *users.columns, "city_messages", "coalesce(count, 0) AS recommendations"
        )
    )
