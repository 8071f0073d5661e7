"""Persisted tables that are updated incrementally from the event log.

Each update records its input files in a manifest before processing them. This picks up
late-arriving files in old date partitions and makes updates idempotent across reruns and restarts.
"""

from __future__ import annotations

import copy
import datetime as dt
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.operators import tracks
from zonemarts.operators.events import filter_partitions_until, flatten
from zonemarts.operators.joins import skew_lookup_join
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.timeline import Slicing, with_next
from zonemarts.plans import user_locations
from zonemarts.plans.zone_statistics import ZONE_WEEK, zone_events
from zonemarts.sources import files
from zonemarts.sources.event_log import list_log_files, read_log_files
from zonemarts.sources.scratch import materialize, scratch_scope
from zonemarts.sources.tables import (
    BUCKETS,
    KeyedTable,
    AppendOnlyTable,
    VersionedTable,
    hash_bucket,
    get_partition_values,
)


def compare_rows(old: DataFrame, new: DataFrame, *keys: str) -> DataFrame:
    """Diff two DataFrames by key, setting ``change`` to ``insert``, ``update``, ``delete`` or ``same``.

    Non-key columns hold the new values, or the old ones for a delete. Value comparison is null-safe.
    """
    values = F.struct(*(name for name in new.columns if name not in keys))
    old, new = old.select(*keys, values.alias("old")), new.select(
        *keys, values.alias("new")
    )
    joined = old.join(new, list(keys), "full").withColumn(
        "row", F.coalesce("new", "old")
    )
    change_type = """
        CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
             WHEN old = new THEN 'same' ELSE 'update' END AS change
    """
    return joined.select(*keys, "row.*", F.expr(change_type))


class UserLocationTable:
    """The latest snapshot of the user mart and its change log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, f"{path}/current", user_locations.SCHEMA)
        self._changes = AppendOnlyTable(
            spark, f"{path}/changes", f"{user_locations.SCHEMA}, change string"
        )

    def merge(self, mart: DataFrame, run_date: dt.date) -> DataFrame:
        """Apply a run's inserts, updates and deletes. Returns every user with their ``change``."""
        batch_id = int(run_date.strftime("%Y%m%d"))
        if not self._changes.has(batch_id) and batch_id < max(
            self.table.batches(), default=0
        ):
            raise ValueError(f"a run later than {run_date} has been merged already")
        existing = self.table.read(before=batch_id)
        changes = self._changes.append(
            compare_rows(existing, mart, "user_id"), batch_id
        )
        self.table.replace(changes.filter("change <> 'delete'"), batch_id)
        return changes


class IncrementalLogTable(ABC):
    """Base class for a ``table`` that ingests each log file exactly once.

    Data is stored under the table's path or, after a restatement, in the latest of its ``editions``.
    """

    table: VersionedTable | KeyedTable

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._editions_path = f"{path}/editions"
        self._open(max(self._editions(), default=path))

    def _editions(self) -> list[str]:
        names = files.list_directory(self.spark, self._editions_path)
        paths = (f"{self._editions_path}/{name}" for name in names)
        return sorted(path for path in paths if files.is_complete(self.spark, path))

    def _open(self, path: str) -> None:
        self._files = AppendOnlyTable(
            self.spark, f"{path}/files", "date date, name string"
        )

    @abstractmethod
    def apply(self, events: DataFrame, cities: CityIndex, batch_id: int) -> None:
        """Apply new events to the table under the given batch ID."""

    def merge(self, log_path: str, cities: CityIndex, end_date: dt.date) -> None:
        """Ingest unprocessed files from all date partitions up to ``end_date``.

        No other files are read. Old partitions may be dropped from the log, but rewriting a merged
        partition makes its rows indistinguishable from new ones. That raises an error and requires
        a full rebuild.
        """
        while True:
            batch_id = max(self.table.batches(), default=0) + 1
            with scratch_scope(self.spark):
                if not self._files.has(batch_id):
                    new_files = self._unmerged_files(log_path, end_date)
                    if new_files.isEmpty():
                        return
                    self._files.append(new_files, batch_id)
                log = read_log_files(log_path, self._files.read_batches([batch_id]))
                self.apply(flatten(log), cities, batch_id)

    def restate(self, log_path: str, cities: DataFrame) -> None:
        """Rebuild the table with a revised city list, up to the last merged date.

        The new edition is written alongside the old one and becomes current once complete. A rerun
        with the same list only completes unfinished work. All merged partitions must still be in
        the log, since their rows would otherwise be lost from the table.
        """
        editions = self._editions()
        digest = cities.agg(F.hex(F.bit_xor(F.xxhash64(*cities.columns)))).first()[0]
        if editions and editions[-1].endswith(f"-{digest}"):
            return
        merged_files = self._files.read()
        if missing := merged_files.join(
            list_log_files(self.spark, log_path), "date", "left_anti"
        ).first():
            raise ValueError(
                f"the day {missing.date} has left the log and can't be restated"
            )
        edition_path = f"{self._editions_path}/{len(editions) + 1:06}-{digest}"
        new_edition = copy.copy(self)
        new_edition._open(edition_path)
        if last_day := merged_files.agg(F.max("date")).first()[0]:
            new_edition.merge(log_path, CityIndex(cities), last_day)
        files.touch(self.spark, f"{edition_path}/{files.SUCCESS_MARKER}")
        self._open(edition_path)

    def _unmerged_files(self, log_path: str, end_date: dt.date) -> DataFrame:
        log_files = materialize(list_log_files(self.spark, log_path))
        merged_files = self._files.read()
        if (
            rewritten := merged_files.subtract(log_files)
            .join(log_files, "date", "left_semi")
            .first()
        ):
            raise ValueError(
                f"the day {rewritten.date} was rewritten after it had been merged"
            )
        return filter_partitions_until(log_files, end_date).subtract(merged_files)


class ZoneCountTable(IncrementalLogTable):
    """Event counts by month, week, city and type. Late-arriving rows update their event-time week."""

    KEY = ["month", "week", "city", "event_type"]
    SCHEMA = """
        month date, week date, city string, event_type string,
        events_before bigint, events_after bigint
    """

    def _open(self, path: str) -> None:
        super()._open(path)
        self.table = VersionedTable(self.spark, f"{path}/counts", self.SCHEMA)

    def apply(self, events: DataFrame, cities: CityIndex, batch_id: int) -> None:
        """Add the batch's counts to ``events_after``, keeping the prior total in ``events_before``."""
        batch_counts = cities.named(
            zone_events(events, cities).groupBy(*ZONE_WEEK, "event_type").count()
        )
        existing = self.table.read().selectExpr(
            *self.KEY, "events_after AS old", "0L AS new"
        )
        counts = (
            existing.union(
                batch_counts.selectExpr(*self.KEY, "0L AS old", "count AS new")
            )
            .groupBy(self.KEY)
            .agg(
                F.expr("sum(old) AS events_before"),
                F.expr("sum(old + new) AS events_after"),
            )
        )
        self.table.replace(counts, batch_id)


class CityHistoryTable(IncrementalLogTable):
    """SCD Type 2 history of each user's city, with no gaps or overlaps between periods.

    Splitting a period requires the underlying sightings: after a late-arriving message from another
    city, the stay resumes at the next message from the original city. Sightings are therefore stored
    alongside the periods. Both depend on the city list they were built with; use ``restate`` to
    rebuild them with a different one.
    """

    SCHEMA = """
        user_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, city string, city_no int,
        as_of bigint
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = BUCKETS
    ) -> None:
        self._buckets = num_buckets
        super().__init__(spark, path)

    def _open(self, path: str) -> None:
        super()._open(path)
        spark = self.spark
        user_bucket = hash_bucket("user_id", self._buckets)
        self.table = KeyedTable(
            spark, f"{path}/periods", self.SCHEMA, self._newest, user_bucket
        )
        self._sightings = AppendOnlyTable(
            spark, f"{path}/sightings", tracks.SIGHTING_SCHEMA, user_bucket
        )

    @staticmethod
    def _newest(periods: DataFrame) -> DataFrame:
        latest_versions = periods.groupBy("user_id").agg(F.max("as_of").alias("as_of"))
        return periods.join(
            materialize(latest_versions), ["user_id", "as_of"], "left_semi"
        )

    def read(self) -> DataFrame:
        """Return ``user_id, valid_from, valid_to, city``; ``valid_to`` is null for current periods."""
        return self.table.read().drop("city_no", "as_of")

    def apply(self, events: DataFrame, cities: CityIndex, batch_id: int) -> None:
        """Rebuild history only for users with new messages, starting at their earliest new message."""
        new_sightings = self._sightings.append(
            tracks.message_sightings(events, cities), batch_id
        )
        buckets = get_partition_values(new_sightings, self._sightings.part)
        sightings = self._sightings.read(batch_id + 1, buckets)
        existing, cutoffs, slicing = run_in_parallel(
            self.spark,
            lambda: self.table.read(batch_id, buckets),
            lambda: materialize(
                new_sightings.groupBy("user_id").agg(F.min("datetime").alias("cut"))
            ),
            lambda: Slicing.plan(sightings),
        )
        is_busy = slicing.is_busy
        # Period starts before the cutoff don't change, so one row can represent each period's sightings.
        prior_periods = skew_lookup_join(existing, cutoffs, "user_id", is_busy).filter(
            "valid_from < cut"
        )
        period_starts = prior_periods.selectExpr(
            "user_id", "valid_from AS datetime", "city_no AS city_key"
        )
        to_replay = (
            skew_lookup_join(sightings, cutoffs, "user_id", is_busy)
            .filter("datetime >= cut")
            .drop("cut")
        )
        visits = tracks.visits(
            tracks.sliced_track(period_starts.unionByName(to_replay), slicing)
        )
        periods = cities.named(with_next(visits, valid_to="datetime"))
        rebuilt = periods.selectExpr(
            "*", "datetime AS valid_from", f"{batch_id}L AS as_of"
        )
        self.table.upsert(materialize(rebuilt.select(existing.columns)), batch_id)
