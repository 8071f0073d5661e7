"""The event log: a Parquet dataset partitioned by ingestion date (``date=YYYY-MM-DD``)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from zonemarts.functions.parsing import parse_digits, parse_time
from zonemarts.sources import files
from zonemarts.sources.literals import create_empty_dataframe
from zonemarts.sources.schemas import EVENT_FIELDS, ID_FIELDS, LOG_COLUMNS, LOG_SCHEMA

# Day partitions a task can write concurrently. Beyond this, Spark sorts the task's remaining rows.
MAX_CONCURRENT_WRITERS = 32
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class DateWindow:
    """A range of ``depth`` partition dates ending on ``last_day``, inclusive."""

    last_day: dt.date
    depth: int

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= self.last_day.toordinal():
            raise ValueError(f"no window of {self.depth} days ends on {self.last_day}")

    @property
    def first_day(self) -> dt.date:
        return self.last_day - dt.timedelta(days=self.depth - 1)

    def days(self) -> list[dt.date]:
        return [
            self.first_day + dt.timedelta(days=offset) for offset in range(self.depth)
        ]

    def holds(self, column: str = "date") -> Column:
        return F.col(column).between(self.first_day, self.last_day)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions of the log."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def cast_event_fields(string_fields: Collection[str] = EVENT_FIELDS) -> Column:
    """Cast the given string fields of ``event`` to the log's types. Invalid values become null."""
    parsers = {**dict.fromkeys(ID_FIELDS, parse_digits), "datetime": parse_time}
    fields = {name: F.col(f"event.{name}") for name in EVENT_FIELDS}
    fields |= {
        name: parsers[name](F.trim(fields[name]))
        for name in parsers
        if name in string_fields
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def read_log_days(
    spark: SparkSession, path: str, days: Iterable[dt.date], as_text: bool = False
) -> DataFrame:
    """Read the given day partitions. Missing partitions are skipped; a missing log is an error.

    Only the requested partition paths are passed to Spark, which avoids listing other files. With
    ``as_text``, ids and timestamps stored as strings are cast on read. They are detected from one
    file per partition, so the schema may differ between partitions.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no event log at {path}")
    requested_partitions = {f"date={day.isoformat()}" for day in days}
    paths_by_schema = defaultdict(list)
    for name in sorted(
        requested_partitions.intersection(files.list_directory(spark, path))
    ):
        day_path = f"{path}/{name}"
        paths_by_schema[
            _detect_string_fields(spark, day_path) if as_text else ()
        ].append(day_path)
    logs = [
        _read_partitions(spark, path, day_paths, fields)
        for fields, day_paths in paths_by_schema.items()
    ]
    return (
        reduce(DataFrame.union, logs)
        if logs
        else create_empty_dataframe(spark, LOG_SCHEMA)
    )


def _detect_string_fields(spark: SparkSession, day_path: str) -> tuple[str, ...]:
    """Return the id and timestamp fields that a day partition stores as strings."""
    sample_files = spark.read.schema(LOG_SCHEMA).parquet(day_path).inputFiles()[:1]
    fields = (
        spark.read.parquet(*sample_files).schema["event"].dataType
        if sample_files
        else []
    )
    return tuple(
        f.name for f in fields if f.dataType == StringType() and f.name != "message"
    )


def _read_partitions(
    spark: SparkSession, path: str, day_paths: list[str], string_fields: Collection[str]
) -> DataFrame:
    reader = spark.read.option("basePath", path)
    if not string_fields:
        return reader.schema(LOG_SCHEMA).parquet(*day_paths)
    schema = StructType.fromDDL(LOG_SCHEMA)
    for name in string_fields:
        schema["event"].dataType[name].dataType = StringType()
    return (
        reader.schema(schema)
        .parquet(*day_paths)
        .withColumn("event", cast_event_fields(string_fields))
    )


def read_log_window(
    spark: SparkSession, path: str, window: DateWindow, as_text: bool = False
) -> DataFrame:
    """Read the day partitions in ``window``. See ``read_log_days``."""
    return read_log_days(spark, path, window.days(), as_text).filter(window.holds())


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``date`` and ``name`` of each log file without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary, date date"
    listing = spark.read.load(path, "binaryFile", schema)
    return listing.select("date", F.substring_index("path", "/", -1).alias("name"))


def read_log_files(path: str, selected_files: DataFrame) -> DataFrame:
    """Read a subset of the files returned by ``list_log_files``."""
    paths = [f"{path}/date={day}/{name}" for day, name in selected_files.collect()]
    return (
        selected_files.sparkSession.read.schema(LOG_SCHEMA)
        .option("basePath", path)
        .parquet(*paths)
    )


def is_clustered_by_day(log: DataFrame) -> bool:
    """Return whether rows are clustered by day, so writing without a shuffle creates few files.

    Each input file is counted separately, since Spark assigns files to tasks by size, not by day.
    """
    input_split = F.struct(F.spark_partition_id(), F.input_file_name()).alias("part")
    split_dates = log.select(input_split, "date").distinct()
    baseline_sql = "count(DISTINCT part) + count(DISTINCT date)"
    return split_dates.agg(F.expr(f"count(*) <= 2 * ({baseline_sql})")).first()[0]


def repartition_by_day(log: DataFrame) -> DataFrame:
    """Rebalance the log by date, splitting large days across tasks and coalescing small ones."""
    return log.select(LOG_COLUMNS).hint("rebalance", "date")


@contextmanager
def _partitioned_writer(
    log: DataFrame, regroup: bool = True
) -> Iterator[DataFrameWriter]:
    """Yield a writer partitioned by date, for use inside the ``with`` block.

    Without ``regroup``, each task processes a whole input split, which would spill if sorted by
    day. Concurrent writers are enabled to avoid that sort, unless the session sets its own limit.
    """
    conf = log.sparkSession.conf
    enable_concurrent_writers = (
        not regroup and conf.get(_CONCURRENT_WRITERS_KEY, None) is None
    )
    if enable_concurrent_writers:
        conf.set(_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
    try:
        rows = repartition_by_day(log) if regroup else log.select(LOG_COLUMNS)
        yield rows.write.partitionBy("date")
    finally:
        if enable_concurrent_writers:
            conf.unset(_CONCURRENT_WRITERS_KEY)


def write_log(log: DataFrame, path: str, regroup: bool = True) -> None:
    """Overwrite the entire log, replacing all existing partitions.

    Pass ``regroup=False`` to skip the shuffle if the rows are already clustered by day.
    """
    with _partitioned_writer(log, regroup) as writer:
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            path
        )


def overwrite_day_partitions(log: DataFrame, path: str, regroup: bool = True) -> None:
    """Overwrite only the day partitions present in ``log``, once the new data is fully written.

    See ``write_log`` for ``regroup``.
    """
    with _partitioned_writer(log, regroup) as writer:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )


def truncate_day_partition(spark: SparkSession, path: str, day: dt.date) -> None:
    """Truncate a day partition, which ``overwrite_day_partitions`` cannot do."""
    files.write_folder(
        create_empty_dataframe(spark, LOG_SCHEMA).drop("date"),
        f"{path}/date={day.isoformat()}",
    )


def append_to_day_partitions(log: DataFrame, path: str) -> None:
    """Append rows to their day partitions as new files, leaving existing files unchanged."""
    with _partitioned_writer(log) as writer:
        files.append(writer, path)
