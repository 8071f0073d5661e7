"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or updated iteratively are materialized there as Parquet. Unlike caching,
this survives executor loss, truncates lineage and gives the planner accurate size statistics, so
Spark broadcasts a result only when it is small and can otherwise apply skew join optimization.

Each application creates its own subdirectory and only ever deletes paths created under it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from zonemarts.concurrency import run_in_parallel
from zonemarts.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DICTIONARIES = "parquet.enable.dictionary"

_application_folders: dict[tuple[str, str], str] = {}
_folders_lock = threading.Lock()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session in a single JVM may leave it unset, since all its folders are shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    with _folders_lock:
        root = get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            path = f"{root.rstrip('/')}/zonemarts-{uuid.uuid4().hex}"
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = path
        return _application_folders[key]


def _remove_own(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    path = f"{get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. For jobs that write their output elsewhere."""
    scoped_paths: list[str] = []
    token = _scope.set(scoped_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scoped_paths:
            _remove_own(spark, path)


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until garbage collection, so disk usage accumulates over a chain of
    materialized steps. The previous setting is restored on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def disable_dictionary_encoding(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable Parquet dictionary encoding.

    For hash columns, the writer would build a dictionary per file only to fall back to plain
    encoding. The previous setting is restored on exit.
    """
    previous_value = spark.conf.get(_DICTIONARIES, None)
    spark.conf.set(_DICTIONARIES, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_DICTIONARIES)
        else:
            spark.conf.set(_DICTIONARIES, previous_value)


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(files.MARKER_OPTION, "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    return _store(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames in parallel."""
    return run_in_parallel(
        tables[0].sparkSession, *(partial(materialize, rows) for rows in tables)
    )


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them. The optional ``where`` filters only the count."""
    materialized = materialize(rows)
    return (
        materialized,
        (materialized if where is None else materialized.filter(where)).count(),
    )


class LoopState:
    """Checkpointed state for an iterative algorithm. Each checkpoint replaces the previous one.

    The final checkpoint is retained until the ``scratch_scope`` in which the loop began exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "loop")
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state and return a DataFrame that reads it back."""
        previous_path, self._path = self._path, f"{self._folder}/{uuid.uuid4().hex}"
        state = _store(rows, self._path)
        if previous_path:
            _remove_own(self._spark, previous_path)
        return state
