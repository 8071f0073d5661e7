"""Helpers for marker files and directory listings, using the session's Hadoop file systems."""

from __future__ import annotations

import secrets

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def size_of(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_folder(rows: DataFrame, path: str, *partitioned_by: str) -> None:
    """Overwrite a Parquet directory with ``rows`` and write a success marker on completion."""
    options = {MARKER_OPTION: "true", "partitionOverwriteMode": "static"}
    rows.write.options(**options).parquet(
        path, "overwrite", list(partitioned_by) or None
    )


def append(writer: DataFrameWriter, path: str) -> None:
    """Append rows to a Parquet directory as new files, leaving existing files unchanged."""
    # With the default attempt id, the job commit would also pick up task output left by an
    # earlier append that was killed, duplicating those rows.
    attempt_options = {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
    }
    writer.options(**attempt_options).mode("append").parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the success marker written by ``write_folder``."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")
