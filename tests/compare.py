"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from zonemarts.definitions_sql import build_statement

TABLES = ("geo_events", "cities", "landing_events", "place_lines", "run_requests")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with views over the snapshot tables."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def _as_python(value: pa.Scalar) -> object:
    """Convert an Arrow scalar to a Python value.

    Timestamps after Python's maximum year, 9999, fall back to DuckDB's string representation.
    """
    try:
        return value.as_py()
    except OverflowError:
        return duckdb.sql(f"SELECT make_timestamp({value.value})").fetchall()[0][0]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(map(_as_python, column) for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_floats, [value is None for value in row], floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        assert_rows(df, expected.fetchall())


def select(data_dir: str, sql: str, row_filter: str = "true") -> list[tuple]:
    """Run a DuckDB query built on ``definitions_sql`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(build_statement(sql, row_filter)).fetchall()


def read_file_contents(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by path, for change detection."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


class NewFileTracker:
    """Track files with a given suffix that are created under a directory after initialization."""

    def __init__(self, folder: Path, suffix: str) -> None:
        self._folder, self._ending = folder, suffix
        self._old = self._sizes()

    def _sizes(self) -> dict[str, int]:
        sizes = {}
        for folder, _, names in os.walk(self._folder):
            for path in (
                f"{folder}/{name}" for name in names if name.endswith(self._ending)
            ):
                # Spark may delete a file at any time.
                with suppress(FileNotFoundError):
                    sizes[path] = os.path.getsize(path)
        return sizes

    def size(self) -> int:
        return sum(
            size for path, size in self._sizes().items() if path not in self._old
        )
