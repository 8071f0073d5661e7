"""The city file: a semicolon CSV with the header ``id;city;lat;lng;timezone``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemarts.functions.parsing import parse_decimal
from zonemarts.sources.schemas import CITY_FILE_SCHEMA

_CSV_OPTIONS = {"sep": ";", "header": "true", "encoding": "UTF-8"}


def _require_non_null(value: Column, field: str, expected: str) -> Column:
    message = F.format_string(
        f"city file: {field} of '%s' is not {expected}: '%s'", "city", field
    )
    return F.coalesce(value, F.raise_error(message))


def _parse_coordinate(field: str, limit: int) -> Column:
    degrees = parse_decimal(F.trim(field))
    valid_degrees = F.when(F.abs(degrees) <= limit, degrees)
    return _require_non_null(valid_degrees, field, f"a number from -{limit} to {limit}")


def parse_cities(raw_cities: DataFrame) -> DataFrame:
    """Parse the raw string columns into ``id, city, lat_geo, lon_geo, timezone``.

    An invalid id or coordinate fails the job, because skipping the city would silently assign its
    events to neighbouring cities.
    """
    return raw_cities.select(
        _require_non_null(F.col("id").try_cast("int"), "id", "a whole number").alias(
            "id"
        ),
        "city",
        _parse_coordinate("lat", 90).alias("lat_geo"),
        _parse_coordinate("lng", 180).alias("lon_geo"),
        "timezone",
    )


def read_cities(spark: SparkSession, path: str) -> DataFrame:
    """Read the city file as the typed city dimension. Accepts LF or CRLF line endings."""
    return parse_cities(
        spark.read.schema(CITY_FILE_SCHEMA).options(**_CSV_OPTIONS).csv(path)
    )


def write_city_file(raw_cities: DataFrame, path: str) -> None:
    """Write raw string columns in the CSV format that ``read_cities`` expects."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    raw_cities.write.options(**_CSV_OPTIONS, **whitespace_options).mode(
        "overwrite"
    ).csv(path)
