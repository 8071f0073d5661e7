"""Import large place lists in the city file format. Unlike the city list, they are untrusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.geo import is_located
from zonemarts.functions.parsing import parse_decimal, parse_digits, trim_to_null
from zonemarts.sources import files
from zonemarts.sources.scratch import materialize

PLACE_COLUMNS = ["place_id", "city", "lat_geo", "lon_geo", "timezone"]


def _parse_lines(lines: DataFrame) -> DataFrame:
    # A split limit of one extra field is enough to detect lines with too many fields.
    split_lines = lines.withColumn(
        "fields", F.split("line", ";", len(PLACE_COLUMNS) + 1)
    )
    raw_id, city, lat, lon, timezone = (
        trim_to_null(F.get("fields", i)) for i in range(len(PLACE_COLUMNS))
    )
    values = (
        parse_digits(raw_id),
        city,
        parse_decimal(lat),
        parse_decimal(lon),
        timezone,
    )
    reject_reason = (
        F.when(F.size("fields") != len(PLACE_COLUMNS), "bad_fields")
        .when(raw_id == "id", "header")
        .when(F.isnull("place_id"), "bad_id")
        .when(~is_located("lat_geo", "lon_geo").eqNullSafe(True), "bad_position")
    )
    parsed = split_lines.withColumns(dict(zip(PLACE_COLUMNS, values)))
    return parsed.withColumn("fault", reject_reason).drop("fields")


def validate_place_lines(lines: DataFrame) -> DataFrame:
    """Return each ``line_no, line`` with its ``status`` and, if ``ok``, the typed place columns.

    The other statuses are ``bad_fields``, ``header``, ``bad_id``, ``bad_position``, and ``repeat``
    for a valid line that duplicates the id of an earlier valid line.
    """
    parsed = materialize(_parse_lines(lines))
    valid = parsed.filter("fault IS NULL")
    first_lines = valid.groupBy("place_id").agg(F.min("line_no").alias("line_no"))
    # Join on the line number rather than the id to avoid skew from heavily duplicated ids.
    flagged = parsed.join(
        first_lines.selectExpr("line_no", "true AS is_first"), "line_no", "left"
    )
    return flagged.selectExpr(
        "line_no",
        "line",
        "coalesce(fault, IF(is_first, 'ok', 'repeat')) AS status",
        *(f"IF(is_first, {name}, NULL) AS {name}" for name in PLACE_COLUMNS),
    )


def select_valid_places(validated: DataFrame) -> DataFrame:
    return validated.filter("status = 'ok'").select(PLACE_COLUMNS)


def import_places(
    lines: DataFrame, places_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid places, quarantine invalid and duplicate lines, and return each line's status."""
    validated = materialize(validate_place_lines(lines))
    files.write_folder(select_valid_places(validated), places_path)
    rejected_lines = validated.filter("status NOT IN ('ok', 'header')")
    files.write_folder(
        rejected_lines.select("line_no", "line", "status"), quarantine_path
    )
    return validated
