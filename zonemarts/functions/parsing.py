"""Strict string parsers that return null for invalid input instead of raising an error.

Spark's casts accept far more than these formats (signs, exponents, zone suffixes, padding), so a
regex validates the format first and the cast only has to validate the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName, as_column

# Accepted formats: a date in the years 1900 to 9999, a time of day, a decimal number.
DAY_FORMAT = r"(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}"
CLOCK_FORMAT = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
DECIMAL_FORMAT = r"-?[0-9]+([.,][0-9]+)?"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    column = as_column(text)
    return F.when(column.rlike(rf"\A(?:{pattern})\z"), column)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_digits(text: ColumnOrName, max_digits: int = 18) -> Column:
    """Parse an unsigned integer from ASCII digits. Eighteen digits always fit in a ``bigint``."""
    return _null_unless_matches(text, f"[0-9]{{1,{max_digits}}}").try_cast("long")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double with a comma or a point as the decimal separator."""
    return F.translate(_null_unless_matches(text, DECIMAL_FORMAT), ",", ".").try_cast(
        "double"
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _null_unless_matches(text, DAY_FORMAT).try_cast("date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp: a date, a space or ``T``, and ``HH:mm:ss`` with up to six decimals."""
    return _null_unless_matches(text, f"{DAY_FORMAT}[ T]{CLOCK_FORMAT}").try_cast(
        "timestamp_ntz"
    )
