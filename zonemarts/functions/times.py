"""Date bucketing and time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_trunc`` and ``from_utc_timestamp`` convert through the session time zone and return incorrect
results in its DST gaps. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonemarts.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000


def day_of(timestamp: ColumnOrName = "datetime") -> Column:
    return as_column(timestamp).cast("date")


def week_of(timestamp: ColumnOrName = "datetime") -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: ColumnOrName = "datetime") -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def period_of(timestamp: ColumnOrName = "datetime") -> list[Column]:
    """Return ``month`` and ``week`` columns. A week spanning two months splits into two periods."""
    return [month_of(timestamp).alias("month"), week_of(timestamp).alias("week")]


def local_time(timestamp: ColumnOrName, timezone: ColumnOrName = "timezone") -> Column:
    """Convert a UTC timestamp to local time in the row's IANA time zone."""
    return F.convert_timezone(F.lit("UTC"), as_column(timezone), timestamp)


def minutes(count: int) -> Column:
    """Return an interval of whole minutes, for timestamp arithmetic and duration comparisons."""
    return F.expr(f"INTERVAL '{int(count)}' MINUTE")


def slot_of(timestamp: str, slot_minutes: int, minutes_before: int = 0) -> Column:
    """Return the time bucket index, from the epoch, of ``timestamp`` minus ``minutes_before``.

    The timestamp must not be null: the result is non-nullable so that joins don't add a null
    filter on it.
    """
    epoch_minutes = f"unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    return F.expr(
        f"coalesce(floor(({epoch_minutes} - {minutes_before}) / {slot_minutes}), 0)"
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")
