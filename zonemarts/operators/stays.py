"""Find runs of consecutive days that users spent in a city, and derive their home cities.

A run ends only on a day with no message from its city. Activity in another city does not end it.

A *calendar* encodes a user's distinct (city, day) pairs as a sorted array of integers, where
consecutive days in the same city are consecutive integers. Its size is bounded by the log's date
range and the number of cities, regardless of the user's event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.times import day_of

HOME_DAYS = 28

# A calendar entry packs the city into the high 32 bits and the day into the low 32 bits. Days are
# offset so that the Unix epoch falls in the middle of their range.
_DAY_BITS = 32
_EPOCH_ENTRY = 1 << (_DAY_BITS - 1)


def city_days(track: DataFrame) -> DataFrame:
    """Count track rows as ``messages`` per ``user_id``, ``city_no`` and UTC ``day``."""
    grouped = track.groupBy("user_id", "city_no", day_of().alias("day"))
    return grouped.agg(F.count("*").alias("messages"))


def day_runs(daily_counts: DataFrame) -> DataFrame:
    """Merge ``city_days`` into runs: ``user_id, city_no, first_day, last_day, days, messages``."""
    # Gaps and islands: the day minus its row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("user_id", "city_no").orderBy("day")
    )
    return (
        daily_counts.withColumn("run", F.unix_date("day") - row_number)
        .groupBy("user_id", "city_no", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.sum("messages").alias("messages"),
        )
        .drop("run")
    )


def collect_calendar(time_col: str = "datetime") -> Column:
    """Aggregate a group's ``city_no`` and ``time_col`` dates into a ``calendar``."""
    entry_expr = f"shiftleft(bigint(city_no), {_DAY_BITS}) + {_EPOCH_ENTRY} + unix_date(date({time_col}))"
    return F.expr(f"sort_array(collect_set({entry_expr})) AS calendar")


def merge_calendars() -> Column:
    """Aggregate a group's calendars into one sorted, deduplicated ``calendar``."""
    return F.expr(
        "sort_array(array_distinct(flatten(collect_list(calendar)))) AS calendar"
    )


def _decode_city(entry: str) -> str:
    return f"int(shiftright({entry}, {_DAY_BITS}))"


def _decode_day(entry: str) -> str:
    return (
        f"date_from_unix_date(int(({entry} & {(1 << _DAY_BITS) - 1}) - {_EPOCH_ENTRY}))"
    )


def city_months() -> Column:
    """Return an array of the distinct ``month, city_no`` pairs in ``calendar``."""
    city_month_expr = f"struct(trunc({_decode_day('entry')}, 'month') AS month, {_decode_city('entry')} AS city_no)"
    return F.expr(f"array_distinct(transform(calendar, entry -> {city_month_expr}))")


def home_runs(min_days: int = HOME_DAYS) -> Column:
    """Return the runs of at least ``min_days`` in ``calendar`` as ``first_day, last_day, city_no``.

    The result is null if the calendar has fewer than ``min_days`` entries.
    """
    run_bounds = """arrays_zip(
        filter(calendar, (entry, i) -> get(calendar, i - 1) IS DISTINCT FROM entry - 1),
        filter(calendar, (entry, i) -> get(calendar, i + 1) IS DISTINCT FROM entry + 1))"""
    first, last = "span['0']", "span['1']"
    run_expr = f"struct({_decode_day(first)} AS first_day, {_decode_day(last)} AS last_day, {_decode_city(last)} AS city_no)"
    qualifying_runs = (
        f"filter({run_bounds}, span -> {last} - {first} + 1 >= {min_days})"
    )
    return F.expr(
        f"IF(size(calendar) >= {min_days}, transform({qualifying_runs}, span -> {run_expr}), NULL)"
    )


def with_home(users: DataFrame, min_days: int = HOME_DAYS) -> DataFrame:
    """Add ``home_no, first_day, last_day`` from the latest-ending run of at least ``min_days``.

    Ties go to the longer run, then the lower city id. All three are null if no run qualifies.
    """
    home_expr = "array_min(transform(runs, run -> struct(-unix_date(run.last_day), run AS run))).run"
    return (
        users.withColumn("runs", home_runs(min_days))
        .selectExpr("*", f"{home_expr} AS home")
        .selectExpr(
            *users.columns, "home.city_no AS home_no", "home.first_day", "home.last_day"
        )
    )


def build_calendars(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Build ``user_id, calendar`` from rows with ``user_id``, ``city_no`` and a timestamp or date."""
    return df.groupBy("user_id").agg(collect_calendar(time_col))


def find_home_cities(
    df: DataFrame, min_days: int = HOME_DAYS, time_col: str = "datetime"
) -> DataFrame:
    """Return ``user_id, home_no, first_day, last_day`` for each user who has a home city."""
    return (
        with_home(build_calendars(df, time_col), min_days)
        .filter("home_no IS NOT NULL")
        .drop("calendar")
    )
