"""The zone mart: weekly and monthly activity per city.

Periods are based on UTC event time, not on the log's partition date. A week that spans two months
appears once under each month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.columns import sum_if
from zonemarts.functions.times import day_of, period_of
from zonemarts.operators.events import (
    EVENT_TYPES,
    MESSAGE,
    REACTION,
    SUBSCRIPTION,
    is_type,
    sent_messages,
    filter_timestamped,
)
from zonemarts.operators.nearest_city import CityIndex, city_no_from_key
from zonemarts.operators.tracks import first_sighting
from zonemarts.sources.scratch import materialize

ZONE_WEEK = ["month", "week", "city_no"]
SENDER_MONTH = ["month", "city_no", "type_no", "sender"]
# A month overlaps at most six calendar weeks.
MONTH_WEEKS = [f"in_week_{number}" for number in range(1, 7)]
MEASURES = (*EVENT_TYPES, "user")
COUNTS = [f"{period}_{measure}" for measure in MEASURES for period in ("month", "week")]
SCHEMA = "month date, week date, city string, " + ", ".join(
    f"{name} bigint" for name in COUNTS
)


def zone_events(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Filter to geolocated, timestamped events of a known type and add their city and period."""
    return cities.tag(filter_timestamped(events).filter(is_type(*EVENT_TYPES))).select(
        "*", *period_of()
    )


def message_sender() -> Column:
    """Return the ``sender`` column, which is null for non-message events."""
    return F.expr(f"IF(event_type = '{MESSAGE}', message_from, NULL) AS sender")


def sender_months(
    events: DataFrame, cities: CityIndex, keys: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate events by ``SENDER_MONTH``, with one count column per week.

    Pivoting the weeks into columns lets a single shuffle by sender serve both the weekly and the
    monthly distinct counts.
    """
    return _aggregate_by_sender_month(zone_events(events, cities), keys)


def _aggregate_by_sender_month(
    tagged_events: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    cases = " ".join(
        f"WHEN '{event_type}' THEN {n}" for n, event_type in enumerate(EVENT_TYPES)
    )
    counts = (
        F.expr(f"count_if(week_no = {n}) AS {name}")
        for n, name in enumerate(MONTH_WEEKS)
    )
    return (
        tagged_events.select(
            "*", message_sender(), F.expr(f"CASE event_type {cases} END AS type_no")
        )
        .selectExpr("*", "(datediff(week, month) + 6) DIV 7 AS week_no")
        .groupBy(*keys, *SENDER_MONTH)
        .agg(*counts)
    )


def weekly_counts(senders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``sender_months`` by zone and week; weeks with a message carry ``month_user``."""
    week_structs = ", ".join(
        f"struct({7 * n} AS days, sum({name}) AS events, count(IF({name} > 0, sender, NULL)) users)"
        for n, name in enumerate(MONTH_WEEKS)
    )
    type_sums = (
        f"sum(IF(type_no = {n}, events, 0)) AS week_{event_type}"
        for n, event_type in enumerate(EVENT_TYPES)
    )
    return (
        senders.groupBy(*keys, "month", "city_no", "type_no")
        .agg(
            F.expr(f"array({week_structs}) AS weeks"),
            F.expr("count(sender) AS senders"),
        )
        .selectExpr("*", "inline(weeks)")
        .filter("events > 0")
        .repartition(*keys, "month", "city_no")
        .groupBy(
            *keys, "month", F.expr("trunc(month, 'week') + days AS week"), "city_no"
        )
        .agg(
            *map(
                F.expr,
                [*type_sums, "sum(users) AS week_user", "max(senders) AS month_user"],
            )
        )
    )


def with_month_totals(
    weekly: DataFrame, cities: CityIndex, keys: Sequence[str] = ()
) -> DataFrame:
    """Add monthly totals to ``weekly_counts`` and select the mart columns; absent counts are 0."""
    window = Window.partitionBy(*keys, "month", "city_no")
    totals = {
        f"month_{event_type}": F.sum(f"week_{event_type}").over(window)
        for event_type in EVENT_TYPES
    }
    with_totals = weekly.withColumns(
        {**totals, "month_user": F.max("month_user").over(window)}
    )
    return cities.named(with_totals).selectExpr(*keys, "month", "week", "city", *COUNTS)


def weeks_with_messages(totals: DataFrame) -> DataFrame:
    """Keep weeks with a message, and null out both counts of any type absent from the week."""
    nullable_counts = {
        f"{period}_{event_type}": F.when(
            F.col(f"week_{event_type}") > 0, F.col(f"{period}_{event_type}")
        )
        for event_type in (REACTION, SUBSCRIPTION)
        for period in ("month", "week")
    }
    return totals.filter("week_message > 0").withColumns(nullable_counts)


def zone_statistics(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count events by type and distinct senders for each month, week and city with a message."""
    weekly = weekly_counts(sender_months(events, cities))
    return weeks_with_messages(with_month_totals(weekly, cities))


def instant_zone_statistics(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Build the mart from the output of ``deduplicate_events_by_timestamp``."""
    weekly = weekly_counts(
        _aggregate_by_sender_month(deduplicate_events_by_timestamp(events, cities))
    )
    return weeks_with_messages(with_month_totals(weekly, cities))


def type_counts(events: DataFrame, cities: CityIndex, event_type: str) -> DataFrame:
    """Count events of one type per zone, week and month. The filter is pushed down to the scan."""
    weekly = (
        zone_events(events.filter(is_type(event_type)), cities)
        .groupBy(ZONE_WEEK)
        .count()
    )
    month_total = F.sum("count").over(Window.partitionBy("month", "city_no"))
    counts = cities.named(weekly).select("month", "week", "city", month_total, "count")
    return counts.toDF(
        "month", "week", "city", f"month_{event_type}", f"week_{event_type}"
    )


def sender_counts(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count distinct senders per zone, week and month."""
    messages = events.filter(is_type(MESSAGE)).filter("message_from IS NOT NULL")
    totals = with_month_totals(weekly_counts(sender_months(messages, cities)), cities)
    return totals.select("month", "week", "city", "month_user", "week_user")


def compute_zone_statistics(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Compute the mart's counts for every city in every observed period, filling gaps with 0."""
    weekly = materialize(weekly_counts(sender_months(events, cities)))
    calendar = cities.for_each(weekly.select("month", "week").distinct())
    return with_month_totals(calendar.join(weekly, ZONE_WEEK, "left").fillna(0), cities)


def zone_registrations(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count registrations (each user's first geolocated message) per zone, week and month."""
    first_messages = first_sighting(cities.tag(sent_messages(events)))
    weekly = first_messages.groupBy(*period_of(), "city_no").agg(
        F.count("*").alias("week_registrations")
    )
    month_total = F.sum("week_registrations").over(
        Window.partitionBy("month", "city_no")
    )
    return cities.named(weekly).select(
        "month",
        "week",
        "city",
        "week_registrations",
        month_total.alias("month_registrations"),
    )


def deduplicate_events_by_timestamp(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Deduplicate by event type and timestamp across users, keeping the event nearest its city.

    Ties are broken by lowest city id, then lowest sender id, with null senders last.
    """
    sender = F.expr(
        "min(struct(city_key, message_from IS NULL, message_from)).message_from"
    )
    grouped = zone_events(events, cities).groupBy("event_type", "datetime")
    deduplicated = grouped.agg(
        city_no_from_key(F.min("city_key")), sender.alias("message_from")
    )
    return deduplicated.select("*", *period_of())


def count_total_and_deduplicated_events(
    events: DataFrame, cities: CityIndex
) -> DataFrame:
    """Count events per zone, week and type, before and after deduplication.

    The difference is the number of rows ``deduplicate_events_by_timestamp`` would drop. Both counts
    are computed in one pass using grouping sets, one by timestamp and one by city. In either set,
    a group's minimum ``city_key`` identifies its city.
    """
    base_keys = ["event_type", "day"]
    groups = (
        zone_events(events, cities)
        .withColumn("day", day_of())
        .groupingSets(
            [[*base_keys, "datetime"], [*base_keys, "city_no"]],
            *base_keys,
            "datetime",
            "city_no",
        )
        .agg(F.count("*").alias("events"), F.min("city_key").alias("city_key"))
    )
    counts = groups.groupBy(*period_of("day"), city_no_from_key(), "event_type").agg(
        sum_if(F.isnull("datetime"), "events").alias("event_rows"),
        F.count("datetime").alias("instant_rows"),
    )
    return cities.named(counts).select(
        "month", "week", "city", "event_type", "event_rows", "instant_rows"
    )
