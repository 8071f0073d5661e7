"""Audience activity, growth and retention metrics by city.

Events are first aggregated to one row per user and day or week, so per-user window partitions are
bounded by the date range rather than by the user's event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.columns import sum_if
from zonemarts.functions.times import day_of, local_time, week_of
from zonemarts.operators import stays, tracks
from zonemarts.operators.events import (
    count_by_type,
    partition_date_range,
    sent_messages,
)
from zonemarts.operators.nearest_city import CityIndex, city_no_from_key
from zonemarts.operators.ranking import top_per_group
from zonemarts.operators.social import direct_messages, subscription_events
from zonemarts.operators.timeline import Slicing, as_of_join
from zonemarts.plans.zone_statistics import zone_events
from zonemarts.sources.scratch import materialize

UNKNOWN_CITY = "(unknown)"


def rolling_active_users(
    events: DataFrame, cities: CityIndex, spans: Sequence[int] = (1, 7, 31)
) -> DataFrame:
    """Count exact distinct senders per city and day over trailing windows of ``spans`` days.

    Each user is counted once, through their most recent active day. Active days are grouped by how
    long they remain the most recent, so only the group counts, rather than per-user rows, are
    exploded over the following days.
    """
    max_span = max(spans)
    user_days = cities.tag(sent_messages(events)).select(
        "city_no", "user_id", day_of().alias("day")
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("city_no", "user_id").orderBy("day")
    )
    counts = (
        user_days.distinct()
        .withColumn(
            "lasts", F.least(F.datediff(next_active_day, "day"), F.lit(max_span))
        )
        .groupBy("city_no", "day", "lasts")
        .count()
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .groupBy("city_no", F.date_add("day", "age").alias("day"))
        .agg(
            *(
                sum_if(F.col("age") < days, "count").alias(f"users_{days}d")
                for days in spans
            )
        )
    )
    date_spine = cities.for_each(partition_date_range(events, "day"))
    filled = date_spine.join(counts, ["city_no", "day"], "left").fillna(0)
    return cities.named(filled).select(
        "city", "day", *(f"users_{days}d" for days in spans)
    )


def audience_growth(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count active, new, retained, returning and churned senders per city and week."""
    user_weeks = cities.tag(sent_messages(events)).select(
        "city_no", "user_id", week_of().alias("week")
    )
    previous_active_week = F.lag("week").over(
        Window.partitionBy("city_no", "user_id").orderBy("week")
    )
    weekly_counts = materialize(
        user_weeks.distinct()
        .withColumn("pause", F.datediff("week", previous_active_week))
        .groupBy("city_no", "week")
        .agg(
            F.expr("count(*) AS active_users"),
            F.expr("count_if(pause IS NULL) AS new_users"),
            F.expr("count_if(pause = 7) AS retained_users"),
            F.expr("count_if(pause > 7) AS returning_users"),
        )
    )
    previous_counts = weekly_counts.selectExpr(
        "city_no", "date_add(week, 7) AS week", "active_users AS last_week"
    )
    previous_counts = previous_counts.filter(
        F.col("week") <= weekly_counts.select(F.max("week")).scalar()
    )
    joined = cities.named(
        weekly_counts.join(previous_counts, ["city_no", "week"], "full").fillna(0)
    )
    return joined.selectExpr(
        "city", *weekly_counts.columns[1:], "last_week - retained_users AS lost_users"
    )


def cohort_retention(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Compute weekly retention for cohorts defined by the city and week of a user's first message.

    A later message from any city counts towards retention.
    """
    user_weeks = (
        cities.tag(sent_messages(events))
        .groupBy("user_id", week_of().alias("week"))
        .agg(F.min(F.struct("datetime", "city_key")).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
        .select(
            city_no_from_key("first.city_key"),
            week_of("first.datetime").alias("cohort_week"),
            "week",
        )
    )
    week_offset = F.expr("int(datediff(week, cohort_week) DIV 7) AS week_offset")
    counts = user_weeks.groupBy("city_no", "cohort_week", week_offset).count()
    # Every cohort member is active in the first week, so the maximum count is the cohort size.
    cohort_size = F.max("count").over(Window.partitionBy("city_no", "cohort_week"))
    return cities.named(counts.withColumn("cohort_users", cohort_size)).selectExpr(
        "city",
        "cohort_week",
        "week_offset",
        "cohort_users",
        "count AS active_users",
        "count / cohort_users AS retention",
    )


def local_hour_activity(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count events per city, local weekday (Monday is 1) and hour, with share of the city total."""
    events_with_tz = cities.describe(zone_events(events, cities), timezone="timezone")
    time_bucket = [
        F.expr("weekday(local) + 1 AS local_weekday"),
        F.expr("hour(local) AS local_hour"),
    ]
    counts = (
        events_with_tz.withColumn("local", local_time("datetime"))
        .groupBy("city_no", *time_bucket)
        .agg(*count_by_type(), F.count("*").alias("events"))
    )
    share = F.col("events") / F.sum("events").over(Window.partitionBy("city_no"))
    return cities.named(counts.withColumn("share", share)).select(
        "city",
        "local_weekday",
        "local_hour",
        "messages",
        "reactions",
        "subscriptions",
        "share",
    )


def residents_and_visitors(
    events: DataFrame, cities: CityIndex, home_days: int = stays.HOME_DAYS
) -> DataFrame:
    """Count monthly senders per city as residents, visitors or users with no known home city."""
    calendars = stays.build_calendars(tracks.message_track(events, cities))
    counts = (
        stays.with_home(calendars, home_days)
        .select("home_no", F.inline(stays.city_months()))
        .groupBy("month", "city_no")
        .agg(
            F.expr("count_if(home_no = city_no) AS residents"),
            F.expr("count_if(home_no <> city_no) AS visitors"),
            F.expr("count_if(home_no IS NULL) AS no_home"),
        )
    )
    return cities.named(counts).select(
        "month", "city", "residents", "visitors", "no_home"
    )


def top_channels(events: DataFrame, cities: CityIndex, count: int = 10) -> DataFrame:
    """Return each city's top ``count`` channels by subscribers acquired there.

    ``local_share`` is the city's share of the channel's total subscribers.
    """
    # A user counts in every city they subscribed from, but only once in the channel total.
    per_city = (
        cities.tag(subscription_events(events))
        .groupBy("channel_id", "user_id")
        .agg(F.collect_set("city_no").alias("cities"))
        .selectExpr("channel_id", "posexplode(cities) AS (position, city_no)")
        .groupBy("channel_id", "city_no")
        .agg(
            F.expr("count(*) AS subscribers"), F.expr("count_if(position = 0) AS once")
        )
    )
    share = F.col("subscribers") / F.sum("once").over(Window.partitionBy("channel_id"))
    sort_keys = [F.desc("subscribers"), "channel_id"]
    ranked = top_per_group(
        per_city.withColumn("local_share", share),
        ["city_no"],
        sort_keys,
        count,
        "channel_rank",
    )
    return cities.named(ranked).select(
        "city", "channel_rank", "channel_id", "subscribers", "local_share"
    )


def message_flows(events: DataFrame, cities: CityIndex) -> DataFrame:
    """Count direct messages and senders by origin city and the recipient's last known city."""
    participants_expr = "explode(array(message_from, message_to)) AS user_id"
    slicing = Slicing.plan(events.selectExpr(participants_expr, "datetime"))
    messages = cities.tag(sent_messages(direct_messages(events))).selectExpr(
        "message_to AS user_id", "datetime", "user_id AS sender", "city_no AS from_no"
    )
    # Time slicing cannot split a single timestamp, so pre-aggregate duplicates before the shuffle.
    if slicing.has_bursts:
        messages = messages.groupBy(messages.columns).count()
    else:
        messages = messages.withColumn("count", F.lit(1))
    visits = tracks.visits(
        tracks.sliced_track(tracks.message_sightings(events, cities), slicing)
    )
    flows = (
        as_of_join(
            messages, visits.select("user_id", "datetime", "city_no"), "seen", slicing
        )
        .groupBy("from_no", F.col("seen.city_no").alias("to_no"))
        .agg(
            F.sum("count").alias("messages"),
            F.count_distinct("sender").alias("senders"),
        )
    )
    return (
        cities.named(flows, from_city="from_no", to_city="to_no")
        .fillna({"to_city": UNKNOWN_CITY})
        .select("from_city", "to_city", "messages", "senders")
    )
