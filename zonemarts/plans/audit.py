"""Data quality checks that validate a published run and reconcile it with the log before use.

The checks catch problems that the mart jobs cannot detect: a directory that was written twice or
partially copied, or rows added to the log after the run. No check recomputes a mart.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import PAIR
from zonemarts.functions.times import period_of
from zonemarts.operators.events import (
    MESSAGE,
    is_type,
    filter_located,
    filter_timestamped,
)
from zonemarts.operators.social import with_messaged
from zonemarts.plans.publishing import (
    FRIEND_RECOMMENDATIONS,
    USER_LOCATIONS,
    ZONE_STATISTICS,
)


def _count_violations(mart_name: str, df: DataFrame, **predicates: str) -> DataFrame:
    """Return one row per rule, counting the rows checked and those matching its violation predicate."""
    counts = ", ".join(
        f"'{rule}', count_if({predicate})" for rule, predicate in predicates.items()
    )
    return (
        df.selectExpr("count(*) AS checked", f"map({counts}) AS faults")
        .selectExpr("checked", "explode(faults) AS (rule, violations)")
        .selectExpr(f"'{mart_name}' AS mart", "rule", "checked", "violations")
    )


def _audit_users(users: DataFrame, messages: DataFrame) -> DataFrame:
    matches_route = """
        travel_count = size(travel_array) AND act_city = try_element_at(travel_array, -1)
        AND (home_city IS NULL OR array_contains(travel_array, home_city))
    """
    user_stats = users.groupBy("user_id").agg(
        F.expr("count(*) AS copies"),
        F.expr(f"bool_and(({matches_route}) IS TRUE) AS fits_route"),
    )
    senders = (
        messages.selectExpr("message_from AS user_id", "true AS wrote")
        .dropna()
        .distinct()
    )
    return _count_violations(
        USER_LOCATIONS.name,
        user_stats.join(senders, "user_id", "full"),
        one_row_per_key="copies > 1",
        agrees_with_log="copies IS NULL OR wrote IS NULL",
        agrees_with_itself="NOT fits_route",
    )


def _audit_zones(zones: DataFrame, messages: DataFrame) -> DataFrame:
    has_consistent_counts = """
        week_user <= least(week_message, month_user)
        AND greatest(week_message, month_user) <= month_message
    """
    weekly_stats = zones.groupBy("month", "week").agg(
        F.expr("count(*) - count(DISTINCT city) AS surplus"),
        F.expr("sum(week_message) AS messages"),
        F.expr(f"bool_and(({has_consistent_counts}) IS TRUE) AS is_ordered"),
    )
    return _count_violations(
        ZONE_STATISTICS.name,
        weekly_stats.join(
            messages.groupBy(period_of()).count(), ["month", "week"], "full"
        ),
        one_row_per_key="surplus > 0",
        agrees_with_log="messages IS DISTINCT FROM count",
        agrees_with_itself="NOT is_ordered",
    )


def _audit_friends(friends: DataFrame, events: DataFrame) -> DataFrame:
    return _count_violations(
        FRIEND_RECOMMENDATIONS.name,
        with_messaged(friends.groupBy(PAIR).count(), events, "wrote"),
        one_row_per_key="count > 1",
        agrees_with_log="wrote",
        agrees_with_itself="(user_left > user_right) IS NOT TRUE",
    )


def audit_marts(events: DataFrame, out_path: str, run_date: dt.date) -> DataFrame:
    """Audit a run against the events in its window and return ``mart, rule, checked, violations``.

    Counts are of users in the user mart, (month, week) periods in the zone mart, and user pairs in
    the friend mart.
    """
    spark = events.sparkSession
    messages = filter_located(filter_timestamped(events)).filter(is_type(MESSAGE))
    results = (
        _audit_users(USER_LOCATIONS.read(spark, out_path, run_date), messages),
        _audit_zones(ZONE_STATISTICS.read(spark, out_path, run_date), messages),
        _audit_friends(FRIEND_RECOMMENDATIONS.read(spark, out_path, run_date), events),
    )
    return reduce(DataFrame.union, results)
