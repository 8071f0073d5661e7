"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

import bisect
import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from tests.compare import collect_rows, select
from zonemarts.analytics import queries
from zonemarts.analytics.estimates import ReachSketchTable
from zonemarts.sources.snapshot import Snapshot


def is_close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(0.05 * (exact if scale is None else scale), 2)


def distinct_values_by_key(rows: list[tuple]) -> dict[tuple, set]:
    """Return the distinct values of the last column, grouped by the other columns."""
    groups = defaultdict(set)
    for *key, value in rows:
        groups[tuple(key)].add(value)
    return groups


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_zone_user_estimates_are_within_tolerance(spark, folder):
    sent_rows = select(folder, "SELECT month, week, city, user_id FROM sent")
    message_counts = Counter(row[:3] for row in sent_rows)
    weekly_users = distinct_values_by_key(sent_rows)
    monthly_users = distinct_values_by_key(
        [(month, city, user) for month, _, city, user in sent_rows]
    )
    rows = collect_rows(queries.zone_users_approx(spark, folder))

    assert sorted((row[:3], row[3]) for row in rows) == sorted(message_counts.items())
    for month, week, city, _, week_user, month_user in rows:
        assert week_user >= 1 and is_close(
            week_user, len(weekly_users[month, week, city])
        )
        assert month_user >= 1 and is_close(month_user, len(monthly_users[month, city]))


def test_rolling_reach_is_within_tolerance(spark, folder):
    activity_rows = select(
        folder, "SELECT date, city, user_id FROM tagged WHERE user_id IS NOT NULL"
    )
    daily_users = distinct_values_by_key(
        activity_rows + [(day, "(all)", user) for day, _, user in activity_rows]
    )
    ((start_date, end_date),) = select(folder, "SELECT min(date), max(date) FROM flat")
    days = [
        start_date + dt.timedelta(days=n)
        for n in range((end_date - start_date).days + 1)
    ]
    cities = [city for (city,) in select(folder, "SELECT city FROM cities")] + ["(all)"]
    rows = collect_rows(queries.rolling_reach_approx(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(itertools.product(days, cities))
    for day, city, reach in rows:
        exact = len(
            set().union(
                *(daily_users[day - dt.timedelta(days=n), city] for n in range(31))
            )
        )
        assert is_close(reach, exact) and (reach == 0) == (exact == 0)


def test_add_days_overwrites_sketches_only_for_given_dates(spark, sample_dir, tmp_path):
    data = Snapshot(spark, sample_dir)
    full_load, incremental_load = (
        ReachSketchTable(spark, f"{tmp_path}/{name}") for name in ("once", "steps")
    )
    full_load.add_days(data.events, data.cities)
    partial_filter = (
        "date < '2022-03-01' OR date < '2022-03-08' AND message_from % 2 = 0"
    )
    incremental_load.add_days(data.events.filter(partial_filter), data.cities)
    incremental_load.add_days(data.events.filter("date >= '2022-03-01'"), data.cities)

    select_exprs = ["date", "city", "hll_sketch_estimate(audience)"]
    expected, actual = (
        collect_rows(sketches.table.read().selectExpr(select_exprs))
        for sketches in (full_load, incremental_load)
    )
    assert expected and sorted(actual) == sorted(expected)


def test_audience_overlap_is_within_tolerance(spark, folder):
    visitors_sql = "SELECT city_id, city, user_id FROM tagged WHERE user_id IS NOT NULL"
    users_by_city = distinct_values_by_key(select(folder, visitors_sql))
    exact = {
        (a[1], b[1]): (
            len(users_by_city[a] | users_by_city[b]),
            len(users_by_city[a] & users_by_city[b]),
        )
        for a, b in itertools.combinations(sorted(users_by_city), 2)
    }
    rows = collect_rows(queries.city_audience_overlap_approx(spark, folder))

    assert sorted(row[:2] for row in rows) == sorted(exact)
    for a, b, union_size, intersection_size in rows:
        exact_union, exact_intersection = exact[a, b]
        assert is_close(union_size, exact_union) and is_close(
            intersection_size, exact_intersection, exact_union
        )
        assert 0 <= intersection_size <= union_size


def test_distance_quantiles_are_within_rank_tolerance(spark, folder):
    sorted_distances_sql = (
        "SELECT city, list_sort(list(distance_km)) FROM tagged GROUP BY city"
    )
    exact = dict(select(folder, sorted_distances_sql))
    rows = collect_rows(queries.city_distance_quantiles(spark, folder))

    assert sorted(row[0] for row in rows) == sorted(exact)
    for city, count, *quantiles, max_km in rows:
        distances = exact[city]
        tolerance = 0.002 * count + 1
        assert (count, max_km) == (len(distances), pytest.approx(distances[-1]))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(distances, value - 1e-6) + 1
            max_rank = bisect.bisect_right(distances, value + 1e-6)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_senders_are_detected_within_error_bounds(spark, folder):
    sent_rows = select(
        folder,
        """SELECT week, message_from FROM flat
           WHERE event_type = 'message' AND message_from NOTNULL AND datetime NOTNULL""",
    )
    exact = Counter(sent_rows)
    weekly_totals = Counter(week for week, _ in sent_rows)
    rows = collect_rows(queries.heavy_senders_approx(spark, folder))

    heavy_hitters = {
        key for key, count in exact.items() if count >= 0.002 * weekly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for week, user, message_count, total in rows:
        assert total == weekly_totals[week] and exact[week, user] >= 0.001 * total
        assert abs(message_count - exact[week, user]) <= 0.001 * total


def test_similar_subscribers_have_high_recall_and_no_false_positives(spark, folder):
    similar_pairs_sql = """
        WITH sizes AS (SELECT user_id, count(*) AS n FROM subscriptions GROUP BY ALL HAVING n >= 3)
        SELECT c.*, shared_channels / (l.n + r.n - shared_channels) AS jaccard FROM co_subscribed c
        JOIN sizes l ON l.user_id = user_left JOIN sizes r ON r.user_id = user_right
        WHERE jaccard >= 0.5"""
    exact = set(select(folder, similar_pairs_sql))
    rows = collect_rows(queries.similar_subscribers_approx(spark, folder))
    false_negatives = exact.difference(rows)

    assert exact and len(set(rows)) == len(rows) and exact.issuperset(rows)
    assert len(false_negatives) <= 0.02 * len(exact) and all(
        jaccard < 1 for *_, jaccard in false_negatives
    )
