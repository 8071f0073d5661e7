"""Tests that queries with a SQL equivalent match their reference SQL."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_matches_sql
from tests.odd_snapshot import SKEWED_USER_ID
from zonemarts.operators import nearest_city
from zonemarts.operators.timeline import Slicing


def _collect_queries_with_sql() -> dict[str, tuple]:
    queries_with_sql = {}
    for package in ("plans", "ingest", "analytics", "streaming"):
        query_module = importlib.import_module(f"zonemarts.{package}.queries")
        sql_module = importlib.import_module(f"zonemarts.{package}.queries_sql")
        for name, query in vars(query_module).items():
            if (
                not name.startswith("_")
                and callable(query)
                and hasattr(sql_module, name.upper())
            ):
                queries_with_sql[name] = (query, getattr(sql_module, name.upper()))
    return queries_with_sql


QUERIES_WITH_SQL = _collect_queries_with_sql()

MARTS = ["user_locations_mart", "zone_statistics_mart", "friend_recommendations_mart"]

# Queries with a separate code path for hot keys, dense locations or large sets.
SKEW_SENSITIVE = [
    "pairs_within_km",
    "top_friend_recommendations",
    "nearby_encounters",
    "nearest_users",
    "nearest_place",
    "recommendation_backtest",
    "co_subscribed_pairs",
    "related_channels",
    "user_mobility_range",
    "event_log_dedup",
    "city_from_contacts",
    "place_footfall_mart",
    "stream_friend_recommendations",
]

# Queries over per-user timelines, which are sliced for skewed users.
SLICED = [
    "user_locations",
    "user_city_history_merge",
    "trips_from_base_city",
    "top_travel_routes",
    "impossible_travel",
    "fill_missing_city",
    "intercity_message_flows",
    "place_footfall_mart",
]

# Representative queries for each kind of city lookup.
CITY_LOOKUPS = [
    "nearest_city",
    "event_city_distance",
    "user_locations",
    "city_radius_audience",
]


def assert_query_matches_sql(spark, name: str, snapshot_dir: str) -> None:
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, snapshot_dir), sql, snapshot_dir)


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_matches_sql_with_hot_keys(spark, odd_dir, everything_is_hot, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("has_bursts", [False, True])
@pytest.mark.parametrize("name", SLICED)
def test_matches_sql_with_sliced_timelines(
    spark, odd_dir, monkeypatch, name, has_bursts
):
    monkeypatch.setattr(
        Slicing, "plan", lambda _: Slicing((SKEWED_USER_ID, 3, 4), has_bursts)
    )
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", CITY_LOOKUPS)
def test_matches_sql_with_city_list_too_long_to_inline(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(nearest_city, "INLINE_CITIES", 2)
    assert_query_matches_sql(spark, name, odd_dir)
