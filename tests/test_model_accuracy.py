"""Model accuracy tests. Predictions are evaluated on holdout data from after the run date."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.build import timestamp_at, message
from tests.compare import assert_rows, collect_rows, select
from zonemarts.definitions_sql import HISTORY_FILTER, MARCH_FILTER
from zonemarts.functions.geo import EARTH_RADIUS_KM, position_to_vector
from zonemarts.models import queries
from zonemarts.models.churn import churn_scores
from zonemarts.sources.snapshot import RUN_DATE

HOLDOUT_FILTER = f"NOT {HISTORY_FILTER}"


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_link_prediction_meets_auc_threshold(spark, large_sample_dir):
    predictions = collect_rows(queries.friend_link_prediction(spark, large_sample_dir))
    pairs = [row[:2] for row in predictions]
    scores = [row[2] for row in predictions]
    candidate_pairs = select(
        large_sample_dir,
        "SELECT user_left, user_right FROM recommended",
        HISTORY_FILTER,
    )
    holdout_pairs = set(select(large_sample_dir, "FROM messaged", HOLDOUT_FILTER))

    assert sorted(pairs) == sorted(candidate_pairs)
    assert all(0 <= score <= 1 for score in scores)
    assert area_under_roc(scores, [pair in holdout_pairs for pair in pairs]) >= 0.7


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, large_sample_dir):
    predictions_df = queries.user_churn_prediction(spark, large_sample_dir)
    activity_sql = """SELECT user_id, count(DISTINCT date), max(date) FROM flat
                  WHERE user_id IS NOT NULL GROUP BY user_id"""
    churn_window_filter = "date BETWEEN DATE '2022-04-01' AND DATE '2022-04-14'"
    retained_users = {
        user
        for (user,) in select(
            large_sample_dir, "SELECT user_id FROM flat", churn_window_filter
        )
    }
    users, scores = zip(*collect_rows(predictions_df.select("user_id", "churn_score")))
    churn_labels = [user not in retained_users for user in users]

    assert_rows(
        predictions_df.drop("churn_score"),
        select(large_sample_dir, activity_sql, MARCH_FILTER),
    )
    assert area_under_roc(scores, churn_labels) >= 0.8
    assert np.mean(scores) == pytest.approx(np.mean(churn_labels), abs=0.05)


def test_churn_distinguishes_tenured_from_new_users_with_same_recent_activity(snapshot):
    tenured_users = range(0, 20)
    new_users = range(20, 40)
    log = [message(user, timestamp_at(10)) for user in (*tenured_users, *new_users)]
    log += [
        message(user, timestamp_at(day_number))
        for user in tenured_users
        for day_number in (-60, 25)
    ]
    log += [
        message(100, timestamp_at(-60)),
        message(100, timestamp_at(24)),
        message(101, timestamp_at(24)),
    ]
    scores = dict(
        collect_rows(
            churn_scores(snapshot(log).events, RUN_DATE)["user_id", "churn_score"]
        )
    )
    assert scores[100] < 0.3 and scores[101] > 0.7


def test_channel_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    channels_by_user = defaultdict(set)
    recommendations_by_user = defaultdict(list)
    for user, channel in select(large_sample_dir, "FROM subscriptions", HISTORY_FILTER):
        channels_by_user[user].add(channel)
    for user, *recommendation in collect_rows(
        queries.channel_recommendations(spark, large_sample_dir)
    ):
        recommendations_by_user[user].append(recommendation)
    subscriber_counts = Counter(
        channel for channels in channels_by_user.values() for channel in channels
    )
    popularity_ranking = sorted(
        subscriber_counts, key=lambda channel: (-subscriber_counts[channel], channel)
    )
    holdout_subscriptions = set(
        select(large_sample_dir, "FROM subscriptions", HOLDOUT_FILTER)
    )

    assert recommendations_by_user.keys() == channels_by_user.keys()
    hits = baseline_hits = 0
    for user, rows in recommendations_by_user.items():
        ranks, channels, scores = zip(*sorted(rows))
        assert ranks == (1, 2, 3, 4, 5)
        assert list(scores) == sorted(scores, reverse=True)
        assert len((subscriber_counts.keys() & channels) - channels_by_user[user]) == 5
        hits += any((user, channel) in holdout_subscriptions for channel in channels)
        baseline_channels = [
            channel
            for channel in popularity_ranking
            if channel not in channels_by_user[user]
        ][:5]
        baseline_hits += any(
            (user, channel) in holdout_subscriptions for channel in baseline_channels
        )
    assert hits >= 2 * baseline_hits


def test_next_city_prediction_beats_popularity_baseline(spark, large_sample_dir):
    training_filter = "event.datetime < TIMESTAMP '2022-04-01'"
    current_city_by_user = dict(
        select(
            large_sample_dir, "SELECT user_id, city FROM last_messages", training_filter
        )
    )
    popularity_sql = (
        "SELECT -count(DISTINCT user_id), city_id, city FROM track GROUP BY ALL"
    )
    popularity_ranking = [
        city
        for *_, city in sorted(
            select(large_sample_dir, popularity_sql, training_filter)
        )
    ]
    next_city_by_user = {}
    holdout_rows = select(
        large_sample_dir,
        "SELECT datetime, user_id, city FROM track",
        f"NOT {training_filter}",
    )
    for _, user, city in sorted(holdout_rows):
        if current_city_by_user.get(user, city) != city:
            next_city_by_user.setdefault(user, city)
    rows = collect_rows(queries.next_city_prediction(spark, large_sample_dir))

    assert sorted(row[:2] for row in rows) == sorted(current_city_by_user.items())
    assert all(
        predicted_city not in (None, act_city) for _, act_city, predicted_city in rows
    )
    hits = sum(
        next_city_by_user.get(user) == predicted_city
        for user, _, predicted_city in rows
    )
    baseline_hits = sum(
        city == popularity_ranking[popularity_ranking[0] == current_city_by_user[user]]
        for user, city in next_city_by_user.items()
    )
    assert hits >= 1.5 * baseline_hits


@pytest.mark.parametrize("snapshot", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    actual = Counter(
        select(folder, "SELECT city, date FROM tagged WHERE event_type = 'message'")
    )
    cities = {city for city, day in actual if day <= RUN_DATE}
    forecast_dates = [RUN_DATE + dt.timedelta(days=horizon) for horizon in range(1, 15)]
    rows = collect_rows(queries.zone_message_forecast(spark, folder))

    def get_baseline_date(day: dt.date) -> dt.date:
        return (
            day if day <= RUN_DATE else get_baseline_date(day - dt.timedelta(weeks=1))
        )

    assert sorted(row[:2] for row in rows) == sorted(
        (city, d) for city in cities for d in forecast_dates
    )
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    total_abs_error = sum(
        abs(forecast - actual[city, day]) for city, day, forecast in rows
    )
    assert total_abs_error < sum(
        abs(actual[city, get_baseline_date(d)] - actual[city, d]) for city, d, _ in rows
    )


def test_learned_centres_converge_and_beat_reference_centres(spark, sample_dir):
    def to_unit_vectors(positions):
        return np.array([position_to_vector(*position) for position in positions])

    def compute_chord_distances(centres):
        return np.linalg.norm(points[:, None] - centres[None], axis=2)

    points = to_unit_vectors(select(sample_dir, "SELECT lat, lon FROM located"))
    reference_centres = to_unit_vectors(
        select(sample_dir, "SELECT lat, lon FROM city_list")
    )
    zones = sorted(collect_rows(queries.learned_zone_centres(spark, sample_dir)))
    learned_centres = to_unit_vectors(zone[1:3] for zone in zones)
    distances_km = (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.minimum(compute_chord_distances(learned_centres) / 2, 1))
    )
    assignments = distances_km.round(6).argmin(axis=1)
    cluster_sums = np.array(
        [points[assignments == zone].sum(axis=0) for zone in set(assignments)]
    )
    updated_centres = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    reference_cost, learned_cost, updated_cost = (
        (compute_chord_distances(centres).min(axis=1) ** 2).sum()
        for centres in (reference_centres, learned_centres, updated_centres)
    )

    assert [zone[0] for zone in zones] == list(range(1, len(reference_centres) + 1))
    assert 0.99 * learned_cost <= updated_cost and learned_cost < reference_cost
    for index, (*_, event_rows, mean_km) in enumerate(zones):
        cluster_distances = distances_km[assignments == index, index]
        assert (event_rows, mean_km) == (
            len(cluster_distances),
            pytest.approx(cluster_distances.mean()) if len(cluster_distances) else None,
        )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    segments_df = queries.audience_segments(spark, sample_dir)
    profiles_sql = """
        SELECT user_id, count(*) FILTER (event_type = 'message'),
               count(*) FILTER (event_type = 'subscription'), count(DISTINCT date),
               count(DISTINCT message_to) FILTER (event_type = 'message'), count(DISTINCT city)
        FROM flat LEFT JOIN (SELECT row_id, city FROM tagged) USING (row_id)
        WHERE user_id IS NOT NULL GROUP BY user_id"""
    segments_pdf = segments_df.toArrow().to_pandas().drop(columns="user_id")
    log_features = np.log1p(segments_pdf.drop(columns="segment"))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")

    assert_rows(segments_df.drop("segment"), select(sample_dir, profiles_sql))
    assert set(segments_pdf.segment) == {1, 2, 3, 4, 5, 6}
    assert (residuals**2).sum().sum() <= 0.4 * (scaled_features**2).sum().sum()
