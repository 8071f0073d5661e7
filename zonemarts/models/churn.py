"""Churn prediction for recently active users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.models.classifier import fit_probability
from zonemarts.operators.events import key_by_user, filter_partitions_until
from zonemarts.sources.event_log import DateWindow
from zonemarts.sources.scratch import materialize

_FEATURES = {
    "frequency": "log1p(active_days)",
    "last_week": "log1p(recent_days)",
    "silence": "log1p(idle_days)",
    "tenure": "log1p(age_days)",
    "loyalty": "all_days / (age_days + 7)",
    # Expected active days during the idle period, at the user's own activity rate.
    "missed": "log1p(idle_days * active_days / (span + 7))",
}


def _build_user_features(user_days: DataFrame, window: DateWindow) -> DataFrame:
    """Build features for users active in the window; ``outcome`` is true if inactive after it."""
    date_in_window = F.when(window.holds(), F.col("date"))
    activity = user_days.groupBy("user_id").agg(
        F.count(date_in_window).alias("active_days"),
        F.max(date_in_window).alias("last_date"),
        F.count_if(DateWindow(window.last_day, 7).holds()).alias("recent_days"),
        F.datediff(F.max(date_in_window), F.min(date_in_window)).alias("span"),
        F.datediff(F.lit(window.last_day), F.max(date_in_window)).alias("idle_days"),
        F.datediff(F.lit(window.last_day), F.min("date")).alias("age_days"),
        F.count_if(F.col("date") <= window.last_day).alias("all_days"),
        (F.max("date") <= window.last_day).alias("outcome"),
    )
    features = {name: F.expr(formula) for name, formula in _FEATURES.items()}
    return activity.filter("active_days > 0").withColumns(features)


def churn_scores(
    events: DataFrame, cutoff: dt.date, depth: int = 31, horizon_days: int = 14
) -> DataFrame:
    """Predict the churn probability of each user active in the ``depth`` days up to ``cutoff``.

    The model is trained on the same window shifted back by ``horizon_days``, so its labels are known
    by the cutoff. All partitions up to the cutoff are read, and none after.
    """
    user_days = materialize(
        key_by_user(filter_partitions_until(events, cutoff))
        .select("user_id", "date")
        .distinct()
    )
    examples = _build_user_features(
        user_days, DateWindow(cutoff - dt.timedelta(days=horizon_days), depth)
    )
    score = fit_probability(examples, list(_FEATURES)).alias("churn_score")
    users = _build_user_features(user_days, DateWindow(cutoff, depth))
    return users.select("user_id", "active_days", "last_date", score)
