"""Predict each user's next city with a personalised Markov chain over their visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemarts.functions.times import day_of
from zonemarts.operators import tracks
from zonemarts.operators.nearest_city import CityIndex
from zonemarts.operators.ranking import top_per_group
from zonemarts.sources.scratch import materialize


def _transition_probabilities(
    user_transitions: DataFrame, cities: CityIndex
) -> DataFrame:
    """Return city-to-city transition probabilities over all users as ``act_no, city_no, chance``.

    Zero-probability transitions to the most visited cities ensure that every city has a successor.
    """
    counts = (
        user_transitions.filter("previous_no IS NOT NULL")
        .groupBy("previous_no", "city_no")
        .count()
    )
    arrivals = cities.numbers().join(
        user_transitions.groupBy("city_no").count(), "city_no", "left"
    )
    top_cities = [
        row.city_no for row in arrivals.orderBy(F.desc("count"), "city_no").take(2)
    ]
    fallback = cities.numbers().select(
        "city_no", F.explode(F.lit(top_cities)), F.lit(0)
    )
    outgoing_total = F.sum("count").over(Window.partitionBy("act_no"))
    return (
        counts.union(fallback)
        .filter("previous_no <> city_no")
        .groupBy(F.col("previous_no").alias("act_no"), "city_no")
        .agg(F.sum("count").alias("count"))
        .select(
            "act_no", "city_no", (F.col("count") / (outgoing_total + 1)).alias("chance")
        )
    )


def next_cities(events: DataFrame, cities: CityIndex, last_day: dt.date) -> DataFrame:
    """Return each user's ``act_city`` as of the UTC day ``last_day`` and predicted ``next_city``.

    Each of the user's visits adds 1 to that city's score, or 2 if it came from their current city.
    The global transition probabilities act as a prior with a total weight of one visit.
    """
    track = tracks.message_track(events.filter(day_of() <= last_day), cities)
    user_transitions = materialize(
        tracks.visits(track)
        .groupBy("user_id", "previous_no", "city_no")
        .agg(F.count("*").alias("visits"), F.max("datetime").alias("latest"))
    )
    current_city = user_transitions.groupBy("user_id").agg(
        F.max_by("city_no", "latest").alias("act_no")
    )
    transitions = materialize(_transition_probabilities(user_transitions, cities))
    top_transitions = top_per_group(
        transitions, ["act_no"], [F.desc("chance"), "city_no"], 1
    )
    history_candidates = (
        user_transitions.join(current_city, "user_id")
        .filter("city_no <> act_no")
        .groupBy("user_id", "act_no", "city_no")
        .agg(F.expr("sum(IF(previous_no = act_no, 2, 1) * visits) AS habit"))
        .join(transitions, ["act_no", "city_no"], "left")
    )
    prior_candidates = current_city.join(
        materialize(top_transitions.drop("rank")), "act_no", "left"
    )
    predictions = (
        history_candidates.unionByName(prior_candidates, allowMissingColumns=True)
        .fillna(0, ["habit", "chance"])
        .groupBy("user_id", "act_no")
        .agg(F.expr("max_by(city_no, struct(habit + chance, -city_no)) AS next_no"))
    )
    with_city_names = cities.named(predictions, act_city="act_no", next_city="next_no")
    return with_city_names.select("user_id", "act_city", "next_city")
