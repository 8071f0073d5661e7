"""Link prediction: score recommended pairs by how likely they are to start messaging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.functions.columns import PAIR
from zonemarts.models.classifier import fit_probability
from zonemarts.operators import social
from zonemarts.operators.events import filter_partitions_after, filter_partitions_until
from zonemarts.operators.friends import (
    recommended_pairs,
    materialize_points_and_subscriptions,
)
from zonemarts.operators.item_sets import ItemSets
from zonemarts.sources.scratch import materialize

_FEATURES = {
    "interests": "log(shared_channels)",
    "likeness": "shared_channels / (left_channels + right_channels - shared_channels)",
    "acquaintances": "log1p(common_contacts)",
    "distance": "min_km",
}


def _build_pair_features(events: DataFrame) -> DataFrame:
    _, subscriptions = evidence = materialize_points_and_subscriptions(events)
    pairs, contacts, channel_counts = run_in_parallel(
        events.sparkSession,
        lambda: recommended_pairs(events, evidence=evidence),
        lambda: ItemSets(social.contacts(events)),
        lambda: materialize(subscriptions.groupBy("user_id").count()),
    )
    return (
        contacts.with_shared(pairs, "common_contacts")
        .join(channel_counts.toDF("user_left", "left_channels"), "user_left")
        .join(channel_counts.toDF("user_right", "right_channels"), "user_right")
        .withColumns({name: F.expr(formula) for name, formula in _FEATURES.items()})
    )


def contact_scores(
    events: DataFrame, cutoff: dt.date, horizon_days: int = 14
) -> DataFrame:
    """Score the pairs recommended as of ``cutoff`` by their probability of exchanging a message.

    The model is trained on the pairs recommended ``horizon_days`` earlier, labelled by whether they
    had exchanged a message by the cutoff. Partitions after the cutoff are not read.
    """
    history = filter_partitions_until(events, cutoff)
    train_cutoff = cutoff - dt.timedelta(days=horizon_days)

    def train_model() -> Column:
        features = _build_pair_features(filter_partitions_until(history, train_cutoff))
        examples = social.with_messaged(
            features, filter_partitions_after(history, train_cutoff), "outcome"
        )
        return fit_probability(examples, list(_FEATURES))

    score, pairs = run_in_parallel(
        events.sparkSession, train_model, lambda: _build_pair_features(history)
    )
    return pairs.select(*PAIR, score.alias("score"))
