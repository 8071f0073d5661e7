"""Social graph operators for subscriptions, messages and contacts, regardless of time or location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.functions.columns import PAIR, canonical_pair
from zonemarts.operators.events import MESSAGE, SUBSCRIPTION, is_type


def subscription_events(events: DataFrame) -> DataFrame:
    """Return subscription events with both ids non-null, renamed to ``user_id, channel_id``."""
    renames = {"subscriber": "user_id", "subscription_channel": "channel_id"}
    subscriptions_df = events.filter(is_type(SUBSCRIPTION)).withColumnsRenamed(renames)
    return subscriptions_df.filter("user_id IS NOT NULL AND channel_id IS NOT NULL")


def subscriptions(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, channel_id`` subscriptions."""
    return subscription_events(events).select("user_id", "channel_id").distinct()


def direct_messages(events: DataFrame) -> DataFrame:
    """Return user-to-user messages, excluding public posts and messages to oneself."""
    return events.filter(is_type(MESSAGE)).filter("message_from <> message_to")


def message_links(events: DataFrame) -> DataFrame:
    """Return the distinct sender-to-recipient edges as ``src, dst``."""
    return (
        direct_messages(events)
        .selectExpr("message_from AS src", "message_to AS dst")
        .distinct()
    )


def messaged_pairs(events: DataFrame) -> DataFrame:
    """Aggregate messages per user pair into counts by direction and first and last timestamps."""
    return (
        direct_messages(events)
        .groupBy(*canonical_pair("message_from", "message_to"))
        .agg(
            F.expr("count_if(message_from > message_to) AS left_to_right"),
            F.expr("count_if(message_from < message_to) AS right_to_left"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )


def never_messaged(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the pairs that have no message in either direction in ``events``."""
    return pairs.join(messaged_pairs(events).select(PAIR), PAIR, "left_anti")


def with_messaged(pairs: DataFrame, events: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean ``output_col``: true if either user messaged the other in ``events``."""
    messaged_df = messaged_pairs(events).selectExpr(*PAIR, f"true AS {output_col}")
    return pairs.join(messaged_df, PAIR, "left").fillna({output_col: False})


def symmetrize_pairs(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each pair in both directions as ``src_col, dst_col``, keeping all other columns."""
    edges_expr = (
        f"inline(array(struct(user_left AS {src_col}, user_right AS {dst_col}),"
        f" struct(user_right AS {src_col}, user_left AS {dst_col})))"
    )
    return pairs.selectExpr(
        edges_expr, *(name for name in pairs.columns if name not in PAIR)
    )


def contacts(events: DataFrame) -> DataFrame:
    """Return bidirectional ``src, dst`` edges between users who have each messaged the other."""
    mutual_pairs = messaged_pairs(events).filter(
        "left_to_right > 0 AND right_to_left > 0"
    )
    return symmetrize_pairs(mutual_pairs.select(PAIR), "src", "dst")
