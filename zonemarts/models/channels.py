"""Channel recommendations using item-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.concurrency import run_in_parallel
from zonemarts.operators.joins import broadcast_if_small
from zonemarts.operators.ranking import number_rows, top_per_group
from zonemarts.operators.similarity import related_items
from zonemarts.operators.social import subscriptions
from zonemarts.sources.scratch import materialize, materialize_all

# Pseudo-count added to subscriber counts so that small channels' overlaps aren't overweighted.
_SHRINKAGE = 5
# Channels with equal subscriber counts are split into this many blocks for row numbering.
_TIE_BLOCKS = 256


def _score_by_similarity(subscribed: DataFrame, neighbours: int) -> DataFrame:
    similarities = related_items(subscribed, neighbours).selectExpr(
        "item AS channel_id", "other", f"shared / (size + {_SHRINKAGE}) AS score"
    )
    candidates = subscribed.join(materialize(similarities), "channel_id")
    return candidates.selectExpr("user_id", "other AS channel_id", "score")


def _score_by_popularity(subscribed: DataFrame, count: int) -> DataFrame:
    """Score enough of the most popular channels to give each user ``count`` new candidates."""
    channel_counts, user_counts = materialize_all(
        subscribed.groupBy("channel_id").count(), subscribed.groupBy("user_id").count()
    )
    total, max_per_user = user_counts.agg(F.sum("count"), F.max("count")).first()
    max_rank = (max_per_user or 0) + count
    block_keys = [-F.col("count"), F.pmod("channel_id", _TIE_BLOCKS)]
    top_channels = number_rows(
        channel_counts, block_keys, ["channel_id"], "place"
    ).filter(f"place <= {max_rank}")
    return (
        user_counts.selectExpr(
            "user_id", f"explode(sequence(1, int(count) + {count})) AS place"
        )
        .join(broadcast_if_small(top_channels, max_rank), "place")
        .selectExpr("user_id", "channel_id", f"count / {total or 1} AS score")
    )


def suggest_channels(
    events: DataFrame, count: int = 5, neighbours: int = 10
) -> DataFrame:
    """Return each subscriber's top ``count`` channels that they don't yet follow, with a ``score``.

    The model keeps each channel's ``neighbours`` most similar channels, weighted by the fraction of
    its subscribers who also follow them. A user's score for a channel sums those weights over their
    subscriptions. Popular channels are also included as candidates, so that every list is full.
    The full user-channel cross join is never computed.
    """
    subscribed = materialize(subscriptions(events))
    by_similarity, by_popularity = run_in_parallel(
        events.sparkSession,
        lambda: _score_by_similarity(subscribed, neighbours),
        lambda: _score_by_popularity(subscribed, count),
    )
    scored = (
        by_similarity.union(by_popularity)
        .groupBy(subscribed.columns)
        .agg(F.sum("score").alias("score"))
    )
    candidates = scored.join(subscribed, subscribed.columns, "left_anti")
    order = [F.desc("score"), "channel_id"]
    ranked = top_per_group(candidates, ["user_id"], order, count, "suggestion_rank")
    return ranked.select("user_id", "suggestion_rank", "channel_id", "score")
