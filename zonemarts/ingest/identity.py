"""Deduplication keys for events, which have no unique id.

Two rows are duplicates if the six event fields, the type and the position match. Null equals null,
NaN equals NaN, and a null ``event`` equals a struct of six nulls. The partition date is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.operators import joins
from zonemarts.operators.key_filter import KeyBloomFilter
from zonemarts.sources.schemas import EVENT_FIELDS
from zonemarts.sources.scratch import materialize_and_count

OUTER_FIELDS = ["event_type", "lat", "lon"]


def event_key() -> Column:
    """Build the deduplication ``key``, with the message body as a SHA-256 digest."""
    fields = [F.col(f"event.{name}") for name in EVENT_FIELDS if name != "message"]
    body_digest = F.unhex(F.sha2("event.message", 256)).alias("body")
    return F.struct(*fields, body_digest, *OUTER_FIELDS).alias("key")


def event_hash() -> Column:
    """Build an event ``hash`` that excludes the message body. Collisions are rare but possible."""
    fields = [f"event.{name}" for name in EVENT_FIELDS if name != "message"]
    return F.xxhash64(*fields, *OUTER_FIELDS).alias("hash")


def filter_by_event_hash(log: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return ``key, date`` for log rows whose ``event_hash`` is in the distinct ``hashes``.

    A small hash set is broadcast, so the log isn't shuffled and only matching bodies are hashed.
    Otherwise a Bloom filter prefilters the log, so only likely matches are hashed and shuffled.
    """
    hashes, hash_count = materialize_and_count(hashes)
    if hash_count <= joins.BROADCAST_ROWS:
        matches = log.select("*", event_hash()).join(
            F.broadcast(hashes), "hash", "left_semi"
        )
        return matches.select(event_key(), "date")
    flagged = KeyBloomFilter(hashes, hash_count).mark(
        log.select("*", event_hash()), "hash", "is_likely"
    )
    candidates = flagged.filter("is_likely").select(event_key(), "date", "hash")
    # Use an inner join: Spark would push a semi join below the digest and shuffle the full bodies.
    return candidates.join(hashes, "hash").drop("hash")


def find_new_deliveries(
    deliveries: DataFrame, log: DataFrame, per_day: bool = False
) -> DataFrame:
    """Return deliveries not already in the log, keeping the lowest ``delivery_id`` per event.

    With ``per_day``, the partition date is part of the deduplication key.
    """
    date_cols = ["date"] if per_day else []
    existing_keys = filter_by_event_hash(
        log, deliveries.select(event_hash()).distinct()
    ).select("key", *date_cols)
    new_delivery_ids = (
        deliveries.select(event_key(), *date_cols, "delivery_id")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("key", *date_cols)
        .agg(
            F.expr(
                "IF(bool_or(delivery_id IS NULL), NULL, min(delivery_id)) AS delivery_id"
            )
        )
    )
    return deliveries.join(new_delivery_ids, "delivery_id", "left_semi")
