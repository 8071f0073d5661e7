"""Fingerprint the shingle sets of a corpus and find near-duplicate candidates.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.llm.batches import (
    EncodedWords,
    replace_column,
    run_starts,
    slice_batches,
)
from zonemarts.llm.frames import materialize_lookup

# Target number of shingles in memory per task, both when bucketing and when counting a bucket.
BLOCK_SHINGLES = 2_000_000
MIN_BUCKETS = 64
BANDS = 16

# Sentinel owner for a shingle that occurs in more than one set.
_MULTIPLE_OWNERS = 0
_BUCKET_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shingles": pa.binary(),
        "owners": pa.binary(),
        "runs": pa.binary(),
    }
)


def fingerprint_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the ``set_key`` and ``size`` of its shingle set."""

    def compute_fingerprints(batch: pa.Array) -> list[list[int]]:
        sets = _sets(batch, width)
        return [list(map(_set_key, sets)), list(map(len, sets))]

    return replace_column(
        texts, "text", compute_fingerprints, "set_key long, size long"
    )


def find_candidate_sets(
    texts: DataFrame, fingerprints: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return ``set_key, size, n_private, shingles, bands`` for each distinct candidate set.

    A shingle is private if it occurs in only one set. A set with fewer than ``min_percent`` percent
    non-private shingles cannot be similar to any other and is dropped, which prunes most of a
    corpus. ``texts`` has ``doc_key, text``, and ``fingerprints`` is its ``fingerprint_sets`` output.
    Similar sets are likely to match on one of their LSH ``bands``, which are pairs of MinHash values.
    """
    distinct_sets = (
        fingerprints.filter("size > 0")
        .groupBy("set_key", "size")
        .agg(F.expr("min(doc_key) doc_key"))
    )
    n_shingles = fingerprints.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(math.ceil(n_shingles / BLOCK_SHINGLES), MIN_BUCKETS)
    candidates = (
        distinct_sets.join(
            _count_private_shingles(texts, width, n_buckets), "set_key", "left"
        )
        .fillna({"n_private": 0})
        .filter(f"100 * (size - n_private) >= {min_percent} * size")
    )
    hash_offsets = (
        np.arange(2 * BANDS, dtype=np.uint64) * np.uint64(2**63 // BANDS)
    ).view(np.int64)

    def compute_shingles_and_bands(batch: pa.Array) -> list[list[np.ndarray]]:
        sets = _sets(batch, width)
        signatures = (
            shingles[np.searchsorted(shingles, hash_offsets) % len(shingles)]
            for shingles in sets
        )
        return [
            sets,
            [3 * signature[:BANDS] + signature[BANDS:] for signature in signatures],
        ]

    candidate_texts = (
        texts.join(materialize_lookup(candidates), "doc_key").drop("doc_key").distinct()
    )
    return replace_column(
        candidate_texts,
        "text",
        compute_shingles_and_bands,
        "shingles array<long>, bands array<long>",
    )


def _sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return EncodedWords.of(pc.ascii_lower(texts)).shingle_sets(width)


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _count_private_shingles(texts: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return ``set_key, n_private``, where the count is a lower bound and almost always exact.

    Shingles are shuffled in packed rows, identified by their bucket and 32 more hash bits. A
    collision only makes private shingles look shared, so it cannot cause a missed match.
    """

    def bucket_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets_by_key: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches, "text"):
            sets_by_key |= {
                _set_key(shingles): shingles
                for shingles in _sets(batch["text"], width)
                if len(shingles)
            }
            if sum(map(len, sets_by_key.values())) >= BLOCK_SHINGLES // 2:
                yield _pack_bucket_rows(sets_by_key, n_buckets)
                sets_by_key = {}
        if sets_by_key:
            yield _pack_bucket_rows(sets_by_key, n_buckets)

    return (
        texts.select("text")
        .mapInArrow(
            bucket_shingles, "bucket long, shingles binary, owners binary, runs binary"
        )
        .groupBy("bucket")
        .applyInArrow(_count_bucket, "set_key long, n_private long")
        .groupBy("set_key")
        .agg(F.sum("n_private").alias("n_private"))
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles and the owner of each, or ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    starts = run_starts(shingles)
    resolved_owners = np.minimum.reduceat(owners, starts)
    resolved_owners[resolved_owners != np.maximum.reduceat(owners, starts)] = (
        _MULTIPLE_OWNERS
    )
    return shingles[starts], resolved_owners


def _pack_bucket_rows(
    sets_by_key: dict[int, np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket, with deduplicated shingles and run-length encoded owners."""
    owners = np.repeat(
        np.fromiter(sets_by_key, np.int64), list(map(len, sets_by_key.values()))
    )
    shingles, owners = _resolve_shingle_owners(
        np.concatenate(list(sets_by_key.values())), owners
    )
    buckets = (shingles >> 32) * n_buckets >> 32
    bucket_starts, rows = run_starts(buckets), []
    for start, end in zip(bucket_starts, [*bucket_starts[1:], len(buckets)]):
        order = start + np.argsort(owners[start:end])
        owner_starts = run_starts(owners[order])
        rows.append(
            {
                "bucket": buckets[start],
                "shingles": shingles[order].astype(np.uint32).tobytes(),
                "owners": owners[order[owner_starts]].tobytes(),
                "runs": np.diff(owner_starts, append=len(order))
                .astype(np.uint32)
                .tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(rows, _BUCKET_SCHEMA)


def _count_bucket(rows: pa.Table) -> pa.Table:
    def unpack_column(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column].to_pylist()), dtype)

    owners = np.repeat(
        unpack_column("owners", np.int64), unpack_column("runs", np.uint32)
    )
    _, owners = _resolve_shingle_owners(unpack_column("shingles", np.uint32), owners)
    set_keys, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    return pa.table({"set_key": set_keys, "n_private": counts})
