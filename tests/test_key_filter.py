"""Tests for the Bloom filter used to prefilter a table before a join."""

from __future__ import annotations

import pytest

from zonemarts.operators import joins
from zonemarts.operators.key_filter import KeyBloomFilter


@pytest.mark.parametrize(
    "count, blocks, strays", [(0, 999, 0), (5000, 999, 500), (5000, 3, 10**5)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, count, blocks, strays
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", blocks)
    probe_df = spark.range(-count, 100_000).selectExpr("nullif(id, 0) AS id")
    filtered_df = (
        KeyBloomFilter(spark.range(-count, 0), count)
        .mark(probe_df, "id", "likely")
        .filter("likely")
    )
    assert filtered_df.filter("id < 0").count() == count
    assert filtered_df.filter("id > 0").count() <= strays
    assert filtered_df.filter("id IS NULL").isEmpty()
