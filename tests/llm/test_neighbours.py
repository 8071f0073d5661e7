"""Tests for nearest-neighbour search, checked against brute-force inner product search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import table
from zonemarts.llm.neighbours import build_index, search
from zonemarts.llm.queries import nearest_embeddings

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def recall(results: list[tuple], vectors: np.ndarray) -> float:
    retrieved_pairs = set()
    for query_id, _, vec_id, score in results:
        assert math.isclose(score, vectors[query_id] @ vectors[vec_id], rel_tol=1e-12)
        retrieved_pairs.add((query_id, vec_id))
    expected_pairs = {
        (query, neighbour)
        for query in range(0, len(vectors), 20)
        for neighbour in [
            n for n in np.argsort(-vectors @ vectors[query])[:21] if n != query
        ][:20]
    }
    assert len(results) == len(expected_pairs)
    return len(retrieved_pairs & expected_pairs) / len(expected_pairs)


@pytest.mark.parametrize("shape", ["clusters", "one dense cluster", "uneven lengths"])
def test_recall_on_clustered_and_skewed_distributions(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32))
    if shape == "clusters":
        vectors += 5 * rng.normal(size=(60, 32))[rng.integers(60, size=len(vectors))]
    elif shape == "one dense cluster":
        vectors[::3] = vectors[0] + 0.02 * vectors[::3]
    else:
        vectors *= rng.lognormal(sigma=0.7, size=(len(vectors), 1))
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(4000), "embedding": list(vectors)})
    )
    result = search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"))
    assert recall(collect_rows(result), vectors) >= 0.95


def test_nearest_embeddings_query_recall(spark, large_sample_dir):
    embeddings = pq.read_table(f"{large_sample_dir}/embeddings.parquet").sort_by(
        "vec_id"
    )
    result = collect_rows(nearest_embeddings(spark, large_sample_dir))
    assert recall(result, np.array(embeddings["embedding"].to_pylist())) >= 0.95


def test_breaks_ties_by_lowest_id_across_shards(spark):
    embeddings = table(
        spark, [(key, [1.0, 0.5 * (key % 2)]) for key in range(600)], EMBEDDINGS_SCHEMA
    )
    result = search(
        build_index(embeddings, shard_rows=200),
        embeddings.filter("vec_id = 3"),
        count=3,
    )
    assert_rows(result, [(3, 1, 1, 1.25), (3, 2, 5, 1.25), (3, 3, 7, 1.25)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    rows += [
        (1, [1.0, 0.0]),
        (2, [-1e100, 1.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [5.0, 0.0]),
    ]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    result = search(
        build_index(embeddings),
        embeddings.filter("vec_id NOT IN (2, 3) OR vec_id IS NULL"),
    )
    assert_rows(result, [(1, 1, 3, 2.0), (1, 2, 2, -1e100)])
    assert search(build_index(empty_df), embeddings).isEmpty()
