"""Approximate nearest neighbour search by inner product, using a sharded graph index.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and frequent vectors
cannot cause skew. Each shard has its own graph. Every query block searches every shard, the beam
search candidates are rescored exactly, and the per-shard top-k results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemarts.llm import vector_graph
from zonemarts.llm.batches import run_starts
from zonemarts.llm.workers import prepare_workers
from zonemarts.operators.joins import hash_repartition
from zonemarts.operators.ranking import top_per_group
from zonemarts.sources.scratch import materialize

QUERY_BLOCK_ROWS = 4096

# Number of queries whose candidates are scored in one vectorized batch.
_SCORING_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 32,
    beam: int = 48,
    relaxation: float = 1.2,
) -> DataFrame:
    """Build a materialized index of ``vec_id, embedding``: one row per shard and distinct vector.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a
    non-finite value. Rows with the same id and dimension are deduplicated to the lexicographically
    smallest vector. Vectors of different dimensions are never compared. Other columns are dropped.
    Empty input produces an empty index.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        ids, vectors = _deduplicate_by_id(rows)
        vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        graph = vector_graph.build_graph(vectors, degree, beam, relaxation)
        offsets = np.append(0, np.bincount(inverse).cumsum())
        return pa.table(
            {
                "length": rows["length"][: len(vectors)],
                "shard": rows["shard"][: len(vectors)],
                "point": np.arange(len(vectors)),
                "vec_ids": pa.ListArray.from_arrays(
                    offsets, ids[inverse.argsort(kind="stable")]
                ),
                "embedding": list(vectors),
                "neighbours": list(graph),
            }
        )

    schema = """length int, shard long, point long, vec_ids array<long>, embedding array<double>,
        neighbours array<int>"""
    shards, _ = _partition_embeddings(embeddings, "shard", shard_rows)
    keys = ["length", "shard"]
    return materialize(
        hash_repartition(shards, *keys).groupBy(keys).applyInArrow(build_shard, schema)
    )


def search(
    index: DataFrame, queries: DataFrame, count: int = 20, beam: int = 128
) -> DataFrame:
    """Return the approximate nearest neighbours of each query as ``query_id, rank, vec_id, score``.

    ``queries`` has the columns ``vec_id, embedding``. The score is the double-precision inner
    product, with ties broken by the lower ``vec_id``. A query's own id is excluded from its
    results. Invalid and duplicate query rows are handled as in ``build_index``.
    """

    def search_shard(points: pa.Table, block: pa.Table) -> pa.Table:
        beam_width = max(beam, count + 1)
        batches = (
            _nearest_in_shard(points, block, count, beam_width)
            if points and block
            else []
        )
        return pa.Table.from_batches(batches, _RESULT_SCHEMA)

    blocks, n_blocks = _partition_embeddings(queries, "block", QUERY_BLOCK_ROWS)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    keys = ["length", "shard", "block"]
    points = index.selectExpr("*", f"explode(sequence(0L, {n_blocks - 1})) AS block")
    blocks = blocks.selectExpr("*", f"explode(sequence(0L, {last_shard})) AS shard")
    candidates = (
        hash_repartition(points, *keys)
        .groupBy(keys)
        .cogroup(hash_repartition(blocks, *keys).groupBy(keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _partition_embeddings(
    embeddings: DataFrame, partition_col: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid rows with ``length`` and a partition id added, and the partition count."""
    prepare_workers(embeddings.sparkSession)
    n_partitions = max(math.ceil(embeddings.count() / target_rows), 1)
    valid_rows = (
        embeddings.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .filter("vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))")
        .filter("exists(embedding, x -> x <> 0)")
        .selectExpr("*", "size(embedding) AS length")
        .withColumn(partition_col, F.pmod(F.xxhash64("vec_id"), n_partitions))
    )
    return valid_rows, n_partitions


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"])
    order = np.lexsort([*vectors.T[::-1], ids])
    first_idx = order[run_starts(ids[order])]
    return ids[first_idx], vectors[first_idx]


def _nearest_in_shard(
    points: pa.Table, block: pa.Table, count: int, beam: int
) -> Iterator[pa.RecordBatch]:
    points = points.sort_by("point")
    vectors = _to_matrix(points["embedding"])
    id_lists = points["vec_ids"].combine_chunks()
    flat_ids = id_lists.values.to_numpy()
    id_offsets = id_lists.offsets.to_numpy()
    query_ids, queries = _deduplicate_by_id(block)
    beams = vector_graph.beam_search(
        vectors, _to_matrix(points["neighbours"]), queries, beam
    )
    for start in range(0, len(queries), _SCORING_BATCH_SIZE):
        query_idx, beam_idx = np.nonzero(
            beams[start : start + _SCORING_BATCH_SIZE] >= 0
        )
        query_idx, point_idx = query_idx + start, beams[query_idx + start, beam_idx]
        scores = sum(q[query_idx] * v[point_idx] for q, v in zip(queries.T, vectors.T))
        # Only a vector's lowest `count` ids can rank. Take one extra in case one is the query's.
        n_ids = np.minimum(np.diff(id_offsets)[point_idx], count + 1)
        candidate_idx = np.repeat(np.arange(len(point_idx)), n_ids)
        ids = flat_ids[
            id_offsets[point_idx[candidate_idx]] + _offsets_within_runs(candidate_idx)
        ]
        yield _best(
            query_ids[query_idx[candidate_idx]], ids, scores[candidate_idx], count
        )


def _best(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> pa.RecordBatch:
    order = np.lexsort([ids, -scores, query_ids])
    order = order[(query_ids != ids)[order]]
    order = order[_offsets_within_runs(query_ids[order]) < count]
    return pa.record_batch(
        [query_ids[order], ids[order], scores[order]], _RESULT_SCHEMA
    )


def _offsets_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
