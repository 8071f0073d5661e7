"""Build a robust-pruned directed graph over one shard's vectors and query it with beam search.

The graph connects nearby points after inversion in the unit sphere, which has no effect if all
norms are equal. High-norm vectors, which dominate inner product search, move to the centre and so
become well connected. The graph is stored as a matrix of neighbour ids, one row per point; rows
with too few neighbours are padded with self-loops.
"""

from __future__ import annotations

import numpy as np

# Number of points per vectorised search or pruning batch.
_BATCH = 256
# Edges per point that are never pruned. Each set forms a cycle through all points, so a search can
# reach every point and escape a dense cluster.
_CYCLES = 2
_ENTRY_POINTS = 32
# When building the graph, norms are clamped to at least this fraction of the largest norm.
_MIN_NORM = 1e-6

# A beam entry packs the distance bits, the point id and an expanded flag into one sortable int64.
_EMPTY = np.int64(0x7F800000 << 32 | 1)


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> np.ndarray:
    """Initialise the graph with random edges and refine it in two passes.

    Each pass searches for every point and prunes the resulting candidates, then adds reverse edges
    as candidates and prunes again.
    """
    unit_vectors, norms = _normalize_vectors(vectors)
    points = _points(unit_vectors / np.maximum(norms, _MIN_NORM))
    rng = np.random.default_rng(0)
    point_ids = np.arange(len(points))
    graph = np.empty((len(points), degree + _CYCLES), np.int32)
    for column in graph.T:
        cycle = rng.permutation(point_ids)
        column[cycle] = np.roll(cycle, 1)
    for _ in range(2):
        for batch in _split_batches(rng.permutation(point_ids)):
            nearest = _search(
                points,
                graph,
                _select_entry_points(norms),
                _to_probes(points[batch]),
                beam_width,
            )
            candidates = np.hstack(
                [np.where(nearest < 0, batch[:, None], nearest), graph[batch, :degree]]
            )
            graph[batch, :degree] = _robust_prune(
                points, batch, candidates, degree, relaxation
            )
        candidates = np.hstack(
            [graph[:, :degree], _reverse_neighbours(graph[:, :degree], 2 * degree)]
        )
        for batch in _split_batches(point_ids):
            graph[batch, :degree] = _robust_prune(
                points, batch, candidates[batch], degree, relaxation
            )
    return graph


def beam_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` points found per query by inner product, padded with -1."""
    unit_vectors, norms = _normalize_vectors(vectors)
    points = _points(unit_vectors * norms)
    entry_points = _select_entry_points(norms)
    # With all squared norms set equal, distance decreases as the inner product increases.
    points[:, -2] = 1
    probes = _to_probes(_points(_normalize_vectors(queries)[0]))
    return np.vstack(
        [
            _search(points, graph, entry_points, batch, beam_width)
            for batch in _split_batches(probes)
        ]
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms relative to the largest, avoiding overflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    norms = max_abs / max_abs.max() * scaled_norms
    return vectors / max_abs / scaled_norms, norms / norms.max()


def _points(vectors: np.ndarray) -> np.ndarray:
    """Augment vectors so that ``a @ _to_probes(b)`` is the squared distance between two points."""
    squared_norms = np.square(vectors).sum(axis=1)
    return np.column_stack([vectors, squared_norms, np.ones(len(vectors))]).astype(
        np.float32
    )


def _to_probes(points: np.ndarray) -> np.ndarray:
    return np.concatenate([-2 * points[..., :-2], points[..., :-3:-1]], axis=-1)


def _select_entry_points(norms: np.ndarray) -> np.ndarray:
    """Select the highest-norm vectors and an equally sized, evenly spaced sample as entry points."""
    top_norm_ids = np.argsort(-norms[:, 0], kind="stable")[:_ENTRY_POINTS]
    return np.union1d(
        top_norm_ids, np.linspace(0, len(norms) - 1, _ENTRY_POINTS).astype(int)
    )


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[start : start + _BATCH] for start in range(0, len(rows), _BATCH)]


def _search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    probes: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """For each query probe, expand the nearest unexpanded point in its beam until none remain."""
    beams = np.full((len(probes), beam_width), _EMPTY)
    visited = np.zeros((len(probes), len(points)), bool)
    active = np.arange(len(probes))
    frontier = np.tile(entry_points, (len(probes), 1))
    while len(active):
        distances = _squared_distances(points[frontier], probes[active])
        candidates = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
        candidates[visited[active[:, None], frontier]] = _EMPTY
        candidates[:, 1:][frontier[:, 1:] == frontier[:, :-1]] = _EMPTY
        visited[active[:, None], frontier] = True
        beams[active] = merged = np.sort(np.hstack([beams[active], candidates]))[
            :, :beam_width
        ]
        is_unexpanded = merged & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        slots = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, slots] |= 1
        frontier = np.sort(graph[_decode_point_ids(beams[active, slots])])
    return np.where(beams == _EMPTY, -1, _decode_point_ids(beams))


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _squared_distances(points: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Compute squared distances from each probe to the points in the corresponding row."""
    return np.maximum((points @ probes[:, :, None])[:, :, 0], np.float32(1e-12))


def _robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select neighbours nearest first, skipping any closer to a selected one than to the source.

    Remaining slots go to skipped candidates that are closer by at most a factor of ``relaxation``.
    """
    rows = np.arange(len(sources))
    distances = _squared_distances(points[candidates], _to_probes(points[sources]))
    order = np.argsort(distances)
    candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    candidate_points = points[candidates]
    pairwise_distances = candidate_points @ _to_probes(candidate_points).transpose(
        0, 2, 1
    )
    occlusion = np.where(candidates == sources[:, None], np.inf, 0).astype(np.float32)
    neighbours = np.empty((len(sources), degree), np.int32)
    for column in neighbours.T:
        tier = (occlusion > 1).view(np.int8) + (occlusion > relaxation**2)
        best = tier.argmin(axis=1)
        column[:] = np.where(tier[rows, best] < 2, candidates[rows, best], sources)
        np.maximum(
            occlusion,
            distances / np.maximum(pairwise_distances[rows, best], 1e-12),
            out=occlusion,
        )
        occlusion[candidates == column[:, None]] = np.inf
    return neighbours


def _reverse_neighbours(graph: np.ndarray, limit: int) -> np.ndarray:
    """Return up to ``limit`` in-neighbours per point, preferring those that rank it highest."""
    targets = graph.T.ravel()
    order = np.argsort(targets, kind="stable")
    targets = targets[order]
    sources = order % len(graph)
    ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
    neighbours = np.repeat(np.arange(len(graph))[:, None], limit, axis=1)
    neighbours[targets[ranks < limit], ranks[ranks < limit]] = sources[ranks < limit]
    return neighbours
