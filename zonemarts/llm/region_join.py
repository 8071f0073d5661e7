"""Exact Jaccard similarity self-join within one task, using recursive Voronoi partitioning."""

from __future__ import annotations

import numpy as np

from zonemarts.llm.batches import distinct

LEAF_SETS = 64
PIVOTS = 8
# Added to the distance threshold so rounding error cannot exclude a set exactly on the boundary.
ROUNDING_SLACK = 1e-9

_COLUMNS_AT_ONCE = 4096


def find_spanning_edges(
    sets: list[np.ndarray], min_percent: int
) -> list[tuple[int, int]]:
    """Return a spanning forest of the similarity graph, as pairs of indices into ``sets``.

    Each set must be sorted and non-empty. A region is split as long as that saves comparisons, and
    pruned once all its sets are in the same connected component.
    """
    space, edges = _JaccardSpace(sets), []
    components = np.arange(len(sets))
    regions = [np.arange(len(sets))]
    while regions:
        region = regions.pop()
        if (components[region] == components[region[0]]).all():
            continue
        if len(region) > LEAF_SETS:
            partitions = _voronoi_partitions(
                space, region, 1 - min_percent / 100 + ROUNDING_SLACK
            )
            if (
                4 * sum(len(partition) ** 2 for partition in partitions)
                < 3 * len(region) ** 2
            ):
                regions += partitions
                continue
        intersection, union = space.overlaps(region, region)
        for node, is_similar in zip(region, 100 * intersection >= min_percent * union):
            neighbours = region[is_similar]
            while len(
                neighbours := neighbours[components[neighbours] != components[node]]
            ):
                edges.append((node, neighbours[0]))
                components[components == components[neighbours[0]]] = components[node]
    return edges


def _voronoi_partitions(
    space: _JaccardSpace, region: np.ndarray, eps: float
) -> list[np.ndarray]:
    """Split a region into Voronoi cells, each extended with candidate matches from earlier cells.

    ``eps`` is the maximum Jaccard distance of a match. By the triangle inequality, a candidate is
    at most ``2 * eps`` further from this cell's pivot than from its own, and at most ``eps``
    outside the cell's radius.
    """
    intersection, union = space.overlaps(
        region, region[:: max(len(region) // PIVOTS, 1)]
    )
    distances = 1 - intersection / union
    nearest = distances.argmin(axis=1)
    min_distance = distances.min(axis=1)
    partitions = []
    for cell in distinct(nearest):
        limit = np.minimum(
            min_distance + 2 * eps, min_distance[nearest == cell].max() + eps
        )
        partitions.append(region[(nearest <= cell) & (distances[:, cell] <= limit)])
    return partitions


class _JaccardSpace:
    def __init__(self, sets: list[np.ndarray]) -> None:
        self._sets = sets
        self._sizes = np.array([len(items) for items in sets])
        all_items = np.sort(np.concatenate(sets))
        self._shared = distinct(all_items[1:][all_items[1:] == all_items[:-1]])

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes of the ``left`` and ``right`` sets."""
        right_items = distinct(np.concatenate([self._sets[i] for i in right]))
        columns = np.intersect1d(right_items, self._shared, assume_unique=True)
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(columns), _COLUMNS_AT_ONCE):
            block = columns[start : start + _COLUMNS_AT_ONCE]
            intersection += (
                self._incidence(left, block) @ self._incidence(right, block).T
            ).astype(int)
        intersection = np.where(
            left[:, None] == right, self._sizes[right], intersection
        )
        return intersection, self._sizes[left, None] + self._sizes[right] - intersection

    def _incidence(self, set_indices: np.ndarray, columns: np.ndarray) -> np.ndarray:
        sets = (self._sets[i] for i in set_indices)
        rows = [
            items[np.searchsorted(items, columns) % len(items)] == columns
            for items in sets
        ]
        return np.array(rows, np.float32)
