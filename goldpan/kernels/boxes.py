"""Top-k maximum inner product search over low-dimensional points, using a k-d tree with per-node bounding boxes."""

from typing import NamedTuple

import numpy as np


class _Level(NamedTuple):
    """One tree level: each node's bounding box corners, minimum and maximum point index, and point count."""

    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    size: np.ndarray


class KdTree:
    """A k-d tree that splits each node along its widest axis. Equal points stay in index order."""

    def __init__(self, points: np.ndarray):
        self._count, self._levels = len(points), []
        order = np.arange(len(points))
        rounded = points.round(13)
        for height in range(len(points).bit_length(), -1, -1):
            starts = np.arange(0, len(points), 1 << height)
            coords_and_idx = (points[order], order)
            bounds = [
                op.reduceat(values, starts)
                for values in coords_and_idx
                for op in (np.minimum, np.maximum)
            ]
            self._levels.append(
                level := _Level(*bounds, np.diff(starts, append=len(points)))
            )
            node = np.arange(len(points)) >> height
            axis = (level.high - level.low).argmax(axis=1)[node]
            order = order[np.lexsort((order, rounded[order, axis], node))]

    def best(
        self, queries: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of query and point indices for the top ``counts`` points of each query.

        Points are ranked by dot product rounded to nine decimals, then by index. Negative products are excluded.
        At each level, the nodes with the best worst-case keys set a cutoff, and nodes that cannot meet it are pruned.
        """
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        cutoff = np.full(len(queries), self._count - 1)
        for level in self._levels[1:]:
            query = np.repeat(query, 2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            query = query[node < len(level.size)]
            node = node[node < len(level.size)]
            best_key, worst_key = self._ranks(level, queries[query], node)
            order = np.lexsort((worst_key, query))
            cum_sizes = np.append(0, np.cumsum(level.size[node[order]]))
            has_enough_points = (
                cum_sizes[1:] - cum_sizes[np.searchsorted(query, query)]
                >= counts[query]
            )
            np.minimum.at(
                cutoff, query[has_enough_points], worst_key[order[has_enough_points]]
            )
            query, node = (
                query[best_key <= cutoff[query]],
                node[best_key <= cutoff[query]],
            )
        return query, self._levels[-1].first[node]

    def _ranks(
        self, level: _Level, queries: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the sort keys of the points in each node."""
        corners = queries * level.low[node], queries * level.high[node]
        max_dot, min_dot = (
            np.rint(op(*corners).sum(axis=1) * 1e9).astype(np.int64)
            for op in (np.maximum, np.minimum)
        )
        return (
            level.first[node] - max_dot * self._count,
            level.last[node] - min_dot * self._count,
        )
