"""A kd-tree over a bounded set of low-dimensional points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cabcarbon.llm.arrays import lengths_to_offsets, concat_ranges


class KdTree:
    """A kd-tree that splits at the median of the highest-variance axis.

    Node i has children 2i + 1 and 2i + 2. The leaf bounding boxes cover the whole space, so unseen
    points also map to a leaf. All distances are squared.
    """

    def __init__(self, points: np.ndarray, leaves: int) -> None:
        """Build the deepest tree with at most ``leaves`` leaves, none of them empty."""
        self._depth = max(1, min(leaves, len(points))).bit_length() - 1
        self.leaves = 2**self._depth
        self._inner = self.leaves - 1
        self._axis, self._cut = np.zeros(self._inner, int), np.zeros(self._inner)
        self._low = np.full((self._inner + self.leaves, points.shape[1]), -np.inf)
        self._high = -self._low
        members = [np.arange(len(points))]
        for node in range(self._inner):
            indices, left, right = members[node], 2 * node + 1, 2 * node + 2
            axis = points[indices].var(axis=0).argmax()
            indices = indices[np.argsort(points[indices, axis], kind="stable")]
            members += [indices[: len(indices) // 2], indices[len(indices) // 2 :]]
            self._axis[node], self._cut[node] = (
                axis,
                points[indices[len(indices) // 2], axis],
            )
            self._low[[left, right]], self._high[[left, right]] = (
                self._low[node],
                self._high[node],
            )
            self._high[left, axis] = self._low[right, axis] = self._cut[node]
        self._members = np.concatenate(members[self._inner :])
        self._offsets = lengths_to_offsets(
            [len(indices) for indices in members[self._inner :]]
        )
        self._points = points[self._members]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        for _ in range(self._depth):
            nodes = (
                2 * nodes + 1 + (points[rows, self._axis[nodes]] >= self._cut[nodes])
            )
        return nodes - self._inner

    def leaves_within(self, point: np.ndarray, radius: float) -> np.ndarray:
        return np.flatnonzero(
            ~(self._to_boxes(point, slice(self._inner, None)) > radius)
        )

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Lazily yield batches of the tree's points in order of increasing distance from ``point``.

        Each batch holds row indices, distances, and a lower bound on the distance of all remaining
        points. The number of nearest nodes expanded per step doubles after each batch.
        """
        frontier = np.zeros(1, int)
        box_distances = np.zeros(1)
        n_expand = 1
        pending, distances = np.empty(0, int), np.empty(0)
        while len(frontier):
            by_distance = np.argsort(box_distances)
            expanded = frontier[by_distance[:n_expand]]
            remaining = by_distance[n_expand:]
            is_leaf = expanded >= self._inner
            inner = expanded[~is_leaf]
            leaves = expanded[is_leaf] - self._inner
            children = np.concatenate([2 * inner + 1, 2 * inner + 2])
            frontier = np.concatenate([frontier[remaining], children])
            box_distances = np.concatenate(
                [box_distances[remaining], self._to_boxes(point, children)]
            )
            if not len(leaves):
                continue
            candidates = concat_ranges(
                self._offsets[leaves], np.diff(self._offsets)[leaves]
            )
            deltas = self._points[candidates] - point
            pending = np.concatenate([pending, candidates])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            lower_bound = box_distances.min(initial=np.inf)
            deferred = distances > lower_bound
            ready = np.flatnonzero(~deferred)
            ready = ready[np.argsort(distances[ready])]
            yield self._members[pending[ready]], distances[ready], lower_bound
            pending = pending[deferred]
            distances = distances[deferred]
            n_expand = 2 * n_expand

    def _to_boxes(self, point: np.ndarray, nodes: np.ndarray | slice) -> np.ndarray:
        gaps = np.maximum(
            np.maximum(self._low[nodes] - point, point - self._high[nodes]), 0
        )
        return np.einsum("ij,ij->i", gaps, gaps)
