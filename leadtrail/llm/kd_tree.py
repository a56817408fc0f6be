"""A kd-tree with incremental nearest-neighbour search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

ROOT = 1
FIRST_BATCH = 64


class KdTree:
    """Splits at the median of the highest-variance axis. Node n has children 2n and 2n + 1."""

    def __init__(self, points: np.ndarray, leaf_size: int = 512):
        self.splits: dict[int, tuple[int, float]] = {}
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        stack = [(ROOT, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            coords = points[indices]
            if len(indices) <= leaf_size:
                # Augment points so one product with (-2q, 1, |q|^2) gives squared distances to q.
                augmented = np.column_stack(
                    [coords, (coords**2).sum(axis=1), np.ones(len(coords))]
                )
                self.leaves[node] = indices, augmented
                continue
            axis = int(coords.var(axis=0).argmax())
            mid = len(indices) // 2
            order = np.argpartition(coords[:, axis], mid)
            self.splits[node] = axis, float(coords[order[mid], axis])
            stack += [
                (2 * node, indices[order[:mid]]),
                (2 * node + 1, indices[order[mid:]]),
            ]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and squared distances of all points, nearest first, in growing batches.

        Uses Hjaltason and Samet's incremental search: a point is yielded once no unvisited cell
        can contain a closer one. If the caller stops early, distant cells are never visited.
        """
        augmented_query = np.append(-2 * query, [1, query @ query])
        leaves = self._leaves_nearest_first(query.tolist())
        index_chunks = []
        distance_chunks = []
        batch_size = FIRST_BATCH
        for num_visited, (leaf, lower_bound) in enumerate(leaves, 1):
            index_chunks.append(self.leaves[leaf][0])
            distance_chunks.append(self.leaves[leaf][1] @ augmented_query)
            if num_visited.bit_count() > 1 and lower_bound < math.inf:
                continue
            indices = np.concatenate(index_chunks)
            distances = np.concatenate(distance_chunks)
            is_deferred = distances > lower_bound
            index_chunks = [indices[is_deferred]]
            distance_chunks = [distances[is_deferred]]
            ready = np.flatnonzero(~is_deferred)
            ready = ready[np.argsort(distances[ready])]
            while len(ready):
                batch = ready[:batch_size]
                ready = ready[batch_size:]
                yield indices[batch], distances[batch]
                batch_size += len(batch) // 4

    def _leaves_nearest_first(self, query: list[float]) -> Iterator[tuple[int, float]]:
        """Yield each leaf with the squared distance to the nearest unvisited cell."""
        heap = [(0.0, ROOT, [0.0] * len(query))]
        while heap:
            distance, node, sq_offsets = heapq.heappop(heap)
            while node in self.splits:
                axis, median = self.splits[node]
                offset = query[axis] - median
                node = 2 * node + (offset >= 0)
                far_sq_offsets = sq_offsets.copy()
                far_sq_offsets[axis] = offset**2
                heapq.heappush(
                    heap,
                    (distance - sq_offsets[axis] + offset**2, node ^ 1, far_sq_offsets),
                )
            yield node, heap[0][0] if heap else math.inf
