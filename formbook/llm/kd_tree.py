"""A KD-tree for exact best-first nearest-neighbour search over the vectors of one shard.

Queries traverse the tree in batches, so each bounding box or leaf costs one matrix product for all
active queries. These floating-point products only prune candidates that fall below a query's score
threshold by more than the rounding error. The rest are scored in the vectors' original dtype.
"""

import heapq
from collections.abc import Iterator

import numpy as np

from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import find_runs

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

_ROOT = 1
_COMPONENTS_PER_BATCH = 1 << 16


class TopKCandidates:
    """Track the top `k` points and the minimum qualifying score for each query in a batch.

    Each threshold starts at the given value and rises to the query's kth best score. Ties go to
    the smaller id. `skipped` optionally gives one id to exclude per query.
    """

    def __init__(
        self,
        k: int,
        thresholds: np.ndarray,
        skipped: np.ndarray | None,
        dtype: np.dtype,
    ):
        self.floors = thresholds.astype(float)
        self._skipped = skipped
        self._ids = np.zeros((len(thresholds), k), np.int64)
        self._scores = np.zeros((len(thresholds), k), dtype)
        self._taken = np.zeros((len(thresholds), k), bool)

    def entries(self, q_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, point ids and scores for the queries in `q_idx`, best first."""
        rows, cols = np.nonzero(self._taken[q_idx])
        return (
            q_idx[rows],
            self._ids[q_idx[rows], cols],
            self._scores[q_idx[rows], cols],
        )

    def offer(self, q_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate points into each query's top k and update its threshold."""
        eligible = scores.astype(float) >= self.floors[q_idx]
        if self._skipped is not None:
            eligible &= ids != self._skipped[q_idx]
        affected_queries = np.unique(q_idx[eligible])
        k = self._ids.shape[1]
        candidates = q_idx[eligible], ids[eligible], scores[eligible]
        q_idx, ids, scores = map(np.append, candidates, self.entries(affected_queries))
        order = np.lexsort((ids, -scores, q_idx))
        starts, sizes = find_runs(q_idx[order])
        top_k = order[concat_ranges(starts, sizes.clip(max=k))]
        slots = q_idx[top_k], concat_ranges(np.zeros_like(starts), sizes.clip(max=k))
        self._ids[slots], self._scores[slots], self._taken[slots] = (
            ids[top_k],
            scores[top_k],
            True,
        )
        full_queries = affected_queries[sizes >= k]
        self.floors[full_queries] = self._scores[full_queries, -1]


class KdTree:
    """A KD-tree stored as a complete binary tree: the root is 1, and n has children 2n and 2n + 1.

    Each node has a minimal bounding box and splits its points at the median of the widest
    dimension. Scores are inner products or negated squared distances, so higher is always better.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: str, leaf_size: int
    ):
        self._metric, self._n_points = metric, len(points)
        self._first_leaf = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        self._low = np.zeros((2 * self._first_leaf, points.shape[1]))
        self._high = self._low.copy()
        node_rows = {_ROOT: np.arange(len(points))}
        for node in range(_ROOT, 2 * self._first_leaf):
            subset = points[node_rows[node]]
            self._low[node], self._high[node] = subset.min(axis=0), subset.max(axis=0)
            if node < self._first_leaf:
                split_dim = (self._high[node] - self._low[node]).argmax()
                mid = len(subset) // 2
                partitioned = node_rows.pop(node)[
                    subset[:, split_dim].argpartition(mid)
                ]
                node_rows[2 * node], node_rows[2 * node + 1] = (
                    partitioned[:mid],
                    partitioned[mid:],
                )
        self._leaves = {
            node: (ids[rows], points[rows]) for node, rows in node_rows.items()
        }

    def search(
        self,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        skipped: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top `k` points that score at or above its threshold.

        Each query first descends greedily to a leaf to tighten its threshold. Nodes are then
        expanded in descending order of their score upper bound, and only for queries whose
        threshold that bound can still meet. Returns query indices, point ids and scores.
        """
        top_k = TopKCandidates(
            min(k, self._n_points), thresholds, skipped, queries.dtype
        )
        float_queries = queries.astype(float)
        all_idx = np.arange(len(queries))
        tolerance = self._rounding_error(float_queries)
        seed_leaves = np.zeros(len(queries), int)

        def scan_leaf(leaf: int, q_idx: np.ndarray) -> None:
            ids, points = self._leaves[leaf]
            cutoffs = top_k.floors[q_idx] - tolerance[q_idx]
            is_pruned = self._estimates(float_queries[q_idx], points) < cutoffs[:, None]
            rows, point_idx = np.divmod(np.flatnonzero(~is_pruned), len(points))
            if len(rows):
                scores = self._scores(queries, q_idx[rows], points, point_idx)
                top_k.offer(q_idx[rows], ids[point_idx], np.concatenate(list(scores)))

        def prune_queries(q_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return q_idx[~(bounds < top_k.floors[q_idx] - tolerance[q_idx])]

        root_bounds = self._bounds(float_queries, _ROOT)
        for leaf, q_idx in self._descend(
            float_queries, _ROOT, prune_queries(all_idx, root_bounds)
        ):
            seed_leaves[q_idx] = leaf
            scan_leaf(leaf, q_idx)

        frontier = [(0.0, _ROOT, all_idx, root_bounds)]
        while frontier:
            _, node, q_idx, bounds = heapq.heappop(frontier)
            q_idx = prune_queries(q_idx, bounds)
            q_idx = q_idx[seed_leaves[q_idx] != node]
            if len(q_idx) and node in self._leaves:
                scan_leaf(node, q_idx)
            elif len(q_idx):
                for child in (2 * node, 2 * node + 1):
                    bounds = self._bounds(float_queries[q_idx], child)
                    heapq.heappush(frontier, (-bounds.max(), child, q_idx, bounds))
        return top_k.entries(all_idx)

    def _descend(
        self, queries: np.ndarray, node: int, q_idx: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Descend greedily by score bound, yielding each leaf reached with its query indices."""
        if len(q_idx) and node in self._leaves:
            yield node, q_idx
        elif len(q_idx):
            left, right = (
                self._bounds(queries[q_idx], 2 * node + side) for side in (0, 1)
            )
            yield from self._descend(queries, 2 * node, q_idx[~(right > left)])
            yield from self._descend(queries, 2 * node + 1, q_idx[right > left])

    def _bounds(self, queries: np.ndarray, node: int) -> np.ndarray:
        """Compute each query's floating-point score upper bound over the node's bounding box."""
        low, high = self._low[node], self._high[node]
        if self._metric == EUCLIDEAN:
            return -np.square(queries.clip(low, high) - queries).sum(axis=1)
        return queries @ ((high + low) / 2) + np.abs(queries) @ ((high - low) / 2)

    def _estimates(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute the approximate score matrix between the queries and a leaf's points."""
        points = points.astype(float, copy=False)
        products = queries @ points.T
        if self._metric == EUCLIDEAN:
            q_sq_norms = np.square(queries).sum(axis=1)
            p_sq_norms = np.square(points).sum(axis=1)
            return 2 * products - q_sq_norms[:, None] - p_sq_norms
        return products

    def _rounding_error(self, queries: np.ndarray) -> np.ndarray:
        """Return a per-query upper limit on the rounding error of any bound, estimate or score."""
        extent = np.maximum(-self._low[_ROOT], self._high[_ROOT])
        float_info = np.finfo(float)
        if self._metric == EUCLIDEAN:
            max_magnitude = np.square(np.abs(queries) + extent).sum(axis=1)
        else:
            max_magnitude = np.abs(queries) @ extent
        return 4 * (len(extent) + 4) * float_info.eps * max_magnitude + float_info.tiny

    def _scores(
        self,
        queries: np.ndarray,
        q_idx: np.ndarray,
        points: np.ndarray,
        point_idx: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Score query-point pairs in batches. Summation order is fixed, so identical points tie."""
        batch_size = max(_COMPONENTS_PER_BATCH // queries.shape[1], 1)
        for i in range(0, len(q_idx), batch_size):
            a = queries[q_idx[i : i + batch_size]]
            b = points[point_idx[i : i + batch_size]]
            yield (-np.square(a - b) if self._metric == EUCLIDEAN else a * b).sum(
                axis=1
            )
