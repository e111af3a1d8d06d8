"""A task-local KD-tree for exact maximum inner product search over integer vectors."""

from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
NO_SCORE = np.iinfo(np.int64).min

# Integers below this limit are exact in float64, which is much faster to multiply than int64.
_MAX_EXACT_DOUBLE_INT = 2.0**53


class _Node(NamedTuple):
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple


class KdTree:
    """KD-tree with median splits on the widest dimension and a tight bounding box per node."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        id_order = np.argsort(ids)
        self._points = points[id_order]
        self._ids = ids[id_order]
        self._leaf_rows = leaf_rows
        self._root = self._build(np.arange(len(ids)))
        self.scored_pairs = 0

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Update each query's top-k `scores` and `ids` in place. Ties go to the smaller id.

        Runs a batched best-first search that visits the node with the highest upper bound next.
        A query is pruned at a node if no point in its bounding box could beat the k-th result.
        """
        positive = np.maximum(queries, 0.0)
        negative = np.minimum(queries, 0.0)
        magnitude = (positive - negative) @ np.maximum(self._root.high, -self._root.low)
        is_exact = magnitude.max() < _MAX_EXACT_DOUBLE_INT
        tolerance = magnitude * (0 if is_exact else 1e-9)
        queries = queries.astype(np.float64) if is_exact else queries

        tiebreaker = count()
        query_indices = np.arange(len(queries))
        queue = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                query_indices,
                np.full(len(queries), np.inf),
            )
        ]
        while queue:
            *_, node, active, bounds = heappop(queue)
            min_id = self._ids[node.rows[0]]
            active = active[
                _ranks_higher(bounds, min_id, scores[active, -1], ids[active, -1])
            ]
            if not len(active):
                continue
            if not node.children:
                self._scan(node.rows, queries, excluded_ids, active, scores, ids)
            for child in node.children:
                bounds = positive[active] @ child.high + negative[active] @ child.low
                bounds += tolerance[active]
                heappush(
                    queue, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )

    def _build(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        low = points.min(axis=0).astype(np.float64)
        high = points.max(axis=0).astype(np.float64)
        if len(rows) <= self._leaf_rows:
            return _Node(rows, low, high, ())
        order = np.argsort(points[:, np.argmax(high - low)], kind="stable")
        halves = np.array_split(rows[order], 2)
        return _Node(
            rows, low, high, tuple(self._build(np.sort(half)) for half in halves)
        )

    def _scan(self, rows, queries, excluded_ids, active, scores, ids) -> None:
        leaf_scores = (
            queries[active] @ self._points[rows].T.astype(queries.dtype)
        ).astype(np.int64)
        is_better = _ranks_higher(
            leaf_scores, self._ids[rows], scores[active, -1:], ids[active, -1:]
        )
        if excluded_ids is not None:
            is_better &= self._ids[rows] != excluded_ids[active, None]
        needs_update = is_better.any(axis=1)
        active, is_better = active[needs_update], is_better[needs_update]
        # Replace rejected candidates with the current k-th result; truncating to k drops the copies.
        candidates = [
            np.hstack([best[active], np.where(is_better, new, best[active, -1:])])
            for best, new in (
                (scores, leaf_scores[needs_update]),
                (ids, self._ids[rows]),
            )
        ]
        order = np.lexsort((candidates[1], ~candidates[0]))[:, : scores.shape[1]]
        scores[active], ids[active] = (
            np.take_along_axis(values, order, 1) for values in candidates
        )


def _ranks_higher(score, id_, other_score, other_id) -> np.ndarray:
    return (score > other_score) | ((score == other_score) & (id_ < other_id))
