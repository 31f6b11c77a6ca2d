"""A KD-tree for batched maximum inner product search over one shard of vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Node:
    """A tree node with its minimum bounding box. Leaves store points, and internal nodes have two children."""

    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any point in the bounding box."""
        return np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low


def build_kd_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Node:
    """Build a tree by median splits on the widest dimension. Splitting by rank keeps it balanced despite duplicates."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_size:
        return Node(low, high, ids=ids, points=points)
    middle = len(ids) // 2
    halves = np.split(
        np.argpartition(points[:, np.argmax(high - low)], middle), [middle]
    )
    return Node(
        low,
        high,
        tuple(build_kd_tree(ids[half], points[half], leaf_size) for half in halves),
    )


def search(
    root: Node,
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    query_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top ``k`` points that meet ``min_scores``, padded with -inf and NO_ID.

    The search is best-first: a heap holds each node with its active queries, ordered by highest mean upper bound.
    A node is pruned for a query once its kth score exceeds the bound. If ``query_ids`` is given, self-matches are
    excluded.
    """
    scores = np.full((len(queries), k), -np.inf, queries.dtype)
    ids = np.full((len(queries), k), NO_ID)
    min_scores = min_scores.astype(queries.dtype)
    tiebreaker = count()
    heap = [
        (0.0, next(tiebreaker), root, np.arange(len(queries)), root.bounds(queries))
    ]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= min_scores[active]]
        if not len(active):
            continue
        vectors = queries[active]
        for child in node.children:
            bounds = child.bounds(vectors)
            if (viable := bounds >= min_scores[active]).any():
                heapq.heappush(
                    heap,
                    (
                        -bounds[viable].mean(),
                        next(tiebreaker),
                        child,
                        active[viable],
                        bounds[viable],
                    ),
                )
        if not node.children:
            leaf_scores = vectors @ node.points.T
            is_candidate = leaf_scores >= min_scores[active, None]
            if query_ids is not None:
                is_candidate &= node.ids != query_ids[active, None]
            has_hits = is_candidate.any(axis=1)
            active = active[has_hits]
            leaf_scores = leaf_scores[has_hits]
            is_candidate = is_candidate[has_hits]
            all_scores = np.hstack(
                [scores[active], np.where(is_candidate, leaf_scores, -np.inf)]
            )
            all_ids = np.hstack([ids[active], np.where(is_candidate, node.ids, NO_ID)])
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            scores[active], ids[active] = (
                np.take_along_axis(array, top_k, axis=1)
                for array in (all_scores, all_ids)
            )
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
    return scores, ids
