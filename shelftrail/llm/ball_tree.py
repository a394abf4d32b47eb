"""Maximum inner product search within one shard of vectors, using a ball tree with branch and bound.

See Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012). For a query q, the score of
any vector in a ball is at most ``q . centre + |q| * radius``.
"""

from __future__ import annotations

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1

# Pad each radius by this fraction of the node's norm bound (``reach``), so rounding never prunes a true result.
_BOUND_TOLERANCE = 1e-9
_MAX_EXACT_DOUBLE_INT = 2.0**53


class BallTreeNode:
    """A node over integer vectors and their ids: a leaf of at most ``leaf_size`` vectors, or a parent of two nodes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        self.centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.reach = np.linalg.norm(self.centre) + distances.max()
        self.radius = distances.max() + _BOUND_TOLERANCE * self.reach
        self.halves: tuple[BallTreeNode, ...] = ()
        if len(ids) <= leaf_size:
            id_order = np.argsort(ids)
            self.ids = ids[id_order]
            self.vectors = vectors[id_order]
            return
        left_pivot = vectors[distances.argmax()]
        right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
        split_order = np.argsort(vectors @ (right_pivot - left_pivot))
        self.halves = tuple(
            BallTreeNode(ids[half], vectors[half], leaf_size)
            for half in np.array_split(split_order, 2)
        )


class TopKSearch:
    """Track the top ``k`` ``scores`` and ``ids`` for a batch of queries, by descending score and then ascending id.

    ``floors`` holds each query's pruning threshold: its kth score from other shards, or ``NO_SCORE``. It rises
    during the search, and nodes bounded below it are pruned. Queries on the same path are scored together.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floors: np.ndarray,
        k: int,
        skip_own: bool,
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.floors = floors.copy()
        self.skip_own = skip_own
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(self, root: BallTreeNode) -> None:
        """Search the tree under ``root`` for all queries."""
        query_indices = np.arange(len(self.queries))
        self._visit(root, query_indices, self._bounds(root, query_indices))

    def _bounds(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return self.queries[active] @ node.centre + self.norms[active] * node.radius

    def _visit(
        self, node: BallTreeNode, active: np.ndarray, bounds: np.ndarray
    ) -> None:
        active = active[bounds >= self.floors[active]]
        if not len(active):
            return
        if not node.halves:
            self._score_leaf(node, active)
            return
        left, right = node.halves
        left_bounds = self._bounds(left, active)
        right_bounds = self._bounds(right, active)
        left_first = left_bounds >= right_bounds
        self._visit(left, active[left_first], left_bounds[left_first])
        self._visit(right, active, right_bounds)
        self._visit(left, active[~left_first], left_bounds[~left_first])

    def _score_leaf(self, leaf: BallTreeNode, active: np.ndarray) -> None:
        dtype = (
            np.float64
            if self.norms[active].max() * leaf.reach < _MAX_EXACT_DOUBLE_INT / 2
            else np.int64
        )
        scores = np.matmul(
            self.queries[active], leaf.vectors.T, dtype=dtype, casting="unsafe"
        ).astype(np.int64)
        self.products += scores.size
        if self.skip_own:
            scores[self.query_ids[active, None] == leaf.ids] = NO_SCORE
        is_candidate = scores >= self.floors[active, None]
        has_candidate = is_candidate.any(axis=1)
        active = active[has_candidate]
        scores = np.where(is_candidate[has_candidate], scores[has_candidate], NO_SCORE)

        k = self.scores.shape[1]
        leaf_top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        merged_scores = np.hstack(
            [self.scores[active], np.take_along_axis(scores, leaf_top_k, axis=1)]
        )
        merged_ids = np.hstack([self.ids[active], leaf.ids[leaf_top_k]])
        top_k = np.lexsort((merged_ids, -merged_scores))[:, :k]
        self.scores[active] = np.take_along_axis(merged_scores, top_k, axis=1)
        self.ids[active] = np.take_along_axis(merged_ids, top_k, axis=1)
        self.floors[active] = np.maximum(self.floors[active], self.scores[active, -1])
