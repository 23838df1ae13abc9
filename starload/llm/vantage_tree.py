"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search by cosine similarity.

The metric is Euclidean distance between unit vectors, which ranks neighbours in the same order as
cosine similarity. Each node covers a range of rows: the first half lies within the node's radius
of its vantage point and the second half outside it. Node `n` has children `2n` and `2n + 1`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 64

# Well above the rounding error of a cosine similarity, so ties are never pruned.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = math.sqrt(2 * _COSINE_TOLERANCE)


@dataclass(frozen=True)
class VantagePointTree:
    ids: np.ndarray
    vectors: np.ndarray
    vantage_rows: np.ndarray
    radii: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray) -> VantagePointTree:
        """Build a tree in which each node's vantage point is its row farthest from the parent's."""
        unit_vectors = _normalize_vectors(_rescale_vectors(vectors))
        order = np.argsort(ids)
        num_nodes = 1 << math.ceil(len(ids) / LEAF_ROWS).bit_length()
        vantage_rows = np.zeros(num_nodes, np.int64)
        radii = np.zeros(num_nodes)

        def split_node(node: int, start: int, end: int) -> None:
            if end - start > LEAF_ROWS:
                rows = order[start:end].copy()
                middle = (start + end) // 2
                distances = _cosines_to_distances(
                    unit_vectors[rows] @ unit_vectors[rows[-1]]
                )
                distance_order = np.argsort(distances, kind="stable")
                order[start:end] = rows[distance_order]
                vantage_rows[node], radii[node] = (
                    rows[-1],
                    distances[distance_order[middle - start]],
                )
                split_node(2 * node, start, middle)
                split_node(2 * node + 1, middle, end)

        split_node(1, 0, len(ids))
        return VantagePointTree(
            ids[order], vectors[order], np.argsort(order)[vantage_rows], radii
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the `k` nearest neighbours of each query.

        Unfilled slots have a similarity of -inf. By the triangle inequality, the distance to a
        node's boundary is a lower bound for every row on the other side. That subtree is pruned if
        `relaxation` times the bound exceeds the distance to the worst neighbour found so far.
        """
        queries, vectors = _rescale_vectors(queries), _rescale_vectors(self.vectors)
        unit_queries = _normalize_vectors(queries)
        unit_vectors = _normalize_vectors(vectors)
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), -np.inf)

        def visit_node(node: int, start: int, end: int, active: np.ndarray) -> None:
            if not len(active):
                return
            if end - start <= LEAF_ROWS:
                return scan_leaf(start, end, active)
            middle = (start + end) // 2
            vantage_point = unit_vectors[self.vantage_rows[node]]
            margin = (
                _cosines_to_distances(unit_queries[active] @ vantage_point)
                - self.radii[node]
            )
            is_inside = margin <= 0
            bound = relaxation * (np.abs(margin) - _DISTANCE_TOLERANCE)

            def crosses_boundary() -> np.ndarray:
                return bound <= _cosines_to_distances(best_scores[active, -1])

            visit_node(2 * node, start, middle, active[is_inside])
            visit_node(
                2 * node + 1, middle, end, active[~is_inside | crosses_boundary()]
            )
            visit_node(2 * node, start, middle, active[~is_inside & crosses_boundary()])

        def scan_leaf(start: int, end: int, active: np.ndarray) -> None:
            ids = self.ids[start:end]
            is_candidate = (
                unit_queries[active] @ unit_vectors[start:end].T
                >= best_scores[active, -1:] - _COSINE_TOLERANCE
            )
            is_candidate &= query_ids[active, None] != ids
            active = active[is_candidate.any(axis=1)]
            is_candidate = is_candidate[is_candidate.any(axis=1)]
            # Rounding in a matrix product depends on position, so score each pair separately.
            query_idx, row_idx = np.nonzero(is_candidate)
            scores = np.full(is_candidate.shape, -np.inf)
            scores[query_idx, row_idx] = _cosine_similarities(
                queries[active[query_idx]], vectors[start + row_idx]
            )
            scores = np.hstack([best_scores[active], scores])
            candidate_ids = np.hstack(
                [best_ids[active], np.broadcast_to(ids, is_candidate.shape)]
            )
            top_k = np.lexsort((candidate_ids, -scores))[:, :k]
            best_scores[active] = np.take_along_axis(scores, top_k, axis=1)
            best_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)

        visit_node(1, 0, len(vectors), np.arange(len(queries)))
        return best_ids, best_scores


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring.

    Cosine similarities are unaffected.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / _l2_norms(vectors)[:, None]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (_l2_norms(left) * _l2_norms(right))


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
