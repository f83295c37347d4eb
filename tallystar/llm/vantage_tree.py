"""A per-shard vantage-point tree (Yianilos, 1993) with batched k-nearest-neighbour search.

The metric is Euclidean distance between unit vectors, which decreases as cosine similarity increases. The tree is
implicit: node ``n`` has children ``2n + 1`` and ``2n + 2``, which hold the nearer and farther halves of its rows.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

from tallystar.llm.arrays import run_start_mask

# Floating-point tolerances, so that candidate filtering and pruning never drop a tied result.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _positions_in_group(is_group_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    index = np.arange(len(is_group_start))
    return index - np.maximum.accumulate(index * is_group_start)


@dataclass(frozen=True)
class VantagePointTree:
    """Rows in tree order, with the vantage point and median radius of each internal node.

    ``copies`` holds, for each row, the number of duplicate vectors with a smaller id.
    """

    ids: np.ndarray
    vectors: np.ndarray
    copies: np.ndarray
    vantages: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> VantagePointTree:
        vectors = rescale_vectors(vectors)
        unit_vectors = vectors / _norms(vectors)[:, None]
        group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )[1]
        order = np.lexsort((ids, group_ids))
        duplicate_ranks = np.empty(len(ids), np.int64)
        duplicate_ranks[order] = _positions_in_group(run_start_mask(group_ids[order]))

        num_internal = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        vantage_points = np.zeros((num_internal, vectors.shape[1]))
        radii = np.zeros(num_internal)
        ranges = [(0, len(ids))]
        for node in range(num_internal):
            low, high = ranges[node]
            node_vectors = unit_vectors[order[low:high]]
            # Choose the point farthest from the centroid to maximise the spread of distances.
            vantage_points[node] = node_vectors[
                np.argmin(node_vectors @ node_vectors.mean(axis=0))
            ]
            distances = _cosine_to_distance(node_vectors @ vantage_points[node])
            distance_order = np.argsort(distances, kind="stable")
            order[low:high] = order[low:high][distance_order]
            middle = (low + high) // 2
            radii[node] = distances[distance_order[middle - low]]
            ranges += [(low, middle), (middle, high)]
        return cls(
            ids[order], vectors[order], duplicate_ranks[order], vantage_points, radii
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VantagePointTree:
        return cls(**np.load(io.BytesIO(data)))


class TreeSearch:
    """Find the top ``k`` ``ids`` and ``scores`` for each query in one tree. Unfilled slots have a score of -inf.

    Each query first scans the leaf it falls into. All queries then traverse the tree as a batch. A query prunes the
    far subtree of a node if ``factor`` times its distance to the split boundary exceeds its k-th best distance.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
        skip_own: bool,
    ):
        self._tree = tree
        self._k = k
        self._factor = factor
        self._query_ids = ids if skip_own else None
        self._queries = rescale_vectors(queries)
        self._query_norms = _norms(self._queries)
        self._units = self._queries / self._query_norms[:, None]
        self._home = np.full(len(queries), -1)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.comparisons = 0
        for is_first_pass in (True, False):
            self._visit(0, 0, len(tree.ids), np.arange(len(queries)), is_first_pass)

    def _visit(
        self, node: int, low: int, high: int, queries: np.ndarray, is_first_pass: bool
    ) -> None:
        if not len(queries):
            return
        if node >= len(self._tree.radii):
            self._read_leaf(low, high, queries[self._home[queries] != node])
            if is_first_pass:
                self._home[queries] = node
            return
        signed_distance = (
            _cosine_to_distance(self._units[queries] @ self._tree.vantages[node])
            - self._tree.radii[node]
        )
        search_radius = (
            0
            if is_first_pass
            else _cosine_to_distance(self.scores[queries, -1]) / self._factor
            + _DISTANCE_TOLERANCE
        )
        middle = (low + high) // 2
        self._visit(
            2 * node + 1,
            low,
            middle,
            queries[signed_distance < search_radius],
            is_first_pass,
        )
        self._visit(
            2 * node + 2,
            middle,
            high,
            queries[signed_distance >= -search_radius],
            is_first_pass,
        )

    def _read_leaf(self, low: int, high: int, queries: np.ndarray) -> None:
        k = self._k
        # Among duplicate vectors, only the k + 1 smallest ids can appear in a result.
        rows = low + np.flatnonzero(self._tree.copies[low:high] <= k)
        ids = self._tree.ids[rows]
        vectors = self._tree.vectors[rows]
        norms = _norms(vectors)
        approx_scores = self._units[queries] @ vectors.T / norms
        self.comparisons += approx_scores.size
        if self._query_ids is not None:
            approx_scores[self._query_ids[queries, None] == ids] = -np.inf
        threshold = np.maximum(self.scores[queries, -1:], -1) - _COSINE_TOLERANCE
        query_rows, hits = np.nonzero(approx_scores >= threshold)
        query_rows = queries[query_rows]
        # Rounding in a matrix product depends on position, so rescore the candidates with a deterministic formula.
        exact_scores = (self._queries[query_rows] * vectors[hits]).sum(axis=1) / (
            self._query_norms[query_rows] * norms[hits]
        )

        updated_queries = np.unique(query_rows)
        query_rows = np.concatenate([query_rows, np.repeat(updated_queries, k)])
        candidate_ids = np.concatenate([ids[hits], self.ids[updated_queries].ravel()])
        scores = np.concatenate([exact_scores, self.scores[updated_queries].ravel()])
        order = np.lexsort((candidate_ids, -scores, query_rows))
        top_k = order[
            _positions_in_group(run_start_mask(query_rows[order])) < k
        ].reshape(-1, k)
        self.ids[updated_queries], self.scores[updated_queries] = (
            candidate_ids[top_k],
            scores[top_k],
        )
