"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for integer inner product range queries.

An extra coordinate maps all rows onto a sphere of radius ``R``. The distance from a query ``q`` to
a row is then ``sqrt(|q|^2 + R^2 - 2 * score)``, so a score range is an annulus around the query.

Each node assigns rows to their nearest split point, and each split point stores its distance range
to every subtree. A subtree is pruned if any of those ranges cannot intersect the annulus. Distances
are used only for conservative pruning; leaves are scored with exact integer arithmetic.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ARITY = 8
LEAF_ROWS = 256
LEAF = -1
# Scores are clamped to [-MAX_SCORE, MAX_SCORE].
MAX_SCORE = 2**63 - 1
# Relative to the vector norms; much larger than any floating-point rounding error in a distance.
_DISTANCE_TOLERANCE = 1e-5


class RangeQueries(NamedTuple):
    """A batch of queries for other rows with a score in ``[low, high]``.

    ``same_label`` selects whether a match must have the query's label or a different one.
    """

    ids: np.ndarray
    labels: np.ndarray
    same_label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    vectors: np.ndarray


class Gnat(NamedTuple):
    """An array-backed GNAT: rows in tree order, plus search metadata per node and subtree.

    Vectors are integers stored as floats. Subtree ``j`` of a node covers the rows from
    ``spans[node, j]`` to ``spans[node, j + 1]``, and ``ranges[node, :, i, j]`` holds their minimum
    and maximum distance from the augmented split point ``splits[node, i]``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    splits: np.ndarray
    ranges: np.ndarray
    spans: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ) -> Gnat:
        sq_norms = _squared_norms(vectors)
        points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        order = np.arange(len(ids))
        rng = np.random.default_rng(0)
        nodes = []
        max_leaf_size = max(leaf_rows, ARITY)
        internal_spans = [(0, len(ids))] if len(ids) > max_leaf_size else []
        while len(nodes) < len(internal_spans):
            start, end = internal_spans[len(nodes)]
            splits, ranges, subtree_order, spans = _split_node(
                points[order[start:end]], rng
            )
            order[start:end], spans = order[start:end][subtree_order], spans + start
            oversized = np.flatnonzero(np.diff(spans) > max_leaf_size)
            children = np.full(ARITY, LEAF)
            children[oversized] = len(internal_spans) + np.arange(len(oversized))
            internal_spans += zip(spans[oversized], spans[oversized + 1])
            nodes.append((splits, ranges, spans, children))
        node_arrays = (np.array([node[i] for node in nodes]) for i in range(4))
        return cls(ids[order], labels[order], vectors[order], *node_arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> Gnat:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def best(
        self, queries: RangeQueries, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of each query's top ``k`` rows.

        Ties go to the smaller id. Once a query has ``k`` matches, its lower bound is raised to the
        lowest of their scores.
        """
        shape = len(queries.ids), k
        ids = np.full(shape, np.iinfo(np.int64).max)
        scores = np.repeat(queries.low, k)
        scores = scores.reshape(shape)
        is_found = np.zeros(shape, bool)
        for query_idx, rows in self.leaves(queries._replace(low=scores[:, -1])):
            leaf_scores = inner_products(queries.vectors[query_idx], self.vectors[rows])
            label_matches = self.labels[rows] == queries.labels[query_idx, None]
            is_match = label_matches == queries.same_label[query_idx, None]
            is_match &= (leaf_scores >= scores[query_idx, -1:]) & (
                leaf_scores <= queries.high[query_idx, None]
            )
            is_match &= (leaf_scores > scores[query_idx, -1:]) | (
                self.ids[rows] <= ids[query_idx, -1:]
            )
            is_match &= self.ids[rows] != queries.ids[query_idx, None]

            (new_queries, new_rows), (prev_queries, prev_ranks) = np.nonzero(
                is_match
            ), np.nonzero(is_found[query_idx])
            all_queries = query_idx[np.append(prev_queries, new_queries)]
            all_ids = np.append(
                ids[query_idx[prev_queries], prev_ranks], self.ids[rows][new_rows]
            )
            all_scores = np.append(
                scores[query_idx[prev_queries], prev_ranks], leaf_scores[is_match]
            )
            order = np.lexsort((all_ids, -all_scores, all_queries))
            ranks = np.arange(len(order)) - np.searchsorted(
                all_queries[order], all_queries[order]
            )
            order, ranks = order[ranks < k], ranks[ranks < k]
            slots = all_queries[order], ranks
            ids[slots], scores[slots], is_found[slots] = (
                all_ids[order],
                all_scores[order],
                True,
            )
        return np.nonzero(is_found)[0], ids[is_found], scores[is_found]

    def leaves(self, queries: RangeQueries) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield, for each leaf, the indices of the queries that cannot prune it and its row slice.

        The caller may raise ``queries.low`` between leaves to narrow the rest of the search.
        """
        query_sq_norms = _squared_norms(queries.vectors)
        sq_norm_sums = query_sq_norms + _squared_norms(self.vectors).max()
        tolerance = _DISTANCE_TOLERANCE * np.sqrt(sq_norm_sums)

        def score_to_radius(query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(sq_norm_sums[query_idx] - 2.0 * scores, 0))

        valid_idx = np.flatnonzero(queries.low <= queries.high)
        stack = [
            (
                0 if len(self.spans) else LEAF,
                slice(0, len(self.ids)),
                valid_idx,
                0,
                np.inf,
            )
        ]
        while stack:
            node, rows, query_idx, lower_bound, upper_bound = stack.pop()
            low = queries.low[query_idx]
            high = queries.high[query_idx]
            inner_radius = (
                score_to_radius(query_idx, np.where(high < MAX_SCORE, high, np.inf))
                - tolerance[query_idx]
            )
            outer_radius = (
                score_to_radius(query_idx, np.where(low > -MAX_SCORE, low, -np.inf))
                + tolerance[query_idx]
            )
            query_idx = query_idx[
                (lower_bound <= outer_radius) & (upper_bound >= inner_radius)
            ]
            if len(query_idx) and node == LEAF:
                yield query_idx, rows
            elif len(query_idx):
                augmented = np.pad(queries.vectors[query_idx], ((0, 0), (0, 1)))
                distances = _pairwise_distances(augmented, self.splits[node])[
                    :, :, None
                ]
                range_min, range_max = self.ranges[node]
                lower_bound = np.maximum(
                    range_min - distances, distances - range_max
                ).max(axis=1)
                upper_bound = (distances + range_max).min(axis=1)
                for j, child in enumerate(self.children[node]):
                    rows = slice(*self.spans[node, j : j + 2])
                    stack.append(
                        (child, rows, query_idx, lower_bound[:, j], upper_bound[:, j])
                    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products between the rows of two integer-valued matrices."""
    if (
        np.sqrt(_squared_norms(left).max()) * np.sqrt(_squared_norms(right).max())
        < 2**52
    ):
        return (left @ right.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(left) @ to_python_int(right).T)
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


def _split_node(points: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Partition points into subtrees around well-separated split points.

    Returns the split points, their distance ranges, the row order by subtree and the subtree spans.
    """
    candidates = rng.permutation(len(points))[: 3 * ARITY]
    candidate_distances = _pairwise_distances(points[candidates], points[candidates])
    selected = [0]
    np.fill_diagonal(candidate_distances, -1)
    while len(selected) < ARITY:
        selected.append(candidate_distances[selected].min(axis=0).argmax())
    splits = candidates[selected]

    distances = _pairwise_distances(points, points[splits])
    # Break ties randomly so that duplicate vectors are also split evenly.
    subtree = (distances <= distances.min(axis=1, keepdims=True)) * (
        1 + rng.random(distances.shape)
    )
    subtree = subtree.argmax(axis=1)
    subtree[splits] = np.arange(ARITY)
    order = np.argsort(subtree, kind="stable")
    spans = np.searchsorted(subtree[order], np.arange(ARITY + 1))
    ranges = [
        ufunc.reduceat(distances[order], spans[:-1]).T
        for ufunc in (np.minimum, np.maximum)
    ]
    return points[splits], np.array(ranges), order, spans


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
