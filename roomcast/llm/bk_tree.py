"""Array-backed forests of BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each edge is labelled with the Hamming distance between child and parent. By the triangle
inequality, a probe at distance ``d`` from a node can find neighbours only in the subtrees whose
edge labels range from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roomcast.llm.arrays import ranges

HASH_BITS = 64
_NUM_EDGE_LABELS = HASH_BITS + 1
_VISIT_BATCH_SIZE = 2**17


class BkForest(NamedTuple):
    """One BK-tree per distinct value in the sorted ``cells``, rooted at that cell's first node.

    Edges are encoded as ``parent * 65 + distance`` and sorted, so a node's edges are contiguous.
    """

    cells: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, cells: np.ndarray, fingerprints: np.ndarray) -> BkForest:
        """Bulk-insert fingerprints level by level. The first node on an edge becomes its child."""
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        fingerprints = fingerprints[order]
        roots = np.searchsorted(cells, cells)
        pending = np.flatnonzero(roots != np.arange(len(cells)))
        parents = roots[pending]
        edges = [pending[:0]]
        children = [pending[:0]]
        while len(pending):
            edge_keys = parents * _NUM_EDGE_LABELS + hamming_distance(
                fingerprints[pending], fingerprints[parents]
            )
            new_edges, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = np.delete(pending[first_idx][inverse_idx], first_idx)
            pending = np.delete(pending, first_idx)
        order = np.argsort(np.hstack(edges))
        return cls(
            cells,
            fingerprints,
            *(np.hstack(levels)[order] for levels in (edges, children)),
        )

    def visits(
        self, cells: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search each probe's cell, yielding batches of (probe indices, visited nodes, distances)."""
        probes = np.flatnonzero(np.isin(cells, self.cells))
        stack = [(probes, np.searchsorted(self.cells, cells[probes]))]
        while stack:
            probes, nodes = stack.pop()
            distances = hamming_distance(fingerprints[probes], self.fingerprints[nodes])
            yield probes, nodes, distances
            label_bounds = (
                np.maximum(distances - radius, 0),
                np.minimum(distances + radius, HASH_BITS) + 1,
            )
            edge_start, edge_end = (
                np.searchsorted(self.edges, nodes * _NUM_EDGE_LABELS + bound)
                for bound in label_bounds
            )
            edge_indices = ranges(edge_start, edge_end - edge_start)
            for start in range(0, len(edge_indices.values), _VISIT_BATCH_SIZE):
                batch = slice(start, start + _VISIT_BATCH_SIZE)
                stack.append(
                    (
                        probes[edge_indices.rows[batch]],
                        self.children[edge_indices.values[batch]],
                    )
                )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
