"""A ball tree over the sparse, non-negative integer vectors of one shard, for exact inner-product search.

Every vector in a node lies within radius ``r`` of the centroid ``c``, so its score for a query ``q`` is at most
``dot(q, c) + norm(q) * r`` (Ram and Gray, 2012). Sparsity tightens this bound in two ways. Terms absent from the node
are excluded from ``norm(q)``. Each node also has a radius per term, so ``dot(q, c) + dot(q, radii)`` is a second bound.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from geoterms.llm.batches import run_bounds
from geoterms.llm.texts import splitmix64_finalize
from geoterms.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SKETCH_SIZE = 64
_LEAF_LEVELS = 2
_INITIAL_BEAM_WIDTH = 16
# Relative margin added to radii and bounds. It exceeds the rounding error of summing a billion non-negative doubles.
_ROUNDING_TOLERANCE = 2.0**-22


class Query(NamedTuple):
    """Distinct terms with their non-negative integer weights."""

    terms: np.ndarray
    weights: np.ndarray


class TopK:
    """Tracks the top ``size`` vectors with a positive score. Ties are broken by the smaller id."""

    def __init__(self, size: int) -> None:
        self._size = size
        self.scores, self.ids = np.zeros((2, 0), np.int64)
        self.scored = 0

    @property
    def least(self) -> int:
        """The minimum score required to enter the top k."""
        return self.scores[-1] if len(self.scores) == self._size else 1

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        self.scored += len(scores)
        if (meets_threshold := scores >= self.least).any():
            scores = np.append(self.scores, scores[meets_threshold])
            ids = np.append(self.ids, ids[meets_threshold])
            top_indices = np.lexsort([ids, -scores])[: self._size]
            self.scores, self.ids = scores[top_indices], ids[top_indices]


class BallTree:
    """A ball tree over CSR vectors: vector ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``terms`` and ``values``.

    ``split_weights`` scales each term when choosing splits. Nodes use 1-based heap numbering, with the vectors
    themselves as the lowest level. Values and centroids are stored sorted by term and node, so a query reads only the
    rows for its own terms.
    """

    def __init__(
        self,
        ids: np.ndarray,
        bounds: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
        split_weights: np.ndarray,
    ) -> None:
        height = max(math.ceil(math.log2(len(ids))), _LEAF_LEVELS)
        self._first_vector = 1 << height
        self._node_bits = height + 1
        vectors = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = _bisection_order(
            _sketch(vectors, terms, values * split_weights[terms], len(ids)), height
        )
        self._ids = ids[order]
        keys = (
            terms.astype(np.int64) << self._node_bits
            | np.argsort(order)[vectors] + self._first_vector
        )
        key_order = np.argsort(keys)
        self._value_keys = np.append(keys[key_order], -1)
        self._values = np.append(values[key_order], 0)

        terms = keys[key_order] >> self._node_bits
        vectors = keys[key_order] & (2 << height) - 1
        values = values[key_order] * 1.0
        vector_nodes = self._first_vector + np.arange(len(ids))
        squared_norms = np.bincount(vectors, values**2, 2 << height)[vector_nodes]
        self._radii = np.zeros(self._first_vector)
        levels = []
        for level in range(_LEAF_LEVELS, height + 1):
            runs = run_bounds(terms, vectors >> level)
            nodes = vectors[runs[:-1]] >> level
            ancestors = vector_nodes >> level
            centroids = (
                np.add.reduceat(values, runs[:-1]) / np.bincount(ancestors)[nodes]
            )
            dot_products = np.bincount(
                vectors, values * np.repeat(centroids, np.diff(runs)), 2 << height
            )[vector_nodes]
            squared_norm_sums = (
                squared_norms
                + np.bincount(nodes, centroids**2, self._first_vector)[ancestors]
            )
            np.maximum.at(
                self._radii,
                ancestors,
                np.sqrt(
                    squared_norm_sums * (1 + _ROUNDING_TOLERANCE) - 2 * dot_products
                ),
            )
            term_radii = _round_up_to_float32(
                np.maximum.reduceat(values, runs[:-1]) - centroids
            )
            levels.append(
                (
                    terms[runs[:-1]] << self._node_bits | nodes,
                    _round_up_to_float32(centroids),
                    term_radii,
                )
            )
        keys, centroids, term_radii = map(np.concatenate, zip(*levels))
        key_order = np.argsort(keys, kind="stable")
        self._node_keys = np.append(keys[key_order], -1)
        self._centroids, self._term_radii = (
            np.pad(column[key_order], (0, 1)) for column in (centroids, term_radii)
        )

    def search(self, query: Query, top_k: TopK) -> None:
        """Update ``top_k`` by branch-and-bound search, expanding the nodes with the highest upper bounds first."""
        nodes = np.ones(1, np.int64)
        beam_width = _INITIAL_BEAM_WIDTH
        bounds = self.bounds(query, nodes)
        while len(nodes):
            bound_order = np.argsort(-bounds)
            expanded = np.sort(nodes[bound_order[:beam_width]])
            pending = bound_order[beam_width:]
            is_leaf = expanded >= self._first_vector >> _LEAF_LEVELS
            if is_leaf.any():
                vectors = _descendants(expanded[is_leaf], _LEAF_LEVELS)
                vectors = vectors[vectors < self._first_vector + len(self._ids)]
                scores = (
                    query.weights
                    @ self._values[self._rows(self._value_keys, query, vectors)]
                )
                top_k.offer(scores, self._ids[vectors - self._first_vector])
            children = _descendants(expanded[~is_leaf], 1)
            nodes = np.append(nodes[pending], children)
            bounds = np.append(bounds[pending], self.bounds(query, children))
            meets_threshold = bounds >= top_k.least
            nodes = nodes[meets_threshold]
            bounds = bounds[meets_threshold]
            beam_width = beam_width + beam_width // 4

    def bounds(self, query: Query, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the scores of each node's vectors."""
        rows = self._rows(self._node_keys, query, nodes)
        weights = query.weights.astype(np.float64)
        radius_bound = np.minimum(
            np.sqrt(weights**2 @ (rows >= 0)) * self._radii[nodes],
            weights @ self._term_radii[rows],
        )
        return (weights @ self._centroids[rows] + radius_bound) * (
            1 + _ROUNDING_TOLERANCE
        )

    def _rows(self, keys: np.ndarray, query: Query, nodes: np.ndarray) -> np.ndarray:
        """Look up the row index for each query term and node. Missing keys map to -1, the sentinel row of zeros."""
        lookup_keys = query.terms[:, None] << self._node_bits | nodes
        rows = np.searchsorted(keys[:-1], lookup_keys)
        return np.where(keys[rows] == lookup_keys, rows, -1)


def _descendants(nodes: np.ndarray, levels: int) -> np.ndarray:
    return ((nodes << levels)[:, None] + np.arange(1 << levels)).ravel()


def _round_up_to_float32(values: np.ndarray) -> np.ndarray:
    return np.nextafter(values.astype(np.float32), np.float32(np.inf))


def _sketch(
    vectors: np.ndarray, terms: np.ndarray, values: np.ndarray, num_vectors: int
) -> np.ndarray:
    """Project sparse vectors to dense count sketches that approximately preserve distances."""
    hashes = splitmix64_finalize(np.arange(terms.max() + 1, dtype=np.uint64)).astype(
        np.int64
    )[terms]
    flat_indices = vectors * _SKETCH_SIZE + hashes % _SKETCH_SIZE
    return np.bincount(
        flat_indices, np.copysign(values, hashes), num_vectors * _SKETCH_SIZE
    ).reshape(num_vectors, _SKETCH_SIZE)


def _bisection_order(points: np.ndarray, height: int) -> np.ndarray:
    """Return a permutation that sorts each node's points by their projection onto the line between two distant pivots."""
    order = np.arange(len(points))
    for level in range(height, _LEAF_LEVELS, -1):
        nodes = np.arange(len(points)) >> level
        ordered_points = points[order]
        pivots = [ordered_points[nodes << level]]
        for _ in range(2):
            furthest_first = np.lexsort(
                [-np.square(ordered_points - pivots[-1]).sum(axis=1), nodes]
            )
            pivots.append(ordered_points[furthest_first[nodes << level]])
        order = order[
            np.lexsort(
                [(ordered_points * (pivots[-1] - pivots[-2])).sum(axis=1), nodes]
            )
        ]
    return order
