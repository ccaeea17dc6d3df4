"""Maximum inner product search over vectors grouped into rings by distance from a pivot.

By the triangle inequality, the distance between a query and a vector is at least the difference of
their distances to the pivot. Since ``2 q.x = |q|^2 + |x|^2 - distance^2``, this lower bound on the
distance gives an upper bound on the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from objectframe.llm.batches import (
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

NO_SCORE = -np.iinfo(np.int64).max

_RING_ROWS = 256
_DOUBLE_EXACT_LIMIT = 2.0**52

# Relative tolerance for score bounds, well above their floating-point rounding error.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack integer vectors as matrix rows, zero-padding shorter vectors."""
    values, offsets = flatten_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(matrix, dtype=float).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    norm_sums = squared_norms(vectors)[:, None] + squared_norms(pivots)
    return np.sqrt(
        np.maximum(norm_sums - 2 * _products(np.asarray(vectors, float), pivots), 0)
    )


def score_upper_bound(query_norm, distance, inner, outer, max_norm) -> np.ndarray:
    """Bound the score in a ring for a query at ``distance`` from the pivot. Norms are squared."""
    gap = np.maximum(np.maximum(inner - distance, distance - outer), 0)
    norm_sum = query_norm + max_norm
    return (norm_sum - gap**2) / 2 + _TOLERANCE * (norm_sum + distance**2 + outer**2)


class Cells(NamedTuple):
    """A partitioning of the vector space into wide rings.

    For each cell, ``pivot`` holds its pivot index and ``starts`` its inner radius.
    """

    pivots: np.ndarray
    pivot: np.ndarray
    starts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, pivots: int, points_per_cell: int) -> Cells:
        """Fit cells of about ``points_per_cell`` sample points around at most ``pivots`` pivots."""
        centroids = _choose_pivots(sample, pivots) if sample.size else np.zeros((1, 0))
        pivot_distances = pairwise_distances(sample, centroids)
        labels = pivot_distances.argmin(axis=1)
        distance = pivot_distances.min(axis=1)
        starts = [
            np.unique(
                [
                    0,
                    *np.sort(distance[labels == pivot])[
                        points_per_cell::points_per_cell
                    ],
                ]
            )
            for pivot in range(len(centroids))
        ]
        return cls(
            centroids,
            offsets_to_parent_indices(lengths_to_offsets(list(map(len, starts)))),
            np.concatenate(starts),
        )

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell around its nearest pivot, and its distance to that pivot."""
        pivot_distances = pairwise_distances(vectors, self.pivots)
        pivot = pivot_distances.argmin(axis=1)
        distance = pivot_distances.min(axis=1)
        # Complex numbers sort by real then imaginary part, giving a (pivot, distance) sort key.
        cell = (self.pivot + 1j * self.starts).searchsorted(
            pivot + 1j * distance, "right"
        ) - 1
        return cell, distance


def _choose_pivots(
    sample: np.ndarray, max_pivots: int, num_iterations: int = 8
) -> np.ndarray:
    """Return at most ``max_pivots`` k-means centroids, using farthest-first initialization."""
    points = np.unique(sample, axis=0).astype(float)
    pivots = points[:1]
    min_distances = pairwise_distances(points, pivots)[:, 0]
    while len(pivots) < min(max_pivots, len(points)):
        pivots = np.vstack((pivots, points[min_distances.argmax()]))
        min_distances = np.minimum(
            min_distances, pairwise_distances(points, pivots[-1:])[:, 0]
        )
    for _ in range(num_iterations):
        _, labels = np.unique(
            pairwise_distances(points, pivots).argmin(axis=1), return_inverse=True
        )
        pivots = np.zeros((labels.max() + 1, points.shape[1]))
        np.add.at(pivots, labels, points)
        pivots /= np.bincount(labels)[:, None]
    return pivots


def search_rings(
    queries: pa.Table, entries: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and ids of each query's top ``k`` entries scoring at least its ``floor``.

    Both tables have ``id``, ``vector`` and the ``distance`` to their shared pivot. Each query
    starts at the ring matching its own distance and scans outwards, then inwards. Each scan stops
    at the first ring whose upper bound is below the query's k-th score. Results with fewer than
    ``k`` entries are padded with ``NO_SCORE``.
    """
    entries = entries.sort_by("distance")
    radii = entries["distance"].to_numpy()
    ids = entries["id"].to_numpy()
    distance = queries["distance"].to_numpy()
    query_ids = queries["id"].to_numpy()
    query_vectors = as_matrix(queries["vector"])
    vectors = as_matrix(entries["vector"])
    norms = squared_norms(query_vectors)
    max_norm = squared_norms(vectors).max(initial=0)
    if max(norms.max(initial=0), max_norm) < _DOUBLE_EXACT_LIMIT:
        query_vectors = query_vectors.astype(float)
        vectors = vectors.astype(float)

    top_k = _TopKCandidates(queries["floor"].to_numpy(), k)
    starts = np.arange(0, len(entries), _RING_ROWS)
    initial_starts = (
        np.maximum(radii[starts].searchsorted(distance, "right") - 1, 0) * _RING_ROWS
    )
    for scan_order, in_range in ((starts, np.less_equal), (starts[::-1], np.greater)):
        is_active = np.ones(len(queries), bool)
        for start in scan_order:
            ring = slice(start, start + _RING_ROWS)
            query_idx = np.flatnonzero(is_active & in_range(initial_starts, start))
            bound = score_upper_bound(
                norms[query_idx],
                distance[query_idx],
                radii[start],
                radii[ring][-1],
                max_norm,
            )
            can_improve = bound >= top_k.floor[query_idx]
            # A query may fall in the gap after its initial ring and be closer to the next one.
            is_active[
                query_idx[~can_improve & (initial_starts[query_idx] != start)]
            ] = False
            query_idx = query_idx[can_improve]
            scores = _products(query_vectors[query_idx], vectors[ring]).astype(np.int64)
            scores[query_ids[query_idx, None] == ids[ring]] = NO_SCORE
            top_k.offer(query_idx, scores, ids[ring])
    return top_k.scores, top_k.ids


class _TopKCandidates:
    """Tracks each query's top-k candidates and the minimum score (``floor``) for new ones."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floor = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        eligible = scores >= self.floor[query_idx, None]
        improved = eligible.any(axis=1)
        query_idx = query_idx[improved]
        scores = np.where(eligible[improved], scores[improved], NO_SCORE)
        ids = np.hstack((self.ids[query_idx], np.broadcast_to(ids, scores.shape)))
        scores = np.hstack((self.scores[query_idx], scores))
        top_idx = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_idx, axis=1)
        self.floor[query_idx] = np.maximum(
            self.floor[query_idx], self.scores[query_idx, -1]
        )


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    num_dims = min(left.shape[1], right.shape[1])
    return left[:, :num_dims] @ right[:, :num_dims].T
