"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import numpy as np

from lessonlake.llm.arrays import sizes_to_offsets, concat_ranges

BASE = 1.3
LEAF_POINTS = 32
NO_SCORE = -(2**63) + 1


def distances(points: np.ndarray, centre: np.ndarray | float) -> np.ndarray:
    """Return the Euclidean distance from each point to `centre`, or to the corresponding row if it is 2-D."""
    deltas = np.subtract(points, centre, dtype=np.float64)
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def inner_product_upper_bound(
    products: np.ndarray,
    norm: float,
    radius: float,
    norms: np.ndarray,
    radii: np.ndarray,
):
    """Return upper bounds on the inner products between points in one ball and points in each of several others.

    Each ball is described by its centre's norm and its radius. `products` holds the inner products of the centres.
    """
    tolerance = 1e-9 * (norm + radius) * (norms + radii)
    return products + radius * norms + (norm + radius) * radii + tolerance


class CoverTree:
    """A hierarchy of nested epsilon-nets over a set of points. Node 0 is the root.

    Each node is centred on a point and covers its points within `radius`. Its children cover them within
    `radius / BASE` and are separated by more than that distance. The first child shares its parent's centre.
    A node is a leaf if it has at most `leaf_points` points, or if they are identical or so sparse that most
    children would be singletons. Node `n` has `count[n]` points, listed in `order` from offset `first[n]`, and
    `children[n]` child nodes starting at `first_child[n]`.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> None:
        self.points = points
        self.order = np.arange(len(points))
        coords = points.astype(np.float64)
        spans = [(0, len(points))]
        radii = []
        child_counts = []
        for start, count in spans:
            members = self.order[start : start + count]
            radius = (
                distances(coords[members], coords[members[0]]).max()
                if count > 1
                else 0.0
            )
            clusters = (
                _greedy_net(coords[members], radius / BASE)
                if count > leaf_points and radius > 0
                else []
            )
            if clusters:
                members[:] = members[np.concatenate(clusters)]
                sizes = [len(cluster) for cluster in clusters]
                spans.extend(
                    zip((start + sizes_to_offsets(sizes)).tolist(), sizes, strict=False)
                )
            radii.append(radius)
            child_counts.append(len(clusters))
        self.first, self.count = np.array(spans).T
        self.centre = coords[self.order[self.first]]
        self.radius = np.array(radii)
        self.norm = distances(self.centre, 0.0)
        self.children = np.array(child_counts)
        self.first_child = 1 + sizes_to_offsets(self.children)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points under the given nodes."""
        return self.order[concat_ranges(self.first[nodes], self.count[nodes])]


def _greedy_net(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Build a greedy epsilon-net and return the point indices of each cluster, centre first.

    Each iteration takes the first uncovered point as a centre and assigns it all uncovered points within `radius`.
    Returns an empty list once clusters are mostly singletons, as happens in high dimensions. Computing bounds for
    such a net costs as much as the inner products it could prune, so the points are better left in one leaf.
    """
    points = points - points[0]
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    uncovered = np.ones(len(points), bool)
    clusters = []
    n_covered = 0
    while n_covered < len(points):
        centre = uncovered.argmax()
        in_radius = (
            half_sq_norms - points @ points[centre]
            <= radius * radius / 2 - half_sq_norms[centre]
        )
        clusters.append((in_radius & uncovered).nonzero()[0])
        uncovered[clusters[-1]] = False
        n_covered += len(clusters[-1])
        if len(clusters) >= LEAF_POINTS and n_covered < 2 * len(clusters):
            return []
    return clusters


class DualTreeSearch:
    """Find the top `k` points by integer inner product for each query, breaking ties by the smaller id.

    Both trees are traversed together. A data node is pruned for a group of queries once its upper bound falls
    below the group's lowest kth-best score. `lower_bounds` are scores that each query is already known to reach
    k times elsewhere. Points with the query's own id are excluded. Unfilled result slots have the score `NO_SCORE`.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        lower_bounds: np.ndarray,
        data: CoverTree,
        ids: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._query_ids = query_ids
        self._floors = lower_bounds.copy()
        self._data, self._data_ids, self._k = data, ids, k
        # float64 multiplication is much faster than int64, and is exact as long as no sum exceeds 2 ** 53.
        max_product = (queries.norm[0] + queries.radius[0]) * (
            data.norm[0] + data.radius[0]
        )
        dtype = np.float64 if max_product < 2.0**52 else np.int64
        self._query_points = queries.points.astype(dtype)
        self._data_points = data.points.astype(dtype)
        self.scores = np.full((len(query_ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.products = 0

        stack = [(0, np.array([0]))]
        while stack:
            node, candidates = stack.pop()
            group = queries.members(np.array([node]))
            candidates, bounds = self._descend(
                node, candidates, self._floors[group].min()
            )
            if queries.children[node] and len(candidates):
                stack += [
                    (child, candidates)
                    for child in range(*queries.first_child[node : node + 2])
                ]
            else:
                self._scan(group, candidates, bounds)

    def _descend(
        self, node: int, candidates: np.ndarray, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune data nodes and expand those with a larger radius than the query node, or all at a query leaf."""
        queries, data = self._queries, self._data
        ball = queries.norm[node], queries.radius[node]
        max_radius = queries.radius[node] if queries.children[node] else 0.0
        frontier, frontier_bounds = [], []
        while len(candidates):
            products = data.centre[candidates] @ queries.centre[node]
            bounds = inner_product_upper_bound(
                products, *ball, data.norm[candidates], data.radius[candidates]
            )
            candidates = candidates[bounds >= min_score]
            bounds = bounds[bounds >= min_score]
            to_expand = (data.children[candidates] > 0) & (
                data.radius[candidates] > max_radius
            )
            frontier.append(candidates[~to_expand])
            frontier_bounds.append(bounds[~to_expand])
            candidates = concat_ranges(
                data.first_child[candidates[to_expand]],
                data.children[candidates[to_expand]],
            )
        return np.concatenate(frontier), np.concatenate(frontier_bounds)

    def _scan(self, group: np.ndarray, leaves: np.ndarray, bounds: np.ndarray) -> None:
        """Score a query leaf against data leaves in batches of increasing size, highest upper bound first."""
        order, batch_size = np.argsort(-bounds), self._k
        while len(order):
            points = self._data.members(leaves[order[:batch_size]])
            for query_chunk in np.array_split(
                group, len(group) * len(points) // 1_000_000 + 1
            ):
                self._score(query_chunk, points)
            order = order[batch_size:]
            batch_size = 8 * batch_size
            order = order[bounds[order] >= self._floors[group].min()]

    def _score(self, group: np.ndarray, points: np.ndarray) -> None:
        scores = (self._query_points[group] @ self._data_points[points].T).astype(
            np.int64
        )
        ids = self._data_ids[points]
        self.products += scores.size
        scores[self._query_ids[group, None] == ids] = NO_SCORE
        row, column = np.nonzero(scores >= self._floors[group, None])
        scores = np.append(self.scores[group], scores[row, column])
        ids = np.append(self.ids[group], ids[column])
        row = np.append(np.arange(len(group)).repeat(self._k), row)
        row_offsets = sizes_to_offsets(np.bincount(row))[:-1]
        top_k = np.lexsort((ids, -scores, row))[
            row_offsets[:, None] + np.arange(self._k)
        ]
        self.scores[group], self.ids[group] = scores[top_k], ids[top_k]
        self._floors[group] = np.maximum(self._floors[group], self.scores[group, -1])
