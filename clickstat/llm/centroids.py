"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour graph."""

from __future__ import annotations

import numpy as np

from clickstat.llm.arrays import RaggedArray, sizes_to_offsets

GRAPH_DEGREE = 32
ENTRY_POINTS = 32
SEARCH_ROWS = 512


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute all squared Euclidean distances by one matrix product, subject to rounding error."""
    distances = points @ (-2 * others.T)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += np.einsum("ij,ij->i", others, others)
    return np.maximum(distances, 0, out=distances)


def paired_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance between corresponding rows of two arrays."""
    return np.sqrt(np.square(points - others).sum(axis=-1))


def _bisect(points: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Compute ``k`` centroids by bisecting k-means, splitting so that clusters have equal sizes."""
    if k == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (k // 2) // k
    direction = rng.standard_normal(points.shape[1])
    for _ in range(6):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, k // 2, rng) + _bisect(right, k - k // 2, rng)


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` distinct centroids with similar cluster sizes to a non-empty sample.

    Centroids with nearby indices are close in space.
    """
    centroids = np.array(_bisect(sample, min(k, len(sample)), np.random.default_rng(0)))
    for _ in range(3):
        batches = np.array_split(sample, 1 + len(sample) // SEARCH_ROWS)
        nearest = np.concatenate(
            [squared_distances(batch, centroids).argmin(1) for batch in batches]
        )
        _, cluster_ids, sizes = np.unique(
            nearest, return_inverse=True, return_counts=True
        )
        centroids = np.zeros((len(sizes), sample.shape[1]))
        np.add.at(centroids, cluster_ids, sample / sizes[cluster_ids, None])
    return centroids


class CentroidGraph:
    """A nearest-neighbour graph over the centroids.

    Each centroid also links to the next by index, which keeps the graph connected. In high
    dimensions, a few hubs dominate the neighbour lists and outliers would get no incoming edges.
    To reduce hubness, distances are offset by the target's mean distance to its own neighbours.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids, count = centroids, len(centroids)
        batches = np.array_split(np.arange(count), 1 + count // SEARCH_ROWS)
        mean_knn_distances = np.zeros(count)
        neighbours = []
        for rows in batches:
            distances = np.sort(squared_distances(centroids[rows], centroids))
            mean_knn_distances[rows] = distances[:, :GRAPH_DEGREE].mean(axis=1)
        for rows in batches:
            distances = (
                squared_distances(centroids[rows], centroids) - mean_knn_distances
            )
            distances[np.arange(len(rows)), rows] = np.inf
            distances[np.arange(len(rows)), (rows + 1) % count] = -np.inf
            neighbours.append(np.argsort(distances, axis=1)[:, :GRAPH_DEGREE].copy())
        self.links = np.concatenate(neighbours)
        self.entries = np.unique(
            np.linspace(0, count - 1, ENTRY_POINTS).astype(np.int64)
        )

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``width`` nearest centroids found by beam search, with distances.

        All points are searched together, so memory usage is O(points * centroids).
        """
        shape = len(points), min(width, len(self.centroids))
        best = np.zeros(shape, np.int64)
        distances = np.full(shape, np.inf)
        is_open = np.zeros(shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        rows = np.arange(len(points))
        candidates = np.tile(self.entries, (len(points), 1))
        while len(rows):
            is_new = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            new_distances = np.full(candidates.shape, np.inf)
            point_indices = np.repeat(rows, is_new.sum(axis=1))
            new_distances[is_new] = paired_distances(
                points[point_indices], self.centroids[candidates[is_new]]
            )
            order = np.argsort(
                np.hstack([distances[rows], new_distances]), kind="stable"
            )[:, : shape[1]]
            for current, added in (
                (best, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                current[rows] = np.take_along_axis(
                    np.hstack([current[rows], added]), order, axis=1
                )
            rows = rows[is_open[rows].any(axis=1)]
            nearest_open = is_open[rows].argmax(axis=1)
            is_open[rows, nearest_open] = False
            candidates = self.links[best[rows, nearest_open]]
        return best, distances

    def assign(
        self, points: np.ndarray, replicas: int, boundary_ratio: float
    ) -> RaggedArray:
        """Assign each point to the posting lists of up to ``replicas`` nearby centroids.

        A centroid qualifies if it is at most ``boundary_ratio`` times as far as the nearest one.
        """
        list_ids, distances = (
            result[:, :replicas] for result in self.search(points, 2 * replicas + 2)
        )
        is_assigned = distances <= boundary_ratio * distances[:, :1]
        return RaggedArray(
            list_ids[is_assigned].astype(np.int32),
            sizes_to_offsets(is_assigned.sum(axis=1)),
        )
