"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

_ITERATIONS = 10


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking of centroids."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means and return the centroids of the non-empty clusters and each point's cluster label."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_ITERATIONS):
        labels = _relative_squared_distances(points, centroids).argmin(axis=1)
        centroids = np.stack(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    non_empty, labels = np.unique(
        _relative_squared_distances(points, centroids).argmin(axis=1),
        return_inverse=True,
    )
    return centroids[non_empty], labels


@dataclass(frozen=True)
class KMeansTree:
    """A tree rooted at node 0. ``splits`` maps each internal node to its first child and its children's centroids."""

    splits: dict[int, tuple[int, np.ndarray]]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching_factor: int, leaf_size: int
    ) -> "KMeansTree":
        """Split nodes until no leaf has more than ``leaf_size`` distinct points."""
        rng = np.random.default_rng(0)
        splits, num_nodes, stack = {}, 1, [(0, np.unique(points, axis=0))]
        while stack:
            node, members = stack.pop()
            if len(members) <= leaf_size:
                continue
            centroids, labels = _kmeans(
                members, min(branching_factor, math.ceil(len(members) / leaf_size)), rng
            )
            if len(centroids) > 1:
                splits[node] = num_nodes, centroids
                stack += [
                    (num_nodes + child, members[labels == child])
                    for child in range(len(centroids))
                ]
                num_nodes += len(centroids)
        return cls(splits)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self.splits:
                first_child, centroids = self.splits[node]
                labels = _relative_squared_distances(points[indices], centroids).argmin(
                    axis=1
                )
                stack += [
                    (first_child + child, indices[labels == child])
                    for child in np.unique(labels).tolist()
                ]
            else:
                leaves[indices] = node
        return leaves

    def best_bins_first(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting each descent from the nearest unexplored branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self.splits:
                first_child, centroids = self.splits[node]
                (_, node), *unexplored = sorted(
                    zip(
                        _relative_squared_distances(point, centroids).tolist(),
                        count(first_child),
                    )
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node
