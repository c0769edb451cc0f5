"""A hierarchical spherical k-means tree with best-bin-first search (Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 8
_MIN_SAMPLES_PER_CHILD = 4


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A k-means tree rooted at node 0. Nodes have a unit centroid and a range of ``children``, empty for a leaf."""

    centroids: np.ndarray
    children: list[range]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if len(indices) and self.children[node]:
                nearest = self._closeness(node, vectors[indices]).argmax(axis=1)
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the unexplored branch nearest to the query."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            for branch in zip(
                (-self._closeness(node, query)).tolist(),
                self.children[node],
                strict=True,
            ):
                heapq.heappush(queue, branch)

    def _closeness(self, node: int, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors
            @ self.centroids[self.children[node].start : self.children[node].stop].T
        )


def fit_tree(
    sample: np.ndarray, samples_per_leaf: float, branching_factor: int
) -> KMeansTree:
    """Recursively split the sample with spherical k-means until each cluster is small enough or cannot be split."""
    rng = np.random.default_rng(0)
    leaf_size = max(samples_per_leaf, _MIN_SAMPLES_PER_CHILD)
    centroids = [np.zeros(sample.shape[1])]
    children = []
    clusters = [np.arange(len(sample))]
    points = l2_normalize(sample)
    while len(children) < len(clusters):
        indices = clusters[len(children)]
        num_clusters = min(branching_factor, math.ceil(len(indices) / leaf_size))
        subclusters = (
            _split_cluster(points[indices], num_clusters, rng)
            if num_clusters > 1
            else []
        )
        children.append(range(len(clusters), len(clusters) + len(subclusters)))
        centroids += [centroid for centroid, _ in subclusters]
        clusters += [indices[members] for _, members in subclusters]
    return KMeansTree(np.array(centroids), children)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _split_cluster(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each cluster's centroid and membership mask, or an empty list if all points fall into one cluster."""
    centroids = rng.permutation(np.unique(points, axis=0))[:num_clusters]
    for _ in range(_LLOYD_ITERATIONS):
        members = (points @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        members = members[members.any(axis=1)]
        centroids = l2_normalize(members @ points)
    return list(zip(centroids, members, strict=True)) if len(centroids) > 1 else []
