"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009), for inner product search."""

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LLOYD_STEPS = 12
# A branch's priority is its centroid's score plus this many standard deviations of its members' scores.
_OPTIMISM = 2.0


class KMeansTree:
    """A k-means tree fitted to ``sample``, with up to ``leaf_size`` rows per leaf and leaves numbered depth first.

    Nodes are encoded as integers: the index of an internal node, or the bitwise complement of a leaf id.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> None:
        self.dimensions = sample.shape[1]
        self.leaf_count = 0
        self._centres: list[np.ndarray] = []
        self._spreads: list[np.ndarray] = []
        self._children: list[list[int]] = []
        rng, roots = np.random.default_rng(seed), []
        stack = [(sample, roots)]
        while stack:
            vectors, siblings = stack.pop()
            n_clusters = (
                min(branching, math.ceil(2 * len(vectors) / leaf_size))
                if len(vectors) > leaf_size
                else 1
            )
            clusters = (
                _k_means(vectors, n_clusters, rng) if n_clusters > 1 else [vectors]
            )
            if len(clusters) == 1:
                siblings.append(~self.leaf_count)
                self.leaf_count += 1
                continue
            siblings.append(len(self._children))
            self._centres.append(
                np.stack([cluster.mean(axis=0) for cluster in clusters])
            )
            self._spreads.append(
                np.sqrt([cluster.var(axis=0).mean() for cluster in clusters])
            )
            self._children.append([])
            stack += [(cluster, self._children[-1]) for cluster in reversed(clusters)]
        self._root = roots[0]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaves[indices] = ~node
            elif len(indices):
                nearest = _nearest_centres(vectors[indices], self._centres[node])
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(self._children[node])
                ]
        return leaves

    def best_leaves_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, using a priority queue of unexplored branches."""
        std_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            priorities = self._centres[node] @ query + std_weight * self._spreads[node]
            for branch in zip((-priorities).tolist(), self._children[node]):
                heapq.heappush(queue, branch)


def _k_means(
    vectors: np.ndarray, count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split vectors into at most ``count`` clusters with Lloyd's algorithm. Identical vectors share a cluster."""
    centroids = vectors[rng.choice(len(vectors), count, replace=False)]
    for _ in range(_LLOYD_STEPS):
        nearest = _nearest_centres(vectors, centroids)
        membership = nearest == np.unique(nearest)[:, None]
        centroids = (
            membership.astype(vectors.dtype)
            @ vectors
            / membership.sum(axis=1, keepdims=True)
        )
    return [vectors[mask] for mask in membership]


def _nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)
