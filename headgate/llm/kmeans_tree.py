"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal (Muja and Lowe 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. `children` holds each node's range of child ids, which is empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split the sample until every leaf has at most `leaf_size` distinct vectors."""
        rng = np.random.default_rng(0)
        node_points = [np.unique(sample, axis=0)]
        centres = [np.zeros(sample.shape[1])]
        children = []
        while len(children) < len(node_points):
            points, node_points[len(children)] = node_points[len(children)], None
            num_clusters = min(branching, -(-len(points) // leaf_size))
            clusters = (
                _spherical_kmeans(points, num_clusters, rng) if num_clusters > 1 else []
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(node_points), len(node_points) + len(clusters)))
            for centre, cluster_points in clusters:
                centres.append(centre)
                node_points.append(cluster_points)
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if self.children[node] and len(rows):
                nearest = (vectors[rows] @ self._child_centres(node).T).argmax(axis=1)
                stack += [
                    (child, rows[nearest == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend to the nearest child and queue its siblings by distance."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.children[node]:
                distances = (-self._child_centres(node) @ query).tolist()
                (_, node), *siblings = sorted(
                    zip(distances, self.children[node], strict=True)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node

    def _child_centres(self, node: int) -> np.ndarray:
        return self.centres[self.children[node].start : self.children[node].stop]


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return up to `num_clusters` clusters as `(centre, points)` pairs."""
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        sums = (
            np.eye(num_clusters, dtype=points.dtype)[
                (points @ centres.T).argmax(axis=1)
            ].T
            @ points
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    assignments = (points @ centres.T).argmax(axis=1)
    return [
        (centres[cluster], points[assignments == cluster])
        for cluster in np.unique(assignments)
    ]
