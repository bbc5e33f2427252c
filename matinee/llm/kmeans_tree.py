"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ITERATIONS = 10
# A branch's best score is estimated as its centroid's score plus this many standard deviations.
_OPTIMISM = 2.0


class KMeansTree(NamedTuple):
    """A k-means tree stored in breadth-first order, with the root at index 0. Leaves have an empty ``children`` range.

    ``spreads`` holds the standard deviation of each node's vectors around its centroid (RMS over dimensions).
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Serialise the tree to arrays, encoding each child range as (start, stop)."""
        return (
            self.centres,
            self.spreads,
            np.array(
                [(child_ids.start, child_ids.stop) for child_ids in self.children]
            ),
        )

    @classmethod
    def from_arrays(
        cls, centres: np.ndarray, spreads: np.ndarray, bounds: np.ndarray
    ) -> "KMeansTree":
        """Rebuild a tree from the output of `as_arrays`."""
        return cls(
            centres,
            spreads,
            [range(start, stop) for start, stop in bounds.astype(int).tolist()],
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = _nearest_centres(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, descending greedily and backtracking through a priority queue."""
        spread_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                estimated_scores = (
                    self.centres[child_slice] @ query
                    + spread_weight * self.spreads[child_slice]
                )
                (_, node), *siblings = sorted(
                    zip((-estimated_scores).tolist(), child_ids)
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def build_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> KMeansTree:
    """Recursively cluster ``sample`` with k-means until each leaf has at most ``leaf_size`` distinct vectors."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    node_rows = [np.arange(len(sample))]
    centres, spreads, children = [], [], []
    while len(children) < len(node_rows):
        rows = node_rows[len(children)]
        points = sample[rows]
        labels = _k_means(points, min(branching, -(-len(points) // leaf_size)), rng)
        clusters = (
            [rows[labels == label] for label in np.unique(labels)]
            if labels.min() < labels.max()
            else []
        )
        centres.append(points.mean(axis=0))
        spreads.append(np.sqrt(points.var(axis=0).mean()))
        children.append(range(len(node_rows), len(node_rows) + len(clusters)))
        node_rows += clusters
    return KMeansTree(np.array(centres), np.array(spreads), children)


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Subtract the mean centroid to avoid catastrophic cancellation in the expanded squared distance.
    origin = centres.mean(axis=0)
    shifted = centres - origin
    return np.argmax(
        (points - origin) @ shifted.T - (shifted**2).sum(axis=1) / 2, axis=1
    )


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    labels = np.zeros(len(points), int)
    centres = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_ITERATIONS if n_clusters > 1 else 0):
        labels = _nearest_centres(points, centres)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return labels
