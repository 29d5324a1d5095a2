"""Hierarchical k-means tree over unit vectors, based on Muja and Lowe (2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A tree with nodes numbered breadth-first from the root (0), each with a centroid and a range of child ids."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching_factor: int
    ) -> KMeansTree:
        """Split the sample by spherical k-means until each leaf has about ``leaf_size`` rows, or only identical ones."""
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        children = []
        node_rows = [np.arange(len(sample))]
        while len(children) < len(node_rows):
            rows = node_rows[len(children)]
            clusters = _run_kmeans(
                sample[rows], min(branching_factor, round(len(rows) / leaf_size)), rng
            )
            children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            centroids += [centroid for centroid, _ in clusters]
            node_rows += [rows[member_indices] for _, member_indices in clusters]
        return cls(np.array(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id for each vector, found by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = (
                    vectors[rows] @ self.centres[child_ids.start : child_ids.stop].T
                ).argmax(axis=1)
                stack += [
                    (child_ids[index], rows[nearest == index])
                    for index in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue. The next descent
        starts from the nearest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                (_, node), *siblings = sorted(
                    zip(
                        (
                            self.centres[child_ids.start : child_ids.stop] @ -query
                        ).tolist(),
                        child_ids,
                    )
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _run_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the centroid and member indices of up to ``k`` clusters, or an empty list if fewer than two form."""
    if k < 2:
        return []
    distinct_vectors = np.unique(vectors, axis=0)
    centroids = distinct_vectors[rng.permutation(len(distinct_vectors))[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        sums = (assignments == np.arange(len(centroids))[:, None]) @ vectors
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), math.ulp(1)
        )
    assignments = (vectors @ centroids.T).argmax(axis=1)
    clusters = [
        (centroids[cluster_id], np.flatnonzero(assignments == cluster_id))
        for cluster_id in np.unique(assignments)
    ]
    return clusters if len(clusters) > 1 else []
