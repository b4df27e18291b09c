"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from creditloom.llm.arrays import sizes_to_offsets, find_run_offsets

LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes stored in breadth-first order.

    The children of node `n` are `range(children[n], children[n + 1])`. `spreads[n]` is the expected
    maximum offset of the node's vectors from its centroid along a random direction. It makes the
    scores of high-variance internal nodes comparable with those of low-variance leaves.
    """

    centroids: np.ndarray
    spreads: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split `sample` until each leaf has at most `leaf_size` vectors or only identical ones."""
        rng = np.random.default_rng(0)
        nodes = [np.arange(len(sample))]
        centroids, spreads, child_counts = [], [], []
        for members in nodes:
            vectors = sample[members]
            centroids.append(vectors.mean(axis=0))
            spreads.append(
                math.sqrt(vectors.var(axis=0).mean() * 2 * math.log(len(members)))
            )
            labels = _kmeans(
                vectors, min(branching, math.ceil(len(members) / leaf_size)), rng
            )
            clusters = [members[labels == label] for label in np.unique(labels)]
            child_counts.append(len(clusters) if len(clusters) > 1 else 0)
            nodes.extend(clusters[: child_counts[-1]])
        return cls(
            np.array(centroids), np.array(spreads), 1 + sizes_to_offsets(child_counts)
        )

    def __len__(self) -> int:
        return len(self.centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        nodes = np.zeros(len(vectors), np.int32)
        while len(
            active := np.flatnonzero(self.children[nodes] < self.children[nodes + 1])
        ):
            active = active[np.argsort(nodes[active])]
            for start, stop in pairwise(find_run_offsets(nodes[active])):
                members = active[start:stop]
                child_start, child_end = self.children[nodes[members[0]] :][:2]
                nodes[members] = child_start + _find_nearest_centroids(
                    vectors[members], self.centroids[child_start:child_end]
                )
        return nodes

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unvisited nodes."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            child_start, child_end = self.children[node : node + 2].tolist()
            if child_start == child_end:
                yield node
                continue
            scores = (
                self.centroids[child_start:child_end] @ query
                + query_norm * self.spreads[child_start:child_end]
            )
            for child, score in enumerate(scores.tolist(), child_start):
                heapq.heappush(queue, (-score, child))


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid.

    Computed row by row, so that a vector's result does not depend on its batch.
    """
    scores = np.einsum("vd,cd->vc", vectors, centroids) - (centroids**2).sum(axis=1) / 2
    return scores.argmax(axis=1)


def _kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label, using Lloyd's algorithm with k-means++ initialization."""
    seeds = [vectors[rng.integers(len(vectors))]]
    distances = np.inf
    while len(seeds) < n_clusters:
        distances = np.minimum(distances, ((vectors - seeds[-1]) ** 2).sum(axis=1))
        if not distances.any():
            break
        seeds.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
    labels = _find_nearest_centroids(vectors, np.array(seeds))
    for _ in range(LLOYD_ITERATIONS if len(seeds) > 1 else 0):
        centroids = [
            vectors[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        labels = _find_nearest_centroids(vectors, np.array(centroids))
    return labels
