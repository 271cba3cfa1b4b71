"""Balanced k-means centroids and an in-memory graph for approximate nearest-centroid search."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

_BRANCHES = 16
_LLOYD_STEPS = 8
_GRAPH_DEGREE = 16
_BLOCK_CELLS = 1 << 22


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, subject to floating-point rounding error."""
    squared_norm_sums = np.square(left).sum(1)[:, None] + np.square(right).sum(1)
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and squared distances of each vector's ``k`` nearest centroids, in order."""
    k = min(k, len(centroids))
    indices, distances = [], []
    for block in np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _BLOCK_CELLS
    ):
        block_distances = squared_distances(block, centroids)
        nearest = np.sort(np.argpartition(block_distances, k - 1)[:, :k])
        order = np.argsort(
            np.take_along_axis(block_distances, nearest, 1), kind="stable"
        )
        indices.append(np.take_along_axis(nearest, order, 1))
        distances.append(np.take_along_axis(block_distances, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(distances)


def fit_balanced_centroids(
    sample: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit about ``num_centroids`` centroids by repeatedly splitting oversized clusters."""
    target_size = len(sample) / num_centroids
    centroids, pending = [], [sample]
    while pending:
        members = pending.pop()
        k = min(_BRANCHES, len(members), round(len(members) / target_size))
        labels = _balanced_split(members, k, rng) if k > 1 else np.zeros(1)
        if len(np.unique(labels)) == 1:
            centroids.append(members.mean(0))
        else:
            pending += [members[labels == label] for label in np.unique(labels)]
    return np.array(centroids)


def _balanced_split(
    members: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with a per-cluster penalty that increases while the cluster is oversized."""
    centroids = members[rng.choice(len(members), k, replace=False)]
    penalties = np.zeros(k)
    for _ in range(_LLOYD_STEPS):
        distances = squared_distances(members, centroids)
        labels = (distances + penalties).argmin(1)
        sizes = np.bincount(labels, minlength=k)
        farthest = members[distances.min(1).argmax()]
        for label in range(k):
            centroids[label] = (
                members[labels == label].mean(0) if sizes[label] else farthest
            )
        median_gap = np.median(np.diff(np.partition(distances, 1)[:, :2]))
        penalties += 0.5 * median_gap * np.clip(sizes * k / len(members) - 1, -1, 1)
    return labels


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of centroids with bidirectional nearest-neighbour edges and a few long-range ones."""

    centroids: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        num_centroids = len(centroids)
        nearest, _ = nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)
        skip_offsets = 4 ** np.arange(math.ceil(math.log(num_centroids, 4)))
        adjacency = [
            {*row, *((i + skip_offsets) % num_centroids).tolist()}
            for i, row in enumerate(nearest.tolist())
        ]
        for node, row in enumerate(nearest.tolist()):
            for neighbour in row:
                adjacency[neighbour].add(node)
        return cls(centroids, [np.array(sorted(row), np.int32) for row in adjacency])

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest centroids by best-first search, with distances."""
        unvisited = np.ones(len(self.centroids), bool)
        frontier: list[tuple[float, int]] = [(0.0, 0)]
        nearest: list[tuple[float, int]] = []
        while frontier:
            distance, node = heapq.heappop(frontier)
            if len(nearest) == beam_width and distance > -nearest[0][0]:
                break
            neighbours = self.links[node][unvisited[self.links[node]]]
            unvisited[neighbours] = False
            distances = np.linalg.norm(self.centroids[neighbours] - query, axis=1)
            for distance, neighbour in zip(distances.tolist(), neighbours.tolist()):
                if len(nearest) < beam_width or distance < -nearest[0][0]:
                    heapq.heappush(frontier, (distance, neighbour))
                    push = (
                        heapq.heappush
                        if len(nearest) < beam_width
                        else heapq.heapreplace
                    )
                    push(nearest, (-distance, neighbour))
        negated_distances, nodes = zip(*sorted(nearest, reverse=True))
        return np.array(nodes), -np.array(negated_distances)
