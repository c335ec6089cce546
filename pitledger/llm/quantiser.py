"""Cell assignment and probe order for an inverted multi-index.

Based on Babenko and Lempitsky, "The inverted multi-index". Each half of a vector has its own
codebook, and a cell is a pair of centroids. Similarity is the inner product, so a half's distance
to a centroid is their negated inner product, and a cell's distance is the sum over both halves.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

KMEANS_ITERATIONS = 15


@dataclass(frozen=True)
class Quantiser:
    """Two codebooks of ``n`` centroids each. Centroids ``i`` and ``j`` form cell ``i * n + j``."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Self:
        """Run k-means on each vector half. The sample must be non-empty and in random order."""
        halves = np.array_split(sample, 2, axis=1)
        return cls(*(_kmeans(half, min(n_centroids, len(sample))) for half in halves))

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.front.shape[1] + self.back.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        front, back = np.array_split(vectors, 2, axis=1)
        return _nearest_centroids(front, self.front) * len(
            self.back
        ) + _nearest_centroids(back, self.back)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of a query to the centroids of its codebook."""
        front, back = np.array_split(query, 2)
        return -(self.front @ front), -(self.back @ back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids in ascending order of summed distance.

        With both codebooks sorted by distance, a pair can only be visited after its predecessor
        in the same row, so the heap holds at most one pair per row.
        """
        front, back = self.distances(query)
        rows = np.argsort(front, kind="stable")
        columns = np.argsort(back, kind="stable")
        front = front[rows].tolist()
        back = back[columns].tolist()
        n_centroids = len(rows)
        rows = (rows * n_centroids).tolist()
        columns = columns.tolist()
        heap = [(front[0] + back[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] + columns[column]
            if column + 1 < n_centroids:
                heapq.heappush(heap, (front[row] + back[column + 1], row, column + 1))
            if column == 0 and row + 1 < n_centroids:
                heapq.heappush(heap, (front[row + 1] + back[0], row + 1, 0))

    def share_for_recall(
        self, sample: np.ndarray, n_queries: int, k: int, recall: float
    ) -> float:
        """Estimate the fraction of index entries to scan to reach the target ``recall`` at ``k``.

        Runs a brute-force search of the sample's first rows against the rest. A larger table has
        closer neighbours, which fall in earlier cells, so the estimate is conservative at scale.
        """
        cells = self.cells(sample)
        cell_sizes = np.bincount(cells, minlength=self.cell_count)
        scan_depths = [0]
        for row, query in enumerate(sample[:n_queries]):
            nearest = np.argsort(-(sample @ query), kind="stable")[: k + 1]
            order = np.argsort(
                np.add.outer(*self.distances(query)).ravel(), kind="stable"
            )
            scan_offsets = np.empty_like(cell_sizes)
            scan_offsets[order] = np.cumsum(cell_sizes[order]) - cell_sizes[order]
            scan_depths.extend(scan_offsets[cells[nearest[nearest != row][:k]]] + 1)
        return float(np.quantile(scan_depths, recall, method="higher")) / len(sample)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run k-means, seeded with distinct points so a frequent vector takes only one centroid."""
    _, first_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.resize(np.sort(first_indices), n_centroids)]
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=n_centroids)
        sums = np.column_stack(
            [np.bincount(labels, coords, n_centroids) for coords in points.T]
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
