"""IVF-PQ: a coarse quantizer for inverted lists and a residual product quantizer (Jegou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemill.llm.vectors import squared_distances

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer with one row of ``centroids`` per inverted list and one of ``codebooks`` per subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> Quantizer:
        centroids = _fit_kmeans(sample, lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        splits = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
        return cls(
            centroids,
            [_fit_kmeans(subvectors, _CODEBOOK_SIZE) for subvectors in splits],
        )

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's inverted list id, the PQ codes of its residual, and its reconstruction error."""
        list_ids = _nearest_centroids(vectors, self.centroids)
        residuals = vectors - self.centroids[list_ids]
        codes = [
            _nearest_centroids(subvectors, codebook)
            for subvectors, codebook in self._by_subspace(residuals)
        ]
        reconstructed = np.hstack(
            [
                codebook[subspace_codes]
                for codebook, subspace_codes in zip(self.codebooks, codes)
            ]
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def lists_within(
        self, vectors: np.ndarray, list_ids: np.ndarray, distance: float
    ) -> np.ndarray:
        """Return a vector-by-list mask of the lists whose boundary is within ``distance`` of the vector.

        The boundary is the hyperplane bisecting that list's centroid and the centroid of the vector's own list.
        """
        sq_distances = squared_distances(vectors, self.centroids)
        margins = sq_distances - sq_distances[np.arange(len(vectors)), list_ids, None]
        return margins <= 2 * distance * np.sqrt(
            squared_distances(self.centroids[list_ids], self.centroids)
        )

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute distances from one list's encoded vectors (rows) to exact queries (columns) using lookup tables."""
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        for (subvectors, codebook), subspace_codes in zip(
            self._by_subspace(residuals), codes.T
        ):
            sq_distances += squared_distances(codebook.astype(np.float32), subvectors)[
                subspace_codes
            ]
        return np.sqrt(sq_distances)

    def _by_subspace(self, residuals: np.ndarray) -> zip:
        return zip(
            np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks
        )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // 1024 + 1)
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` centroids with Lloyd's algorithm, initialized from the first distinct points."""
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:k]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        centroids = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids
        )
    return centroids
