"""Inverted file index with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

SUBSPACE_DIMENSIONS = 8
CODEBOOK_SIZE = 256
KMEANS_ITERATIONS = 8
KMEANS_ROWS_PER_LIST = 16
# Point-to-centroid distances computed per block, which bounds memory regardless of the number of lists.
BLOCK_CELLS = 1 << 20
# Codes per lookup batch, small enough to keep their sums in the CPU cache.
LOOKUP_ROWS = 256
# Added to every bound to allow for float32 rounding error.
ROUNDING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ProductQuantiser:
    """Holds the coarse ``centroids`` of the inverted lists and the per-subspace ``codebooks`` for residuals."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Self:
        """Initialise centroids from the first vectors of a shuffled sample and train codebooks on the rest.

        With enough vectors per list, k-means refines the centroids. Otherwise the sampled vectors are used as is,
        since they already follow the data density, so a sample can seed nearly as many lists as it has vectors.
        """
        points = _resize_vectors(
            sample, -(-sample.shape[1] // SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS
        )
        centroids = (
            _kmeans(points, lists)
            if len(points) >= KMEANS_ROWS_PER_LIST * lists
            else points[:lists]
        )
        training_points = points[min(lists, len(points) - 1) :]
        residuals = (
            training_points - centroids[_nearest_centroids(training_points, centroids)]
        )
        codebooks = [
            np.resize(
                _kmeans(subspace, CODEBOOK_SIZE), (CODEBOOK_SIZE, SUBSPACE_DIMENSIONS)
            )
            for subspace in _split_subspaces(residuals)
        ]
        return cls(centroids, np.stack(codebooks))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad vectors to the index dimension. Distances never increase, so all bounds stay valid."""
        return _resize_vectors(vectors, self.centroids.shape[1])

    def probe(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assigned list and a boolean mask of the other lists it must probe.

        If two points within ``radius`` are in different lists, one of them is within ``radius / 2`` of the
        hyperplane bisecting the two centroids. Probing across every such hyperplane is therefore sufficient.
        """
        distances = _squared_distances(points, self.centroids)
        list_ids = distances.argmin(axis=1)
        excess_distances = distances - distances.min(axis=1, keepdims=True)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        probe_mask = (
            excess_distances <= radius * centroid_distances + ROUNDING_TOLERANCE
        )
        probe_mask[np.arange(len(points)), list_ids] = False
        return list_ids, probe_mask

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's residual code (one byte per subspace) and its Euclidean reconstruction error."""
        subspaces = _split_subspaces(points - self.centroids[list_ids])
        codes = [
            _nearest_centroids(subspace, codebook)
            for subspace, codebook in zip(subspaces, self.codebooks)
        ]
        squared_errors = sum(
            ((subspace - codebook[code]) ** 2).sum(axis=1)
            for subspace, codebook, code in zip(subspaces, self.codebooks, codes)
        )
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def candidates(
        self,
        queries: np.ndarray,
        list_ids: np.ndarray,
        codes: np.ndarray,
        errors: np.ndarray,
        radius: float,
    ) -> np.ndarray:
        """Return a mask of (query, encoded vector) pairs that may be within ``radius``, using asymmetric distances.

        A vector is reconstructed from its list's centroid and one codeword per codebook, so its dot product with a
        query is a sum of lookup table entries. The true distance is smaller than this estimate by at most the
        reconstruction error, so there are no false negatives.
        """
        unique_list_ids, coarse_codes = np.unique(list_ids, return_inverse=True)
        codebooks = [self.centroids[unique_list_ids], *self.codebooks]
        query_parts = [queries, *_split_subspaces(queries)]
        tables = [
            codebook @ (-2 * part.T) for codebook, part in zip(codebooks, query_parts)
        ]
        code_columns = [coarse_codes, *codes.T]
        tables[0] += (queries**2).sum(axis=1)
        is_candidate = np.empty((len(codes), len(queries)), bool)
        for start in range(0, len(codes), LOOKUP_ROWS):
            rows = slice(start, start + LOOKUP_ROWS)
            centroid, *codewords = (
                codebook[column[rows]]
                for codebook, column in zip(codebooks, code_columns)
            )
            thresholds = (
                (radius + errors[rows]) ** 2
                + ROUNDING_TOLERANCE
                - ((centroid + np.hstack(codewords)) ** 2).sum(axis=1)
            )
            is_candidate[rows] = (
                sum(table[column[rows]] for table, column in zip(tables, code_columns))
                <= thresholds[:, None]
            )
        return is_candidate.T


def split_into_blocks(rows: np.ndarray, num_centroids: int) -> list[np.ndarray]:
    """Split rows into blocks of about ``BLOCK_CELLS`` row-to-centroid distances, with at least one row each."""
    return np.array_split(
        rows, min(len(rows), -(-len(rows) * num_centroids // BLOCK_CELLS))
    )


def _resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    points = np.zeros((len(vectors), dimensions), np.float32)
    points[:, : vectors.shape[1]] = vectors[:, :dimensions]
    return points


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, points.shape[1] // SUBSPACE_DIMENSIONS, axis=1)


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = rows @ (-2 * columns.T)
    distances += (rows**2).sum(axis=1)[:, None]
    distances += (columns**2).sum(axis=1)
    return np.maximum(distances, 0, out=distances)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = split_into_blocks(points, len(centroids))
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first ``count`` points. The input must be shuffled."""
    centroids = points[:count].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, coordinates, len(centroids))
                for coordinates in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
