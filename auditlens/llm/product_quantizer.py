"""Inverted file index with product-quantised residuals (IVF-PQ; Jégou et al., 2011) for unit-length vectors."""

from dataclasses import dataclass
from math import ceil

import numpy as np

_CODEBOOK_SIZE = 256
_SUBSPACE_SIZE = 4
_KMEANS_ITERATIONS = 8
_BATCH_ROWS = 1024
_CODEBOOK_ROWS = 32 * _CODEBOOK_SIZE
_CALIBRATION_ROWS = 2000


@dataclass(frozen=True)
class ProductQuantizer:
    """IVF-PQ model with one coarse centroid per inverted list and one codebook per residual subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, min_cosine: float, recall: float
    ) -> "ProductQuantizer":
        """Train on a sample and calibrate the probe count to reach `recall` for pairs at exactly `min_cosine`."""
        held_out, training = np.split(
            sample.astype(np.float32), [min(len(sample) // 5, _CALIBRATION_ROWS)]
        )
        centroids = _fit_kmeans(training, num_lists)
        residuals = (
            training - centroids[_find_nearest_centroids(training, centroids)]
        )[-_CODEBOOK_ROWS:]
        codebooks = [
            _fit_kmeans(subspace, _CODEBOOK_SIZE)
            for subspace in _split_subspaces(residuals)
        ]
        return cls(
            centroids,
            codebooks,
            _calibrate_num_probes(centroids, held_out, min_cosine, recall),
        )

    def index(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its assigned list first), PQ codes and reconstruction error."""
        list_ids = np.argsort(
            _relative_squared_distances(vectors.astype(np.float32), self.centroids),
            axis=1,
        )[:, : self.probes]
        codes, squared_errors = [], 0
        for subvectors, codebook in zip(
            _split_subspaces(vectors - self.centroids[list_ids[:, 0]]),
            self.codebooks,
            strict=True,
        ):
            codes.append(
                _find_nearest_centroids(subvectors.astype(np.float32), codebook)
            )
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return (
            list_ids.astype(np.int32),
            np.column_stack(codes).astype(np.uint8),
            np.sqrt(squared_errors),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's encoded vectors (rows) to unquantised queries (columns).

        Uses asymmetric distance computation, with one table lookup per code.
        """
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T, strict=True
        ):
            lookup_table = -2 * codebook @ subvectors.T
            lookup_table += np.square(codebook).sum(axis=1, keepdims=True)
            distances += lookup_table[subspace_codes]
        return distances


def _calibrate_num_probes(
    centroids: np.ndarray, held_out: np.ndarray, min_cosine: float, recall: float
) -> int:
    """Estimate the number of probes needed to reach `recall`.

    Builds synthetic neighbours by rotating each held-out vector towards another until the cosine is `min_cosine`.
    """
    orthogonal = np.roll(held_out, 1, axis=0)
    orthogonal -= (orthogonal * held_out).sum(axis=1, keepdims=True) * held_out
    norms = np.linalg.norm(orthogonal, axis=1, keepdims=True)
    is_valid = norms[:, 0] > 1e-4
    if is_valid.sum() * (1 - recall) < 1:
        return len(centroids)
    neighbours = (
        min_cosine * held_out[is_valid]
        + np.sqrt(1 - min_cosine**2) * orthogonal[is_valid] / norms[is_valid]
    )
    held_out_dists = _relative_squared_distances(held_out[is_valid], centroids)
    neighbour_dists = _relative_squared_distances(neighbours, centroids)

    def count_required_probes(
        query_dists: np.ndarray, target_dists: np.ndarray
    ) -> np.ndarray:
        return (
            query_dists
            <= np.take_along_axis(
                query_dists, target_dists.argmin(axis=1)[:, None], axis=1
            )
        ).sum(axis=1)

    required_probes = np.minimum(
        count_required_probes(held_out_dists, neighbour_dists),
        count_required_probes(neighbour_dists, held_out_dists),
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first points. Assumes the points are in no particular order."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [
            _relative_squared_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, ceil(vectors.shape[1] / _SUBSPACE_SIZE), axis=1)
