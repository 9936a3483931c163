"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 8
_CODEWORDS = 256
_KMEANS_STEPS = 8
_MAX_SCORES_PER_BATCH = 1 << 22
# Allows for rounding error in single-precision distances.
_DISTANCE_TOLERANCE = 2e-3


def split_into_batches(vectors: np.ndarray, num_targets: int) -> list[np.ndarray]:
    """Split vectors into batches small enough to compare against `num_targets` vectors at once."""
    return np.array_split(
        vectors, 1 + len(vectors) * num_targets // _MAX_SCORES_PER_BATCH
    )


def _partial_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each vector to each centroid, minus the vector's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _partial_squared_distances(batch, centroids).argmin(axis=1)
            for batch in split_into_batches(vectors, len(centroids))
        ]
    )


def _fit_kmeans(shuffled_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = shuffled_vectors[:num_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        assignments = _find_nearest_centroids(shuffled_vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, shuffled_vectors)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _split_subspaces(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(
        vectors,
        range(SUBSPACE_DIMENSIONS, vectors.shape[1], SUBSPACE_DIMENSIONS),
        axis=1,
    )


def _estimate_num_probes(
    centroids: np.ndarray, held_out: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate how many lists to probe to reach `recall` for pairs at exactly this cosine similarity.

    A pair is found if either vector probes the other's list. Pairs are generated by rotating each held-out vector
    towards another, so they differ along directions present in the data.
    """
    others = np.roll(held_out, 1, axis=0)
    orthogonal = others - held_out * np.sum(held_out * others, axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    distances = [
        _partial_squared_distances(vectors, centroids)
        for vectors in (
            held_out,
            cosine * held_out + math.sqrt(1 - cosine**2) * orthogonal,
        )
    ]
    required_probes = [
        np.sum(
            query_dists
            <= np.take_along_axis(
                query_dists, target_dists.argmin(axis=1)[:, None], axis=1
            ),
            axis=1,
        )
        for query_dists, target_dists in (distances, distances[::-1])
    ]
    return min(
        len(centroids),
        1 + int(np.quantile(np.minimum(*required_probes), recall, method="higher")),
    )


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse `centroids`, a codebook for each subspace of the residuals, and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls, shuffled_vectors: np.ndarray, num_lists: int, cosine: float, recall: float
    ) -> "ProductQuantizer":
        """Fit on randomly ordered vectors, holding some out to estimate the number of probes needed for `recall`."""
        held_out, training = np.split(
            shuffled_vectors.astype(np.float32), [min(1024, len(shuffled_vectors) // 4)]
        )
        centroids = _fit_kmeans(training, max(1, min(num_lists, len(training) // 8)))
        residuals = training - centroids[_find_nearest_centroids(training, centroids)]
        codebooks = [
            _fit_kmeans(np.ascontiguousarray(subvectors), _CODEWORDS)
            for subvectors in _split_subspaces(residuals)
        ]
        is_exhaustive = recall >= 1 or len(centroids) == 1
        num_probes = (
            len(centroids)
            if is_exhaustive
            else _estimate_num_probes(centroids, held_out, cosine, recall)
        )
        return cls(centroids, codebooks, num_probes)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its assigned list first), PQ code and reconstruction error."""
        vectors = vectors.astype(np.float32)
        probe_lists = np.argsort(
            _partial_squared_distances(vectors, self.centroids), axis=1
        )[:, : self.probes]
        residuals = vectors - self.centroids[probe_lists[:, 0]]
        codes = [
            _find_nearest_centroids(subvectors, codebook)
            for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks)
        ]
        decoded = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return (
            probe_lists,
            np.stack(codes, axis=1).astype(np.uint8),
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def may_be_within(
        self,
        radius: float,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of which encoded vectors in list `list_id` may be within `radius` of each query.

        Distances are summed from one lookup table per subspace. The radius is widened by each code's reconstruction
        error, so the triangle inequality guarantees no false negatives.
        """
        residuals = queries.astype(np.float32) - self.centroids[list_id]
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvectors, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            table = (
                np.square(codebook).sum(axis=1, keepdims=True)
                - 2 * codebook @ subvectors.T
            )
            distances += table.take(code, axis=0)
        return distances <= np.square(radius + _DISTANCE_TOLERANCE + errors)[:, None]
