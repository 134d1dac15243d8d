"""Fit spherical k-means centroids on a bounded sample and calibrate the number of cells to probe per vector."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MIN_PROBES = 4
CALIBRATION_SAMPLE_SIZE = 2048
ROWS_PER_CHUNK = 512

_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Centroids:
    """Cell centroids, each formed by concatenating one row from every codebook and normalising to unit length.

    Each codebook covers a separate subspace, so two codebooks of 4,096 rows represent 16 million centroids while
    nearest-centroid search remains exact (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).
    """

    codebooks: Sequence[np.ndarray]

    @property
    def width(self) -> int:
        """The dimensionality of the centroids."""
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def nearest(
        self, unit_vectors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of each unit vector's ``k`` nearest centroids, nearest first."""
        cell_ids = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1))
        start = 0
        for codebook in self.codebooks:
            codes, dot_products = _top_k(
                unit_vectors[:, start : start + codebook.shape[1]] @ codebook.T, k
            )
            # Prune candidates: the i-th best cell with the j-th best code is dominated by i * j - 1 other combinations.
            cell_ranks, code_ranks = np.nonzero(
                np.outer(
                    np.arange(cell_ids.shape[1]) + 1, np.arange(codes.shape[1]) + 1
                )
                <= k
            )
            top_indices, scores = _top_k(
                scores[:, cell_ranks] + dot_products[:, code_ranks], k
            )
            cell_ids = np.take_along_axis(
                cell_ids[:, cell_ranks] * len(codebook) + codes[:, code_ranks],
                top_indices,
                axis=1,
            )
            start += codebook.shape[1]
        return cell_ids, scores / math.sqrt(len(self.codebooks))


def codebook_sizes(n_cells: int, max_centroids: int, dim: int) -> list[int]:
    """Return the sizes of the fewest equal-sized codebooks that provide ``n_cells`` cells, if ``dim`` allows.

    Each codebook has at most ``max_centroids`` rows.
    """
    n_codebooks = next(
        (count for count in range(1, dim // 2) if max_centroids**count >= n_cells),
        max(1, dim // 2),
    )
    return [min(max_centroids, math.ceil(n_cells ** (1 / n_codebooks)))] * n_codebooks


def fit_centroids(
    sample: np.ndarray, sizes: Sequence[int], threshold: float, recall: float
) -> tuple[Centroids, int]:
    """Fit codebooks of at most ``sizes`` rows to shuffled unit vectors, and return the centroids and probe count."""
    training_sample = sample[
        : max(len(sample) - CALIBRATION_SAMPLE_SIZE, math.ceil(len(sample) / 2))
    ]
    subspaces = zip(
        np.array_split(training_sample, len(sizes), axis=1), sizes, strict=True
    )
    centroids = Centroids(
        [
            fit_distinct_centroids(_normalise_rows(subvectors.copy()), size, threshold)
            for subvectors, size in subspaces
        ]
    )
    return centroids, _calibrate_probes(
        sample[-CALIBRATION_SAMPLE_SIZE:], centroids, threshold, recall
    )


def fit_distinct_centroids(
    sample: np.ndarray, n_cells: int, threshold: float
) -> np.ndarray:
    """Fit up to ``n_cells`` centroids to shuffled unit vectors, with pairwise cosine similarity below ``threshold``."""
    return _deduplicate_centroids(
        spherical_kmeans(sample, _deduplicate_centroids(sample[:n_cells], threshold)),
        threshold,
    )


def spherical_kmeans(
    unit_vectors: np.ndarray, initial_centroids: np.ndarray
) -> np.ndarray:
    """Fit unit centroids, iterating until the mean cosine similarity to the nearest centroid converges."""
    centroids = initial_centroids.copy()
    mean_similarity = -math.inf
    while True:
        chunks = iter_chunks(np.arange(len(unit_vectors)))
        assignments = np.concatenate(
            [(unit_vectors[rows] @ centroids.T).argmax(axis=1) for rows in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
        previous_similarity = mean_similarity
        mean_similarity = norms.sum() / len(unit_vectors)
        if mean_similarity - previous_similarity < _CONVERGENCE_TOLERANCE:
            return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier retained centroid is at least ``threshold``.

    Near-duplicate centroids would spread a large group of duplicate vectors across many cells.
    """
    is_kept = np.ones(len(centroids), bool)
    for index, centroid in enumerate(centroids):
        if is_kept[index]:
            is_kept[index + 1 :] &= centroids[index + 1 :] @ centroid < threshold
    return centroids[is_kept]


def _calibrate_probes(
    sample: np.ndarray, centroids: Centroids, threshold: float, recall: float
) -> int:
    """Find the number of probes per vector needed to reach ``recall`` on both real and synthetic pairs.

    Real pairs are the matches within the sample, found by brute force. A sample rarely contains both vectors of an
    isolated pair, so each vector is also paired with a randomly rotated copy at cosine similarity ``threshold``.
    """
    rng = np.random.default_rng(0)
    real_pairs = rng.permutation(
        np.argwhere(np.tril(sample @ sample.T >= threshold, -1))
    )[:CALIBRATION_SAMPLE_SIZE]
    noise = rng.normal(size=sample.shape)
    noise -= sample * (noise * sample).sum(axis=1, keepdims=True)
    rotated = threshold * sample + math.sqrt(1 - threshold**2) * _normalise_rows(noise)

    def measure_recall(pair_sides: Sequence[np.ndarray], n_probes: int) -> float:
        n_found = 0
        for rows in iter_chunks(np.arange(len(pair_sides[0]))):
            probed_cells = np.sort(
                np.hstack(
                    [centroids.nearest(side[rows], n_probes)[0] for side in pair_sides]
                )
            )
            n_found += (probed_cells[:, 1:] == probed_cells[:, :-1]).any(axis=1).sum()
        return n_found / len(pair_sides[0])

    n_probes = MIN_PROBES
    for pair_sides in ((sample, rotated), sample[real_pairs.T]):
        while len(pair_sides[0]) and measure_recall(pair_sides, n_probes) < recall:
            n_probes += 1 + n_probes // 16
    return n_probes


def to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` and return them as L2-normalised float64 rows."""
    lengths = vectors.value_lengths().to_numpy()
    starts = vectors.offsets.to_numpy()[:-1]
    is_present = np.arange(dim) < lengths[:, None]
    matrix = np.zeros((len(vectors), dim))
    matrix[is_present] = vectors.values.to_numpy()[
        (starts[:, None] + np.arange(dim))[is_present]
    ]
    return _normalise_rows(matrix)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place, leaving zero rows unchanged."""
    for order in (
        np.inf,
        2,
    ):  # Scale by the largest component first to avoid overflow or underflow when squaring.
        norms = np.linalg.norm(matrix, order, axis=1, keepdims=True)
        np.divide(matrix, norms, out=matrix, where=norms > 0)
    return matrix


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` largest entries, in descending order."""
    columns = np.argpartition(-values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    columns = np.take_along_axis(
        columns, np.argsort(-np.take_along_axis(values, columns, axis=1)), axis=1
    )
    return columns, np.take_along_axis(values, columns, axis=1)


def iter_chunks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + ROWS_PER_CHUNK]
        for start in range(0, len(indices), ROWS_PER_CHUNK)
    )
