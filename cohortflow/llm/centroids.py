"""Coarse quantizer for a vector index: k-means centroids and the number of cells to probe."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.draws import uniform_draw
from cohortflow.llm.bit_codes import vectors_to_matrix

SAMPLE_ROWS_PER_CELL = 128
MIN_SAMPLE_ROWS = 4096
KMEANS_STEPS = 8
TUNING_QUERIES = 512
TUNING_NEIGHBOURS = 10
_MAX_DISTANCES_PER_BATCH = 1 << 21


def _find_nearest(points: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest targets for each point, nearest first."""
    half_sq_norms = (targets**2).sum(axis=1) / 2
    batch_size = _MAX_DISTANCES_PER_BATCH // len(targets) + 1
    neighbours = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), batch_size):
        relative_distances = (
            half_sq_norms - points[start : start + batch_size] @ targets.T
        )
        top_k = np.argpartition(relative_distances, k - 1, axis=1)[:, :k]
        order = np.argsort(
            np.take_along_axis(relative_distances, top_k, axis=1), axis=1
        )
        neighbours[start : start + batch_size] = np.take_along_axis(
            top_k, order, axis=1
        )
    return neighbours


@dataclass(frozen=True)
class CoarseQuantizer:
    """Assigns vectors to cells, with one cell per centroid.

    Vectors of any other dimension go to a single cell per dimension, centred on the origin.
    """

    centroids: np.ndarray
    probes: int

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return up to ``k`` cells for each row of a matrix, nearest first."""
        if vectors.shape[1] != self.centroids.shape[1]:
            return np.full((len(vectors), 1), -1 - vectors.shape[1])
        return _find_nearest(vectors, self.centroids, k)

    def centre(self, cells: np.ndarray | int) -> np.ndarray | float:
        """Return the centres of ``cells``, which must all have the same vector dimension."""
        return self.centroids[cells] if np.min(cells) >= 0 else 0.0


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = points[:n_clusters].copy()
    for _ in range(KMEANS_STEPS):
        labels = _find_nearest(points, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _estimate_probe_count(
    points: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    """Estimate how many cells to probe to reach the target ``recall`` within ``points``.

    Neighbours are further apart in a sample than in the full table, so this tends to overestimate.
    """
    if len(points) <= TUNING_NEIGHBOURS or recall >= 1:
        return len(centroids)
    queries = points[:TUNING_QUERIES]
    neighbours = _find_nearest(queries, points, TUNING_NEIGHBOURS + 1)[:, 1:]
    cell_ranks = np.argsort(_find_nearest(queries, centroids, len(centroids)), axis=1)
    neighbour_cell_ranks = np.take_along_axis(
        cell_ranks, _find_nearest(points, centroids, 1)[neighbours, 0], axis=1
    )
    return int(np.quantile(neighbour_cell_ranks, recall, method="higher")) + 1


def fit_coarse_quantizer(
    vectors: DataFrame,
    rows_per_cell: int,
    max_sample_values: int,
    recall: float,
    seed: int,
) -> CoarseQuantizer:
    """Fit cells of about ``rows_per_cell`` rows for the most common ``vector`` dimension.

    At most ``max_sample_values`` vector components are collected to the driver. Half of the sample
    trains the centroids, and the other half tunes the probe count for the target ``recall``.
    """
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    max_rows = max_sample_values // max(dim, 1)
    n_cells = math.ceil(n_rows / rows_per_cell)
    fraction = min(
        max(n_cells * SAMPLE_ROWS_PER_CELL, MIN_SAMPLE_ROWS), max_rows
    ) / max(n_rows, 1)
    random_key = uniform_draw("index cells", seed, "vec_id", "vector")
    sample_df = (
        vectors.where((F.size("vector") == dim) & (random_key < fraction))
        .orderBy(random_key)
        .limit(max_rows)
    )
    collected = vectors_to_matrix(
        sample_df.select("vector").toArrow()["vector"].combine_chunks()
    )
    if not collected.size:
        return CoarseQuantizer(np.zeros((1, dim)), 1)
    sample = np.random.default_rng(seed).permutation(np.unique(collected, axis=0))
    centroids = _kmeans(
        sample[::2], min(n_cells, max(2 * max_rows // SAMPLE_ROWS_PER_CELL, 1))
    )
    return CoarseQuantizer(
        centroids, _estimate_probe_count(sample[1::2], centroids, recall)
    )
