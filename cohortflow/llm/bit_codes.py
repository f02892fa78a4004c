"""One-bit quantization of randomly rotated vectors (RaBitQ; Gao and Long, 2024).

A vector's *code* is the sign bits of its rotated components, which identify the nearest corner of
a hypercube. It is stored with the vector's ``norm`` and ``alignment``, the cosine between the vector
and that corner. Queries are quantized to a few bit planes, so computing the cosine with a corner
takes only a few popcounts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortflow.llm.batches import Columns, as_lists, lengths_to_offsets, concat_ranges

CODE_FIELDS = "code array<long>, norm double, alignment double"
WORD_BITS = 64
QUERY_PLANES = 4
ROTATION_ROUNDS = 3
# Covers all floating-point error in a cosine, including error under a square root.
BOUND_TOLERANCE = 1e-6


def vectors_to_matrix(vectors: pa.ListArray, dtype: type = np.float64) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with one row per vector."""
    values = vectors.flatten().to_numpy().astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, vectors_to_matrix(vectors.take(rows))


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pad rows to a power of two and rotate them with random sign flips and Hadamard transforms."""
    n_vectors, dim = vectors.shape
    padded_dim = max(WORD_BITS, 1 << (dim - 1).bit_length())
    rotated = np.zeros((padded_dim, n_vectors))
    rotated[:dim] = vectors.T
    for signs in np.random.default_rng([seed, padded_dim]).choice(
        [-1, 1], (ROTATION_ROUNDS, padded_dim, 1)
    ):
        rotated *= signs / np.sqrt(padded_dim)
        for level in range(padded_dim.bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return rotated.T


def _normalise_and_rotate(
    vectors: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return rotated unit vectors and norms. A zero vector maps to the all-ones corner."""
    rotated = rotate(vectors, seed)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    fallback = np.full(rotated.shape, rotated.shape[1] ** -0.5)
    return np.divide(rotated, norms, out=fallback, where=norms > 0), norms[:, 0]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def encode(
    groups: Iterable[tuple[np.ndarray, np.ndarray]], n_vectors: int, seed: int
) -> Columns:
    """Return the ``CODE_FIELDS`` of ``n_vectors`` vectors grouped by :func:`group_by_dimension`."""
    norms = np.zeros(n_vectors)
    alignments = np.zeros(n_vectors)
    word_counts = np.zeros(n_vectors, int)
    codes = []
    for rows, vectors in groups:
        unit_vectors, norms[rows] = _normalise_and_rotate(vectors, seed)
        alignments[rows] = np.minimum(
            np.abs(unit_vectors).sum(axis=1) / np.sqrt(unit_vectors.shape[1]), 1
        )
        word_counts[rows] = unit_vectors.shape[1] // WORD_BITS
        codes.append((rows, _packed(unit_vectors > 0)))
    offsets = lengths_to_offsets(word_counts)
    words = np.zeros(word_counts.sum(), np.uint64)
    for rows, packed in codes:
        words[concat_ranges(offsets[rows], word_counts[rows])] = packed.ravel()
    return {
        "code": as_lists(offsets, words.view(np.int64)),
        "norm": norms,
        "alignment": alignments,
    }


@dataclass(frozen=True)
class Codes:
    """Stored binary codes for vectors of the same dimension."""

    words: np.ndarray
    norms: np.ndarray
    alignments: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "Codes":
        """Create a view over the ``CODE_FIELDS`` of a struct array."""
        words = vectors_to_matrix(rows.field("code"), np.int64).view(np.uint64)
        return cls(
            words, rows.field("norm").to_numpy(), rows.field("alignment").to_numpy()
        )


@dataclass(frozen=True)
class QueryPlanes:
    """Rotated unit queries, each component quantized to an odd multiple of the query's ``step``.

    ``rounding`` is the norm of the quantization error. All fields except ``planes`` are column
    vectors.
    """

    planes: np.ndarray
    step: np.ndarray
    rounding: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, queries: np.ndarray, seed: int) -> "QueryPlanes":
        """Rotate and quantize each row of a query matrix."""
        unit_vectors, norms = _normalise_and_rotate(queries, seed)
        max_level = 2**QUERY_PLANES - 1
        step = np.abs(unit_vectors).max(axis=1, keepdims=True) / 2**QUERY_PLANES
        levels = (
            np.rint((unit_vectors / step + max_level) / 2)
            .clip(0, max_level)
            .astype(np.uint8)
        )
        error_norms = np.linalg.norm(
            unit_vectors - step * (2.0 * levels - max_level), axis=1, keepdims=True
        )
        planes = np.stack(
            [_packed(levels >> plane & 1) for plane in range(QUERY_PLANES)]
        )
        return cls(planes, step, error_norms, norms[:, None])

    def corner_cosines(self, codes: Codes) -> np.ndarray:
        """Return the cosine of each query with each code's corner, to within ``rounding``."""
        weighted_hamming = np.zeros((len(self.step), len(codes.words)), np.int32)
        for plane in self.planes[::-1]:
            weighted_hamming <<= 1
            for query_words, code_words in zip(plane.T, codes.words.T):
                weighted_hamming += np.bitwise_count(query_words[:, None] ^ code_words)
        padded_dim = codes.words.shape[1] * WORD_BITS
        return ((2**QUERY_PLANES - 1) * padded_dim - 2 * weighted_hamming) * (
            self.step / np.sqrt(padded_dim)
        )

    def likely_cosines(
        self, codes: Codes, deviations: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine with each encoded vector, and a probabilistic error bound.

        The bound is ``deviations`` standard deviations of the error over the random rotation.
        """
        alignments = codes.alignments
        padded_dim = codes.words.shape[1] * WORD_BITS
        residual_norms = np.sqrt(1 - alignments**2 + self.rounding**2)
        error_bounds = residual_norms * (
            deviations / np.sqrt(padded_dim - 1) / alignments
        )
        return self.corner_cosines(codes) / alignments, error_bounds

    def certain_cosines(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and radius of an interval guaranteed to contain each cosine.

        The dot product of the components parallel to the corner is known. By the Cauchy-Schwarz
        inequality, the orthogonal components contribute at most the product of their norms.
        """
        parallel = self.corner_cosines(codes)
        alignments = codes.alignments
        min_parallel = (np.abs(parallel) - self.rounding).clip(0, 1)
        max_orthogonal = np.sqrt((1 - min_parallel**2) * (1 - alignments**2))
        return (
            parallel * alignments,
            max_orthogonal + self.rounding * alignments + BOUND_TOLERANCE,
        )
