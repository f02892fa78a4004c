"""Locality-sensitive hashing with the E8 lattice (Jégou et al., 2008).

E8 is the densest lattice in eight dimensions. Its Voronoi cells are nearly spherical, so nearby
points share a cell more often than in a grid with the same cell volume. Finding the nearest lattice
point takes two rounding passes (Conway and Sloane, 1982).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 240 shortest vectors of E8: the offsets from a cell to the cells that share a facet with it.
NEIGHBOURS = np.array(
    [step for step in product((-1, 0, 1), repeat=8) if sum(map(abs, step)) == 2]
    + [step for step in product((-0.5, 0.5), repeat=8) if sum(step) % 2 == 0]
)


def unit_vectors_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 unit vectors."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_even_point(points: np.ndarray) -> np.ndarray:
    """Round to integers with an even sum, fixing parity at the largest rounding error."""
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + parity * is_max_error * np.copysign(1, errors)


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis.

    E8 consists of the integer points with an even sum and the same points shifted by one half.
    """
    integers = _nearest_even_point(points)
    half_integers = _nearest_even_point(points - 0.5) + 0.5
    integer_error, half_integer_error = (
        ((points - p) ** 2).sum(-1, keepdims=True) for p in (integers, half_integers)
    )
    return np.where(integer_error <= half_integer_error, integers, half_integers)


@dataclass(frozen=True)
class LatticeHash:
    """A family of multi-probe hash tables, each projecting a vector onto ``blocks`` copies of E8.

    ``cell_width`` is in units of the search radius, the largest distance that should collide. A
    vector is indexed in one home cell per table and also queries the ``probes`` neighbouring cells
    with the nearest boundaries. With the defaults, recall is 99% at exactly that radius and higher
    for closer pairs. At a cosine threshold of 0.95, unrelated vectors collide in a given table with
    a probability of about 1e-8; one more block makes that 400 times rarer but requires 40 tables.
    """

    tables: int = 16
    blocks: int = 3
    probes: int = 7
    cell_width: float = 5.7
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return cell keys per vector and table: the home cell, then the probed neighbours."""
        vector_count, dimensions = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        keys = np.empty((vector_count, self.tables, 1 + self.probes), np.int64)
        for table in range(self.tables):
            projection = rng.normal(size=(dimensions, 8 * self.blocks))
            shift = rng.uniform(0, 2, 8 * self.blocks)
            multipliers = rng.integers(-(2**63), 2**63, (self.blocks, 8))
            points = unit_vectors @ projection / (self.cell_width * radius) + shift
            points = points.reshape(vector_count, self.blocks, 8)
            centres = nearest_lattice_point(points)
            # Keys are linear in the lattice point, so each neighbour's key is at a constant offset.
            home_keys = ((2 * centres).astype(np.int64) * multipliers).sum(axis=(1, 2))[
                :, None
            ]
            key_offsets = (multipliers @ (2 * NEIGHBOURS).astype(np.int64).T).ravel()
            probe_scores = ((centres - points).reshape(-1, 8) @ NEIGHBOURS.T).reshape(
                vector_count, -1
            )
            nearest = np.argpartition(probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            keys[:, table] = np.hstack([home_keys, home_keys + key_offsets[nearest]])
        return keys


# Presets with similar recall, in order of increasing selectivity.
HASHING_PRESETS = (
    LatticeHash(),
    LatticeHash(tables=40, blocks=4),
    LatticeHash(tables=104, blocks=5),
)
# Approximate cost of shuffling and grouping one cell key, measured in dot products.
PRODUCTS_PER_KEY = 200


def collision_rate(hashing: LatticeHash, sample: pa.ListArray, radius: float) -> float:
    """Return the number of false-positive collisions (beyond ``radius``) per sampled pair.

    Each collision costs one dot product.
    """
    collisions = 0
    for _, unit_vectors in unit_vectors_by_dimension(sample):
        beyond_radius = 2 - 2 * unit_vectors @ unit_vectors.T > radius**2
        for keys in hashing.cells(unit_vectors, radius).transpose(1, 2, 0):
            # Probing a cell that contains no other vector costs nothing.
            home_keys, cell_sizes = np.unique(keys[0], return_counts=True)
            is_occupied = np.vstack(
                [
                    np.isin(keys[0], home_keys[cell_sizes > 1]),
                    np.isin(keys[1:], home_keys),
                ]
            )
            collisions += (
                beyond_radius[np.nonzero(is_occupied)[1]]
                & (keys[is_occupied][:, None] == keys[0])
            ).sum()
    return collisions / max(len(sample), 1) ** 2


def choose_hashing(sample: pa.ListArray, row_count: int, radius: float) -> LatticeHash:
    """Return the lowest-cost preset for ``row_count`` vectors, as estimated from ``sample``."""
    best_hashing = HASHING_PRESETS[0]
    min_cost = np.inf
    for hashing in HASHING_PRESETS:
        shuffle_cost = PRODUCTS_PER_KEY * hashing.tables * (1 + hashing.probes)
        if shuffle_cost < min_cost:
            cost = shuffle_cost + row_count * collision_rate(hashing, sample, radius)
            if cost < min_cost:
                best_hashing, min_cost = hashing, cost
    return best_hashing
