"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance.

Each node partitions its fingerprints by whether they lie within a threshold distance of a vantage
point. By the triangle inequality, a query at distance ``d`` from that point has neighbours within
``radius`` only at distances from ``d - radius`` to ``d + radius``, so one subtree can often be
pruned.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cohortflow.llm.batches import concat_ranges

ALL_BITS = (1 << 64) - 1
QUERY_BATCH_SIZE = 2048
COMPARISON_BATCH_SIZE = 1 << 20
_LEAF = -1
_NODE_DTYPE = np.dtype(
    [("vantage", "u8"), ("mask", "u8")]
    + [(name, "i8") for name in ("radius", "threshold", "inner", "start", "stop")]
)


class HammingMetric(NamedTuple):
    """Hamming distance over the bits of ``mask``; neighbours are at most ``radius`` apart."""

    mask: int
    radius: int


def hamming_distance(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray | int = ALL_BITS
) -> np.ndarray:
    """Return the Hamming distance between unsigned fingerprints over the bits of ``mask``."""
    return np.bitwise_count((left ^ right) & mask).astype(np.int64)


class VantageTree:
    """A vantage-point tree of distinct fingerprints, with at most ``leaf_size`` per leaf.

    Each node splits on the first of ``metrics`` that distinguishes its fingerprints; the last
    metric must cover all bits. Searches return the pairs that are neighbours under every metric.
    """

    def __init__(
        self, fingerprints: np.ndarray, metrics: Sequence[HammingMetric], leaf_size: int
    ):
        self.metrics, self.leaf_size = metrics, leaf_size
        self.points = np.sort(fingerprints)
        ranges, nodes = [(0, len(fingerprints))], []
        for start, stop in ranges:
            if stop - start <= leaf_size:
                nodes.append((0, 0, 0, 0, _LEAF, start, stop))
            else:
                vantage, metric, threshold, n_inner = self._split(
                    self.points[start:stop]
                )
                nodes.append((vantage, *metric, threshold, len(ranges), start, stop))
                ranges += [(start, start + n_inner), (start + n_inner, stop)]
        self.nodes = np.array(nodes, _NODE_DTYPE)

    def _split(self, points: np.ndarray) -> tuple[int, HammingMetric, int, int]:
        """Sort ``points`` in place by distance to a vantage point and find the most balanced split."""
        vantage = points[len(points) // 2]
        for metric in self.metrics:
            if (distances := hamming_distance(points, vantage, metric.mask)).any():
                break
        points[:] = points[np.argsort(distances, kind="stable")]
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        threshold = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        return vantage, metric, threshold, int(cumulative_counts[threshold])

    def leaves(
        self, queries: np.ndarray, is_member: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's candidate leaves as (query index, leaf id, leaf contains query).

        ``is_member`` flags queries that are stored in the tree. A pair of members only needs to be
        compared once, so where their paths diverge only the inner one searches the other subtree.
        """
        rows = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        candidates = []
        while True:
            is_leaf = self.nodes["inner"][node_ids] == _LEAF
            candidates.append((rows[is_leaf], node_ids[is_leaf], is_member[is_leaf]))
            if is_leaf.all():
                return tuple(map(np.concatenate, zip(*candidates)))
            rows = rows[~is_leaf]
            is_member = is_member[~is_leaf]
            nodes = self.nodes[node_ids[~is_leaf]]
            margin = (
                hamming_distance(queries[rows], nodes["vantage"], nodes["mask"])
                - nodes["threshold"]
            )
            visit_inner = margin <= np.where(is_member, 0, nodes["radius"])
            visit_outer = margin > -nodes["radius"]
            rows = np.concatenate([rows[visit_inner], rows[visit_outer]])
            node_ids = np.concatenate(
                [nodes["inner"][visit_inner], nodes["inner"][visit_outer] + 1]
            )
            is_member = np.concatenate(
                [is_member[visit_inner], (is_member & (margin > 0))[visit_outer]]
            )

    def pairs(
        self, external_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each neighbour pair once, within the tree and between it and ``external_points``."""
        all_points = np.concatenate([self.points, external_points])
        step = COMPARISON_BATCH_SIZE // self.leaf_size
        for batch_start in range(0, len(all_points), QUERY_BATCH_SIZE):
            queries = all_points[batch_start : batch_start + QUERY_BATCH_SIZE]
            candidates = self.leaves(
                queries, batch_start + np.arange(len(queries)) < len(self.points)
            )
            for offset in range(0, len(candidates[0]), step):
                rows, leaf_ids, is_member = (
                    column[offset : offset + step] for column in candidates
                )
                starts = self.nodes["start"][leaf_ids]
                sizes = self.nodes["stop"][leaf_ids] - starts
                left = np.repeat(queries[rows], sizes)
                right = self.points[concat_ranges(starts, sizes)]
                is_match = (left < right) | ~np.repeat(is_member, sizes)
                for mask, radius in self.metrics:
                    is_match &= np.bitwise_count((left ^ right) & mask) <= radius
                if is_match.any():
                    yield left[is_match], right[is_match]
