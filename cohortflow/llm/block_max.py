"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, 2011).

Indexed vectors are partitioned into blocks of similar rows. Rare terms have short posting lists,
which are scanned in full. Frequent terms have long lists and store their maximum weight per block,
giving an upper bound on what they can add to a score in that block. A query scores the blocks with
the highest bounds first, then prunes those that cannot reach its k-th best score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

from cohortflow.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

BLOCK_ROWS = 128
# A term is frequent if it occurs in at least one in this many rows. Its blocks use dense arrays.
FREQUENT_TERM_DIVISOR = 16
# Each term and each (frequent term, row) pair takes eight bytes.
MAX_CELLS = 20_000_000
MAX_SCORES_PER_BATCH = 1 << 20
ENTRIES_AT_ONCE = 1 << 16
NO_ROW = -1
# Scores are rounded so that equal vectors tie regardless of summation order.
SCORE_DECIMALS = 12

WeightFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SparseVectors:
    """Non-negative term weights in CSR format; ``offsets`` delimits the rows."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseVectors":
        """Select rows by index."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseVectors(
            lengths_to_offsets(sizes), self.terms[entries], self.weights[entries]
        )

    def where(self, mask: np.ndarray) -> "SparseVectors":
        """Filter rows by a boolean ``mask``, without building an index array for their entries."""
        sizes = np.diff(self.offsets)
        entry_mask = np.repeat(mask, sizes)
        return SparseVectors(
            lengths_to_offsets(sizes[mask]),
            self.terms[entry_mask],
            self.weights[entry_mask],
        )

    def pieces(self) -> Iterator[tuple[slice, "SparseVectors"]]:
        """Yield a row slice and a view for each chunk of about ``ENTRIES_AT_ONCE`` entries."""
        boundaries = np.flatnonzero(
            np.diff(self.offsets[:-1] // ENTRIES_AT_ONCE, prepend=-1)
        )
        for start, stop in pairwise([*boundaries, len(self)]):
            entries = slice(self.offsets[start], self.offsets[stop])
            offsets = self.offsets[start : stop + 1] - entries.start
            yield slice(start, stop), SparseVectors(
                offsets, self.terms[entries], self.weights[entries]
            )

    def rows_by_term(self, n_terms: int) -> np.ndarray:
        """Return each term's document frequency (the number of rows that contain it)."""
        counts = np.zeros(n_terms, np.int64)
        for _, chunk in self.pieces():
            np.add.at(counts, chunk.terms, 1)
        return counts


def _sort_by_principal_axis(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    centred = matrix[rows]
    centred -= centred.mean(axis=0)
    blocks = np.split(centred, range(BLOCK_ROWS, len(rows), BLOCK_ROWS))
    projections = np.concatenate([np.linalg.norm(block, axis=1) for block in blocks])
    for _ in range(8):
        projections = (
            centred @ (projections @ centred) / (np.linalg.norm(projections) or 1)
        )
    return rows[np.argsort(projections)]


def _order_by_similarity(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Order rows by recursive bisection along their principal axis to keep block bounds tight."""
    if len(rows) <= BLOCK_ROWS:
        return rows
    midpoint = -(-len(rows) // (2 * BLOCK_ROWS)) * BLOCK_ROWS
    halves = np.split(_sort_by_principal_axis(rows, matrix), [midpoint])
    return np.concatenate([_order_by_similarity(half, matrix) for half in halves])


def _identity_weights(
    rows: np.ndarray, terms: np.ndarray, values: np.ndarray
) -> np.ndarray:
    return values


class BlockMaxIndex:
    """An inverted index that stores frequent terms in blocks, with per-block maximum weights.

    ``vectors`` may hold compact values, such as counts, that ``weight_func(rows, terms, values)``
    converts to weights. The index is serialised with the raw values and computes the weights
    lazily on the first search.
    """

    def __init__(
        self,
        vectors: SparseVectors,
        n_terms: int,
        weight_func: WeightFunction = _identity_weights,
    ):
        self.n_blocks = len(vectors) // BLOCK_ROWS + 1
        self._weigh = weight_func
        n_slots = self.n_blocks * BLOCK_ROWS
        doc_freqs = vectors.rows_by_term(n_terms)
        self._frequent = np.flatnonzero(doc_freqs * FREQUENT_TERM_DIVISOR >= n_slots)
        if n_terms + len(self._frequent) * n_slots > MAX_CELLS:
            raise ValueError(
                f"an index of {n_terms} terms and {len(vectors)} rows is too large"
            )
        self.columns = np.full(n_terms, -1, np.int32)
        self.columns[self._frequent] = np.arange(len(self._frequent))

        row_order = self._arrange(vectors)
        self.rows = np.append(row_order, np.full(n_slots - len(row_order), NO_ROW))
        self._packed = []
        for start in range(0, n_slots, BLOCK_ROWS):
            block = self._frequent_part(
                vectors.take(row_order[start : start + BLOCK_ROWS])
            )
            values = block[block > 0].astype(vectors.weights.dtype)
            self._packed.append((np.packbits(block > 0), values))
        self.maxima = np.stack(
            [self._block(i).max(axis=0) for i in range(self.n_blocks)]
        )

        doc_freqs[self._frequent] = 0
        self.starts = lengths_to_offsets(doc_freqs)
        self._post_rare_terms(
            vectors, np.argsort(row_order).astype(np.min_scalar_type(n_slots))
        )

    def _arrange(self, vectors: SparseVectors) -> np.ndarray:
        dense = np.empty((len(vectors), len(self._frequent)))
        for rows, chunk in vectors.pieces():
            weights = self._weigh(
                rows.start + offsets_to_parent_indices(chunk.offsets),
                chunk.terms,
                chunk.weights,
            )
            dense[rows] = self._frequent_part(replace(chunk, weights=weights))
        return _order_by_similarity(np.arange(len(vectors)), dense)

    def _post_rare_terms(self, vectors: SparseVectors, slots: np.ndarray) -> None:
        """Build rare-term posting lists in chunks; a full sort needs several times their memory."""
        self.slots = np.empty(self.starts[-1], slots.dtype)
        self._values = np.empty(self.starts[-1], vectors.weights.dtype)
        write_offsets = self.starts[:-1].copy()
        for rows, chunk in vectors.pieces():
            rare_entries = np.flatnonzero(self.columns[chunk.terms] < 0)
            rare_entries = rare_entries[
                np.argsort(chunk.terms[rare_entries], kind="stable")
            ]
            terms, sizes = np.unique(chunk.terms[rare_entries], return_counts=True)
            postings = concat_ranges(write_offsets[terms], sizes)
            self.slots[postings] = slots[rows][
                offsets_to_parent_indices(chunk.offsets)[rare_entries]
            ]
            self._values[postings] = chunk.weights[rare_entries]
            write_offsets[terms] += sizes

    def _block(self, block_id: int) -> np.ndarray:
        (bitmap, values), n_frequent = self._packed[block_id], len(self._frequent)
        local_rows, columns = np.divmod(
            np.flatnonzero(np.unpackbits(bitmap)), n_frequent
        )
        block = np.zeros((BLOCK_ROWS, n_frequent))
        rows = self.rows[block_id * BLOCK_ROWS + local_rows]
        block[local_rows, columns] = self._weigh(rows, self._frequent[columns], values)
        return block

    @cached_property
    def blocks(self) -> np.ndarray:
        """Return frequent-term weights by block, row and term. They are serialised sparsely."""
        blocks = np.empty((self.n_blocks, BLOCK_ROWS, len(self._frequent)))
        for block_id in range(self.n_blocks):
            blocks[block_id] = self._block(block_id)
        return blocks

    @cached_property
    def weights(self) -> np.ndarray:
        """Return the weight of each rare-term posting."""
        posting_lists = SparseVectors(
            self.starts, self.slots, self._values.astype(np.float64)
        )
        for term_slice, chunk in posting_lists.pieces():
            rows = self.rows[chunk.terms]
            terms = term_slice.start + offsets_to_parent_indices(chunk.offsets)
            chunk.weights[:] = self._weigh(rows, terms, chunk.weights)
        return posting_lists.weights

    def _frequent_part(self, vectors: SparseVectors) -> np.ndarray:
        dense = np.zeros((len(vectors), self.columns.max(initial=-1) + 2))
        dense[
            offsets_to_parent_indices(vectors.offsets), self.columns[vectors.terms]
        ] = vectors.weights
        return dense[:, :-1]

    def _rare_scores(self, queries: SparseVectors) -> np.ndarray:
        """Return the rare terms' contribution to the score of each (query, slot) pair."""
        scores = np.empty((len(queries), len(self.rows)))
        starts = self.starts[queries.terms]
        sizes = self.starts[queries.terms + 1] - starts
        # Process one query at a time so that its postings fit in the CPU cache.
        for query_scores, entries in zip(
            scores, map(slice, queries.offsets, queries.offsets[1:])
        ):
            postings = concat_ranges(starts[entries], sizes[entries])
            products = queries.weights[entries].repeat(
                sizes[entries]
            ) * self.weights.take(postings)
            query_scores[:] = np.bincount(
                self.slots.take(postings), products, len(query_scores)
            )
        return scores

    def _score_blocks(
        self, scores: np.ndarray, dense_queries: np.ndarray, visits: np.ndarray
    ) -> None:
        """Add frequent-term scores in place for the (query, block) pairs selected by ``visits``."""
        for block_id in np.flatnonzero(visits.any(axis=0)):
            query_ids = np.flatnonzero(visits[:, block_id])
            scores[query_ids, block_id] += (
                dense_queries[query_ids] @ self.blocks[block_id].T
            )

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self._rare_scores(queries)
        dense_queries = self._frequent_part(queries)
        block_scores = scores.reshape(len(queries), self.n_blocks, BLOCK_ROWS)
        upper_bounds = block_scores.max(axis=2) + dense_queries @ self.maxima.T

        def get_threshold() -> np.ndarray:
            """Return a lower bound on each query's k-th best score, using a subset of the rows."""
            candidates = block_scores.max(axis=1) if 4 * k <= BLOCK_ROWS else scores
            kth = max(candidates.shape[1] - k, 0)
            return (
                np.partition(candidates, kth)[:, [kth]] - 10.0**-SCORE_DECIMALS
            ).clip(0)

        is_top_block = np.argsort(np.argsort(-upper_bounds)) <= 2 * k // BLOCK_ROWS
        self._score_blocks(block_scores, dense_queries, is_top_block)
        self._score_blocks(
            block_scores,
            dense_queries,
            ~is_top_block & (upper_bounds > get_threshold()),
        )

        query_ids, slots = np.nonzero(scores > get_threshold())
        rows = self.rows[slots]
        rounded_scores = scores[query_ids, slots].round(SCORE_DECIMALS)
        ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
        order = np.lexsort((rows, -rounded_scores, query_ids))[ranks < k]
        top_rows = np.full((len(queries), k), NO_ROW)
        top_scores = np.zeros((len(queries), k))
        output_indices = query_ids[order], ranks[ranks < k]
        top_rows[output_indices], top_scores[output_indices] = (
            rows[order],
            rounded_scores[order],
        )
        return top_rows, top_scores

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores, ordered by descending score, then by row.

        Only rows that share a term with the query match; results are padded with ``NO_ROW`` and 0.
        """
        rows = np.full((len(queries), k), NO_ROW)
        scores = np.zeros((len(queries), k))
        non_empty_ids = np.flatnonzero(np.diff(queries.offsets))
        batch_size = MAX_SCORES_PER_BATCH // len(self.rows) + 1
        for start in range(0, len(non_empty_ids), batch_size):
            query_ids = non_empty_ids[start : start + batch_size]
            rows[query_ids], scores[query_ids] = self._search(
                queries.take(query_ids), k
            )
        return rows, scores
