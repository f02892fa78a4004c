"""An in-memory subtree of a sparse suffix tree, built from exact words rather than hashes.

A sparse tree indexes only some suffixes, so a repeat may start before the suffix that detects it.
An internal node's depth gives the match length to the right, and comparing the left contexts of its
leaves extends the match to the left (Khan et al., 2009).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortflow.llm.batches import lengths_to_offsets
from cohortflow.llm.text import split_words


def _build_leaf_paths(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    """Return one row of word ids per leaf, padded with a terminator unique to that leaf."""
    terminators = -1 - np.arange(len(starts), dtype=np.int32)
    paths = np.repeat(terminators[:, None], lengths.max() + 1, axis=1)
    for depth in range(lengths.max()):
        rows = np.flatnonzero(lengths > depth)
        paths[rows, depth] = word_ids[starts[rows] + step * depth]
    return paths


def _argsort_paths(paths: np.ndarray) -> np.ndarray:
    return np.argsort(paths.view(f"V{paths[0].nbytes}").ravel(), kind="stable")


def _compute_lcp_array(paths: np.ndarray) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent paths, zero-padded at both ends."""
    return np.pad((paths[1:] != paths[:-1]).argmax(axis=1), 1)


@dataclass(frozen=True)
class Subtree:
    """A subtree stored as a suffix array (``leaves``) and its LCP array (``joints``).

    An internal node of depth ``d`` is a maximal interval of leaves whose minimum longest common
    prefix (LCP) length is exactly ``d`` (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """

    leaves: np.ndarray
    joints: np.ndarray
    # The left context of each suffix, nearest word first.
    lead_ins: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, suffix_offsets: np.ndarray) -> "Subtree":
        """Build the subtree from one suffix per passage, starting at the given word offsets."""
        words, passage_indices = split_words(passages)
        word_ids = words.dictionary_encode().indices.to_numpy()
        passage_offsets = lengths_to_offsets(
            np.bincount(passage_indices, minlength=len(passages))
        )
        starts = passage_offsets[:-1] + suffix_offsets
        paths = _build_leaf_paths(word_ids, starts, passage_offsets[1:] - starts, 1)
        leaves = _argsort_paths(paths)
        left_contexts = _build_leaf_paths(word_ids, starts - 1, suffix_offsets, -1)
        return cls(leaves, _compute_lcp_array(paths[leaves]), left_contexts)

    def internal_nodes(
        self, min_depth: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each internal node depth, the leaves under those nodes, and each leaf's node id."""
        lcp = self.joints[:-1]
        for depth in np.unique(lcp[lcp >= max(min_depth, 1)]).tolist():
            interval_ids = np.cumsum(lcp < depth)
            is_branching = np.bincount(interval_ids, lcp == depth) > 0
            leaf_indices = np.flatnonzero(is_branching[interval_ids])
            yield depth, self.leaves[leaf_indices], interval_ids[leaf_indices]

    def repeats(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's left and right extents of maximal repeats of ``min_words`` or more.

        The left extent counts words before the suffix start and the right extent counts words from
        it; both are 0 if there is no such repeat. After sorting a node's leaves by left context,
        each leaf's longest match is with a neighbour, so each node costs at most one sort.
        """
        n_leaves = len(self.leaves)
        max_context_words = self.lead_ins.shape[1] - 1
        context_ranks = np.argsort(_argsort_paths(self.lead_ins))
        left, right = np.zeros((2, n_leaves), np.int64)
        for depth, leaves, node_ids in self.internal_nodes(
            min_words - max_context_words
        ):
            leaves = leaves[np.argsort(node_ids * n_leaves + context_ranks[leaves])]
            context_lcp = _compute_lcp_array(self.lead_ins[leaves])
            context_lcp[1:-1] *= node_ids[1:] == node_ids[:-1]
            left_extension = np.maximum(context_lcp[:-1], context_lcp[1:])
            long_enough = depth + left_extension >= min_words
            leaves = leaves[long_enough]
            left[leaves], right[leaves] = (
                np.maximum(left[leaves], left_extension[long_enough]),
                depth,
            )
        return left, right
