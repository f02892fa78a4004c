"""A sparse suffix tree of words, built as independent subtrees (after ERa; Mansour et al., 2011).

The tree indexes suffixes that start at an *anchor*: a window's minimizer, the word n-gram with the
smallest hash (Grabowski and Raniszewski, 2015). Identical windows have their anchor at the same
offset, so every repeat of at least one window passes through an internal node.

Suffixes are partitioned by variable-length prefixes: a prefix is extended one word at a time while
too many windows share it. If it is still hot at the end of the window, it is extended with the
words before the anchor, so even the most frequent phrase is split. Each leaf stores the text of its
windows, from which a task builds each group's subtree (:mod:`cohortflow.llm.subtrees`). A repeat
longer than a leaf's text continues in the next, overlapping leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import Columns, flat_map_rows, map_groups, concat_ranges
from cohortflow.llm.frames import shuffle_partitions
from cohortflow.llm.subtrees import Subtree
from cohortflow.llm.text import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    rolling_reduce,
    rolling_hashes,
    to_utf8_bytes,
)

# Passages of distinct texts, with their start word offset, the text's copy count and window count.
PASSAGES_SCHEMA = "words string, digest binary, first int, copies long, windows long"
ANCHOR_WORDS = 10
# Group sizes are measured in windows.
GROUP_SIZE = 250_000
MIN_GROUP_SIZE = 4096
MAX_GROUPS = 1 << 20
# Partition planning samples about SAMPLES_PER_GROUP windows from a group of SAMPLED_GROUP_SIZE.
SAMPLED_GROUP_SIZE = 16_384
SAMPLES_PER_GROUP = 32
LEAF_BATCH_SIZE = 10_000
_LEAVES_SCHEMA = "prefix long, words string, before int, digest binary, start int, size int, twin boolean"
_REPEATS_SCHEMA = "digest binary, start int, stop int"


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a text batch. ``starts`` and ``anchors`` are batch-wide word offsets."""

    size: int
    words: Words
    word_hashes: np.ndarray
    anchor_hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Windows":
        """Build the windows and find their anchors, breaking ties by the leftmost n-gram."""
        words = Words.of(texts)
        ngram_size = min(ANCHOR_WORDS, size)
        word_hashes = words.hashes()
        ngram_hashes = rolling_hashes(word_hashes, ngram_size)
        window_counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        packed_keys = (ngram_hashes >> 32 << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = rolling_reduce(packed_keys, size - ngram_size + 1, np.minimum)[
            starts
        ]
        anchors = min_keys.astype(np.uint32).astype(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        return cls(
            size,
            words,
            word_hashes,
            ngram_hashes[anchors],
            text_indices,
            starts,
            anchors,
        )

    def lengthen(
        self, prefixes: np.ndarray, rows: np.ndarray, depth: int
    ) -> np.ndarray:
        """Extend the ``depth``-word prefix hashes of the windows in ``rows`` by one word."""
        next_word = self.anchors[rows] + depth
        last_word = self.starts[rows] + self.size - 1
        extends_left = next_word > last_word
        hashes = self.word_hashes[np.where(extends_left, last_word - depth, next_word)]
        return mix64(prefixes + GOLDEN_GAMMA + np.where(extends_left, ~hashes, hashes))

    def in_text(self, positions: np.ndarray, firsts: pa.Array) -> np.ndarray:
        """Convert one batch-wide word position per window to an offset in its source text."""
        return positions + (firsts.to_numpy() - self.words.offsets[:-1])[self.owners]


def _hash_positions(
    digests: pa.Array, text_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a deterministic pseudorandom hash for each position in a text."""
    seeds = to_utf8_bytes(digests)[0].view(np.uint64)[::2]
    return mix64(seeds[text_indices] + positions.astype(np.uint64) * GOLDEN_GAMMA)


def _find_hot_prefixes(passages: DataFrame, window: int, group_size: int) -> np.ndarray:
    """Return the sorted hashes of prefixes whose window count exceeds the group size limit.

    As in a range partitioner, group sizes are estimated from a sample, which affects partitioning
    but never the result. There are at most about ``MAX_GROUPS`` hot prefixes of each length.
    """
    n_windows = passages.agg(F.sum("windows")).first()[0] or 0
    balanced_size = max(
        n_windows // (4 * shuffle_partitions(passages.sparkSession)), MIN_GROUP_SIZE
    )
    size_limit = max(min(group_size, balanced_size), n_windows // MAX_GROUPS)
    sample_interval = (
        max(min(group_size, SAMPLED_GROUP_SIZE), n_windows // MAX_GROUPS)
        // SAMPLES_PER_GROUP
        + 1
    )

    def sample_prefixes(
        words: pa.Array, digests: pa.Array, firsts: pa.Array
    ) -> Columns:
        windows = Windows.of(words, window)
        hashes = _hash_positions(
            digests, windows.owners, windows.in_text(windows.starts, firsts)
        )
        rows = np.flatnonzero(hashes % sample_interval == 0)
        prefixes = [np.zeros(len(rows), np.uint64)]
        for depth in range(window):
            prefixes.append(windows.lengthen(prefixes[-1], rows, depth))
        return {"prefix": np.concatenate(prefixes[1:]).view(np.int64)}

    sampled = flat_map_rows(
        passages.select("words", "digest", "first"), sample_prefixes, "prefix long"
    )
    hot_keys = (
        sampled.groupBy("prefix")
        .count()
        .where(F.col("count") > max(size_limit // sample_interval, 1))
    )
    return np.sort(
        hot_keys.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )


def _deal(
    words: pa.Array,
    digests: pa.Array,
    firsts: pa.Array,
    copies: pa.Array,
    *,
    window: int,
    crowded: np.ndarray,
) -> Columns:
    """Key each window by its shortest prefix that is not hot, and group the windows into leaves.

    ``crowded`` holds the sorted hot prefix hashes. A leaf contains consecutive windows with the
    same anchor and prefix. ``twin`` flags known duplicates: either the source text has multiple
    copies, or every window in the leaf is still hot at full length. Only the latter case relies on
    a 64-bit hash instead of comparing words. Those leaves need not be co-located, so they are
    spread across partitions.
    """
    windows = Windows.of(words, window)
    rows = np.arange(len(windows.starts))
    prefixes = np.zeros(len(rows), np.uint64)
    for depth in range(window):
        prefixes[rows] = extended = windows.lengthen(prefixes[rows], rows, depth)
        rows = rows[
            np.searchsorted(crowded, extended)
            < np.searchsorted(crowded, extended, "right")
        ]
    positions = windows.in_text(windows.anchors, firsts)
    is_duplicate = copies.to_numpy()[windows.owners] > 1
    is_duplicate[rows], prefixes[rows] = True, _hash_positions(
        digests, windows.owners[rows], positions[rows]
    )

    same_leaf = (np.diff(windows.anchors) == 0) & (np.diff(prefixes) == 0)
    leaf_offsets = np.flatnonzero(np.append(True, ~same_leaf))
    starts = windows.starts[leaf_offsets]
    sizes = np.diff(leaf_offsets, append=len(prefixes)) + window - 1
    return {
        "prefix": prefixes[leaf_offsets].view(np.int64),
        "words": windows.words.stretches(starts, sizes),
        "before": windows.anchors[leaf_offsets] - starts,
        "digest": digests.take(windows.owners[leaf_offsets]),
        "start": positions[leaf_offsets],
        "size": sizes,
        "twin": is_duplicate[leaf_offsets],
    }


def _find_subtree_repeats(leaves: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Build the subtrees for a batch of prefix groups and yield their repeated word spans."""
    suffix_offsets, starts, sizes = (
        leaves[name].to_numpy() for name in ("before", "start", "size")
    )
    left, right = Subtree.of(leaves["words"], suffix_offsets).repeats(window)
    is_duplicate = leaves["twin"].to_numpy(zero_copy_only=False)
    left[is_duplicate], right[is_duplicate] = (
        suffix_offsets[is_duplicate],
        (sizes - suffix_offsets)[is_duplicate],
    )
    repeated_rows = np.flatnonzero(right)
    yield {
        "digest": leaves["digest"].take(repeated_rows),
        "start": (starts - left)[repeated_rows],
        "stop": (starts + right)[repeated_rows],
    }


def find_maximal_repeats(
    passages: DataFrame, window: int, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return, per ``digest``, the ``spans`` covered by maximal repeats of ``window`` words or more.

    Overlapping or adjacent repeats in a text are merged into one span, from word ``start``
    (inclusive) to ``stop`` (exclusive).
    """
    build_leaves = partial(
        _deal, window=window, crowded=_find_hot_prefixes(passages, window, group_size)
    )
    leaves = flat_map_rows(passages.drop("windows"), build_leaves, _LEAVES_SCHEMA)
    find_repeats = partial(_find_subtree_repeats, window=window)
    repeats = map_groups(
        leaves, "prefix", find_repeats, _REPEATS_SCHEMA, LEAF_BATCH_SIZE
    )
    # No two leaves share a window, so sorting repeats by start also sorts them by stop.
    starts_sql = (
        "filter(found, (it, i) -> coalesce(it.start > get(found, i - 1).stop, true))"
    )
    stops_sql = (
        "filter(found, (it, i) -> coalesce(get(found, i + 1).start > it.stop, true))"
    )
    span_sql = "(a, b) -> named_struct('start', a.start, 'stop', b.stop)"
    return (
        repeats.groupBy("digest")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found"))
        .selectExpr(
            "digest", f"zip_with({starts_sql}, {stops_sql}, {span_sql}) AS spans"
        )
    )
