"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Repeats are found with a prefix-partitioned suffix tree (:mod:`cohortflow.llm.suffix_tree`) whose
suffixes start at window anchors. Most suffixes would become shallow leaves, so they are pruned
before their text is shuffled: a window whose anchor is unique in the corpus cannot repeat.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import frames, text
from cohortflow.llm.batches import (
    Columns,
    as_lists,
    flat_map_rows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    map_to_struct,
    concat_ranges,
)
from cohortflow.llm.suffix_tree import (
    GROUP_SIZE,
    PASSAGES_SCHEMA,
    Windows,
    find_maximal_repeats,
)
from cohortflow.operators.joins import salted_join
from cohortflow.workspace import ScratchScope

MAX_HOT_ANCHORS = 100_000
_LOW_32_BITS_MASK = 0xFFFFFFFF
_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, stop: int>>)"


def _extract_anchors(texts: pa.Array, digests: pa.Array, window: int) -> Columns:
    """Return each anchor with its run of consecutive windows, packed as ``start << 32 | count``."""
    windows = Windows.of(texts, window)
    run_offsets = np.flatnonzero(np.diff(windows.anchors, prepend=-1))
    text_indices = windows.owners[run_offsets]
    starts = windows.starts[run_offsets] - windows.words.offsets[text_indices]
    return {
        "digest": digests.take(text_indices),
        "anchor": windows.anchor_hashes[run_offsets].view(np.int64),
        "run": starts << 32 | np.diff(run_offsets, append=len(windows.starts)),
    }


def _extract_passages(
    texts: pa.Array,
    digests: pa.Array,
    copies: pa.Array,
    runs: pa.ListArray,
    window: int,
) -> Columns:
    """Merge adjacent window runs in each text and extract their passages. Runs must be sorted."""
    words = text.Words.of(texts)
    packed_runs = runs.flatten().to_numpy()
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(runs).to_numpy())
    )
    starts = packed_runs >> 32
    counts = packed_runs & _LOW_32_BITS_MASK
    is_adjacent = (text_indices[1:] == text_indices[:-1]) & (
        starts[1:] == (starts + counts)[:-1]
    )
    offsets = np.flatnonzero(np.append(True, ~is_adjacent))
    text_indices = text_indices[offsets]
    starts = starts[offsets]
    counts = np.add.reduceat(counts, offsets)
    return {
        "words": words.stretches(
            words.offsets[text_indices] + starts, counts + window - 1
        ),
        "digest": digests.take(text_indices),
        "first": starts,
        "copies": copies.take(text_indices),
        "windows": counts,
    }


def _filter_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Keep the rows whose anchor occurs more than once.

    An anchor is hot if it accounts for over ``1 / MAX_HOT_ANCHORS`` of all rows, so there are at
    most ``MAX_HOT_ANCHORS`` of them. They are broadcast to avoid shuffling their rows by anchor.
    """
    repeated = frames.materialise(anchors.groupBy("anchor").count().where("count > 1"))
    hot_keys = F.broadcast(
        repeated.where(F.col("count") > anchors.count() / MAX_HOT_ANCHORS)
    )
    cold_rows = anchors.join(hot_keys, "anchor", "left_anti").join(
        repeated, "anchor", "left_semi"
    )
    return anchors.join(hot_keys, "anchor", "left_semi").unionByName(cold_rows)


def _find_candidate_passages(documents: DataFrame, window: int) -> DataFrame:
    """Materialise the passages whose windows have repeated anchors, once per distinct text."""
    texts = documents.select(frames.sanitise_text().alias("text"), frames.text_digest())
    with ScratchScope(documents.sparkSession) as scratch:
        schema = "digest binary, anchor long, run long"
        anchors = frames.materialise(
            flat_map_rows(texts, partial(_extract_anchors, window=window), schema)
        )
        runs = frames.materialise(
            _filter_repeated_anchors(anchors)
            .groupBy("digest")
            .agg(F.sort_array(F.collect_set("run")).alias("runs"))
        )
        distinct_texts = texts.groupBy("digest").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        candidates = distinct_texts.join(runs, "digest").select(
            "text", "digest", "copies", "runs"
        )
        passages = flat_map_rows(
            candidates, partial(_extract_passages, window=window), PASSAGES_SCHEMA
        )
        return scratch.keep(frames.materialise(passages))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    """Remove each span's words and trailing whitespace from its text."""
    words = text.Words.of(texts)
    flat_spans = spans.flatten()
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(spans).to_numpy())
    )
    starts, stops = (
        words.offsets[text_indices] + flat_spans.field(n).to_numpy()
        for n in ("start", "stop")
    )
    next_word_starts = np.append(words.starts, len(words.data))[stops]
    span_bytes = (
        np.minimum(next_word_starts, words.text_offsets[text_indices + 1])
        - words.starts[starts]
    )
    data = np.delete(words.data, concat_ranges(words.starts[starts], span_bytes))
    removed_bytes = np.bincount(text_indices, span_bytes, len(texts)).astype(np.int64)
    return {
        "kept_text": text.from_utf8_bytes(
            data, words.text_offsets - lengths_to_offsets(removed_bytes)
        ),
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(text_indices, stops - starts, len(texts)).astype(
            np.int64
        ),
    }


def _with_removed_spans(
    documents: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Alias the input columns by position, then add ``spans`` and the removal result ``cut``."""
    if window < 1:
        raise ValueError("window must be positive")
    with ScratchScope(documents.sparkSession) as scratch:
        repeats = find_maximal_repeats(
            _find_candidate_passages(documents, window), window, group_size
        )
        repeats = scratch.keep(frames.materialise(repeats))
    keyed_docs = frames.add_working_columns(documents, digest=frames.text_digest())
    text_col = frames.sanitise_text(frames.positional_column_name(documents, "text"))
    schema = "kept_text string, n_words long, n_removed long"
    return (
        salted_join(keyed_docs, repeats, ["digest"], "left")
        .withColumn("spans", F.coalesce("spans", F.expr(_EMPTY_SPANS_SQL)))
        .withColumn(
            "cut", map_to_struct(_remove_spans, schema, text_col, F.col("spans"))
        )
    )


def annotate_repeats(
    documents: DataFrame, *, window: int = 35, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Append ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` to each row.

    A word is removed if it is part of ``window`` consecutive words that also occur elsewhere in the
    input, including in the same document. All occurrences are removed. Words are compared without
    normalisation, and the remaining words keep their spacing. Spans are zero-based word ranges with
    an exclusive ``stop``. Each subtree handles up to about ``group_size`` windows; this setting
    does not affect the result.

    Null texts are treated as empty, and texts shorter than the window are unchanged. A task holds
    the full text in memory while removing spans. Duplicate rows count as repeats of each other. Ids
    are ignored, empty input produces empty output, and the new columns overwrite any existing
    columns with the same names.
    """
    output_cols = {
        name: F.col("cut")[name] for name in ("kept_text", "n_words", "n_removed")
    }
    annotated = _with_removed_spans(documents, window, group_size)
    return frames.restore_columns(
        annotated, documents, **output_cols, removed_spans=F.col("spans")
    )


def strip_repeats(
    documents: DataFrame, *, window: int = 35, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove the repeats found by :func:`annotate_repeats` from the ``text`` column.

    Documents that lose all their words are dropped. If an ``n_chars`` column exists, it is
    recomputed for shortened texts. All other values are unchanged.
    """
    result = _with_removed_spans(documents, window, group_size).where(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    updates = {"text": F.col("cut.kept_text")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.length("cut.kept_text")
    for name, value in updates.items():
        positional_name = frames.positional_column_name(documents, name)
        updated_value = F.when(F.col("cut.n_removed") > 0, value)
        result = result.withColumn(
            positional_name, updated_value.otherwise(F.col(positional_name))
        )
    return frames.restore_columns(result, documents)
