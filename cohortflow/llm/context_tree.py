"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision has a tree of contexts (the preceding
0 to ``depth`` bytes), and each node of that tree has a Krichevsky-Trofimov (KT) estimate. A node's
weighted probability is the average of its own estimate and the product of its children's weighted
probabilities, which mixes all depths and all prunings of the tree at once.

KT probabilities depend only on counts, not on order, so training is a distributed count of byte
*n-grams*. An n-gram is packed into an integer, with the predicted byte in the low eight bits and
its context, most recent byte first, in the higher bits. A node key has the same layout, but the
byte is replaced by a leading 1 followed by the bits decided so far.

Subtree weights are computed in separate tasks. A subtree is rooted at ``SUBTREE_DEPTH`` bytes of
context, or deeper while that context is *hot* (shared by too many n-grams). Only the upper levels,
above the subtree roots, are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import text
from cohortflow.llm.batches import Columns, map_groups, offsets_to_parent_indices
from cohortflow.llm.frames import shuffle_partitions, materialise, join_on_text_digest
from cohortflow.llm.tokens import MAX_COMMON_TOKENS, count_tokens, sum_token_values
from cohortflow.workspace import ScratchScope

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
SUBTREE_GRAMS = 100_000
# A full-length context has at most 256 n-grams, each with up to two rows: training and scoring.
MIN_SUBTREE_GRAMS = 512
# Maximum number of hot contexts per depth in the upper levels; each has up to 255 nodes.
MAX_HOT_CONTEXTS = 4096
# Whitespace never occurs inside a word, so a line feed can mark the start and end of a text.
BOUNDARY = "\n"


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram and source text index for every byte, including each text's end marker."""
    normalised = text.join_words(pc.ascii_lower(texts))
    data, offsets = text.to_utf8_bytes(
        text.add_affixes(normalised, BOUNDARY * 7, BOUNDARY)
    )
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    cross_text_indices = (offsets[1:-1, None] - np.arange(1, 8)).ravel()
    ngrams = np.delete(byte_windows & ((1 << 8 * (depth + 1)) - 1), cross_text_indices)
    return pa.array(ngrams), offsets_to_parent_indices(
        offsets - 7 * np.arange(len(offsets))
    )


def _iter_bit_decisions(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf node keys and bit values for each of a byte's eight binary decisions."""
    byte = ngrams & 0xFF
    for bit_index in range(8):
        yield (ngrams - byte) | ((0x100 | byte) >> (8 - bit_index)), (
            byte >> (7 - bit_index)
        ) & 1


def _ancestors(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys & ((1 << 8 * (depth + 1)) - 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    results = np.array([math.lgamma(value) for value in encoded.dictionary.to_numpy()])
    return results[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth, with their zero/one counts and log weighted probabilities.

    ``trust`` is the mixing weight: the posterior probability that a node's own estimate applies
    rather than a deeper one.
    """

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def weigh(
        cls, keys: np.ndarray, counts: np.ndarray, child_log_probs: np.ndarray | None
    ) -> "_Level":
        """Build a level from counts and summed child log probabilities (``None`` for leaves)."""
        zeros, ones = counts
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if child_log_probs is None:
            return cls(keys, counts, log_kt, np.ones(len(keys)))
        log_total = np.logaddexp(log_kt, child_log_probs)
        return cls(keys, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    @classmethod
    def above(
        cls, keys: np.ndarray, counts: np.ndarray, log_weighted: np.ndarray, depth: int
    ) -> tuple["_Level", np.ndarray]:
        """Return the nodes' parent level at ``depth`` and each node's parent index."""
        keys, parent_indices = np.unique(_ancestors(keys, depth), return_inverse=True)
        counts = np.array(
            [np.bincount(parent_indices, bit_counts) for bit_counts in counts]
        )
        return (
            cls.weigh(keys, counts, np.bincount(parent_indices, log_weighted)),
            parent_indices,
        )

    @cached_property
    def index(self) -> pd.Index:
        """Return a hash index of the node keys."""
        return pd.Index(self.keys)

    def predict(
        self, node_indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix the nodes' KT estimates for ``bits`` with the predictions from the child level."""
        totals = self.counts[0, node_indices] + self.counts[1, node_indices]
        kt_probs = (self.counts[bits, node_indices] + 0.5) / (totals + 1)
        return child_probs + self.trust[node_indices] * (kt_probs - child_probs)


def _compute_subtree_weights(
    keys: np.ndarray,
    bits: np.ndarray,
    train_counts: np.ndarray,
    depth: int,
    root_depth: int,
) -> tuple[_Level, np.ndarray]:
    """Compute weights for complete subtrees; return the root level and each bit's probability."""
    leaf_keys, node_indices = np.unique(keys, return_inverse=True)
    counts = np.bincount(
        bits * len(leaf_keys) + node_indices, train_counts, 2 * len(leaf_keys)
    ).reshape(2, -1)
    level = _Level.weigh(leaf_keys, counts, None)
    probs = level.predict(node_indices, bits, np.zeros(len(bits)))
    for parent_depth in range(depth - 1, root_depth - 1, -1):
        level, parent_indices = _Level.above(
            level.keys, level.counts, level.log_weighted, parent_depth
        )
        node_indices = parent_indices[node_indices]
        probs = level.predict(node_indices, bits, probs)
    return level, probs


@dataclass(frozen=True)
class ContextTreeModel:
    """The materialised n-gram counts of a corpus, which fully determine the weighted tree."""

    depth: int
    counts: DataFrame


def fit_context_tree(documents: DataFrame, *, depth: int = 5) -> ContextTreeModel:
    """Fit a model on every byte of the ``text`` column, with contexts of up to ``depth`` bytes.

    Each text is normalised by lower-casing A-Z, joining its words with single spaces and appending
    an end marker. The tree is not pruned. A model fitted on no texts assigns eight bits per byte.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between {SUBTREE_DEPTH} and {MAX_DEPTH}")
    return ContextTreeModel(
        depth, count_tokens(documents, partial(_extract_ngrams, depth=depth), "long")
    )


def _assign_subtrees(ngrams: DataFrame, depth: int, subtree_grams: int) -> DataFrame:
    """Add a ``subtree`` key encoding each n-gram's shortest non-hot context and its length."""
    total = ngrams.count()
    ngrams_per_partition = total // shuffle_partitions(ngrams.sparkSession)
    limit = max(
        min(subtree_grams, ngrams_per_partition),
        total // MAX_HOT_CONTEXTS,
        MIN_SUBTREE_GRAMS,
    )
    context = F.expr("shiftright(token, 8) & (shiftleft(1L, 8 * root) - 1)")
    ngrams = ngrams.withColumn("root", F.lit(SUBTREE_DEPTH))
    for root_depth in range(SUBTREE_DEPTH, depth):
        context_counts = (
            ngrams.where(f"root = {root_depth}")
            .groupBy(context.alias("context"))
            .count()
        )
        if not (
            hot_contexts := [
                row.context
                for row in context_counts.where(f"count > {limit}").collect()
            ]
        ):
            break
        # Every ancestor of a hot context is also hot, so each depth can add its byte independently.
        context_at_depth = F.shiftright("token", 8) % (1 << 8 * root_depth)
        ngrams = ngrams.withColumn(
            "root", F.col("root") + context_at_depth.isin(hot_contexts).cast("int")
        )
    return ngrams.withColumn("subtree", context * 8 + F.col("root")).drop("root")


def _group_by_root_depth(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each subtree root depth with its distinct n-grams, total counts and training counts."""
    root_depths = batch["subtree"].to_numpy() % 8
    for root_depth in np.unique(root_depths).tolist():
        group = batch.filter(root_depths == root_depth)
        tokens, token_indices = np.unique(
            group["token"].to_numpy(), return_inverse=True
        )
        total_counts, train_counts = (
            np.bincount(token_indices, group[name].to_numpy())
            for name in ("count", "trained")
        )
        yield root_depth, tokens, total_counts, train_counts


def _compute_upper_levels(ngrams: DataFrame, depth: int) -> list[_Level]:
    """Return the levels above the subtree roots, shallowest first."""

    def compute_root_stats(batch: pa.RecordBatch) -> Iterator[Columns]:
        for root_depth, tokens, _, train_counts in _group_by_root_depth(batch):
            for keys, bits in _iter_bit_decisions(tokens):
                roots, _ = _compute_subtree_weights(
                    keys, bits, train_counts, depth, root_depth
                )
                yield {
                    "level": np.full(len(roots.keys), root_depth - 1),
                    "key": _ancestors(roots.keys, root_depth - 1),
                    **dict(zip(sum_columns, (*roots.counts, roots.log_weighted))),
                }

    sum_columns = "zeros", "ones", "below"
    schema = "level int, key long, zeros double, ones double, below double"
    root_stats = map_groups(
        ngrams.where("trained > 0"), "subtree", compute_root_stats, schema
    )
    collected = root_stats.groupBy("level", "key").sum(*sum_columns).toArrow()
    levels, keys, *totals = (column.to_numpy() for column in collected.columns)
    upper_levels: list[_Level] = []
    for level in reversed(range(levels.max(initial=-1) + 1)):
        child_keys = keys[levels == level]
        child_stats = np.array(totals)[:, levels == level]
        for child_level in upper_levels[:1]:
            child_keys = np.append(child_keys, child_level.keys)
            child_stats = np.hstack(
                [child_stats, np.vstack([child_level.counts, child_level.log_weighted])]
            )
        upper_levels.insert(
            0, _Level.above(child_keys, child_stats[:2], child_stats[2], level)[0]
        )
    return upper_levels


def _compute_ngram_code_lengths(
    model: ContextTreeModel, extra_counts: DataFrame, subtree_grams: int
) -> DataFrame:
    """Return the combined count and code length of each n-gram in the model or ``extra_counts``."""
    combined = (
        model.counts.withColumn("trained", F.col("count"))
        .unionByName(extra_counts, True)
        .fillna(0)
    )
    depth = model.depth
    ngrams = _assign_subtrees(combined, model.depth, subtree_grams)
    upper_levels = _compute_upper_levels(ngrams, depth)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for root_depth, tokens, total_counts, train_counts in _group_by_root_depth(
            batch
        ):
            code_length = np.zeros(len(tokens))
            for keys, bits in _iter_bit_decisions(tokens):
                _, probs = _compute_subtree_weights(
                    keys, bits, train_counts, depth, root_depth
                )
                for level_depth, level in reversed(
                    list(enumerate(upper_levels[:root_depth]))
                ):
                    # A node unseen in training predicts 0.5, as do all of its descendants.
                    node_indices = level.index.get_indexer(
                        _ancestors(keys, level_depth)
                    )
                    mixed_probs = level.predict(node_indices, bits, probs)
                    probs = np.where(node_indices < 0, probs, mixed_probs)
                code_length -= np.log2(probs)
            yield {
                "token": tokens,
                "count": total_counts.astype(np.int64),
                "bits": code_length,
            }

    return map_groups(
        ngrams, "subtree", score_batch, "token long, count long, bits double"
    )


def code_lengths(
    documents: DataFrame,
    model: ContextTreeModel,
    *,
    unseen: DataFrame | None = None,
    max_common: int = MAX_COMMON_TOKENS,
    subtree_grams: int = SUBTREE_GRAMS,
) -> DataFrame:
    """Return ``score`` (log10 probability), ``n_bytes`` and ``bits_per_byte`` by text ``digest``.

    The model is fixed during scoring, so each n-gram's code length is computed once and then summed
    per text. ``n_bytes`` includes the end marker. If the model was fitted on a subset of
    ``documents``, pass the remaining rows as ``unseen`` to avoid recounting the training n-grams.

    A subtree holds at most ``subtree_grams`` n-grams, or ``1 / MAX_HOT_CONTEXTS`` of all n-grams if
    that is larger. This limit does not affect the scores.
    """
    tokenizer = partial(_extract_ngrams, depth=model.depth)
    with ScratchScope(documents.sparkSession) as scratch:
        extra_counts = count_tokens(
            documents if unseen is None else unseen, tokenizer, "long"
        )
        ngram_bits = materialise(
            _compute_ngram_code_lengths(model, extra_counts, subtree_grams)
        )
        totals = sum_token_values(
            documents, tokenizer, ngram_bits, {"bits": 0.0}, max_common
        )
        scores = totals.select(
            "digest",
            (F.col("bits") * -math.log10(2)).alias("score"),
            F.col("n_tokens").alias("n_bytes"),
            (F.col("bits") / F.col("n_tokens")).alias("bits_per_byte"),
        )
        return scratch.keep(materialise(scores))


def score_documents(documents: DataFrame, model: ContextTreeModel) -> DataFrame:
    """Score each row's full ``text`` and append the columns from :func:`code_lengths`.

    A null or empty text is scored as just the end marker. Duplicate rows get the same score, ids
    are ignored, and empty input gives empty output. The new columns overwrite existing columns with
    the same names.
    """
    return join_on_text_digest(documents, code_lengths(documents, model))
