"""Near-duplicate detection with SimHash (Charikar, 2002) and exact vantage-point tree search.

The upper levels of a tree partition the distinct fingerprints into shards. Each fingerprint is also
replicated to the shards within its search radius, and a task builds the subtree for each shard.

Hamming distances between 64-bit fingerprints concentrate around 32, so most fingerprints lie near a
shard boundary. However, two fingerprints within ``d`` bits are within ``d // 2`` bits in at least
one half. Searching one tree per half with that smaller radius crosses far fewer boundaries.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import frames, text
from cohortflow.llm.batches import (
    Columns,
    group_slices,
    map_groups,
    lengths_to_offsets,
    map_to_struct,
    concat_ranges,
)
from cohortflow.llm.components import EDGE_SCHEMA, as_stars, with_component_minimum
from cohortflow.llm.vantage_tree import (
    ALL_BITS,
    HammingMetric,
    VantageTree,
    hamming_distance,
)
from cohortflow.llm.xxh64 import hash_slices
from cohortflow.operators.joins import salted_join
from cohortflow.workspace import ScratchScope

HASH_SEED = 42
HALF_MASKS = (ALL_BITS >> 32, ALL_BITS ^ (ALL_BITS >> 32))
SHARD_SIZE = 250_000
MIN_SHARD_SIZE = 100
MAX_SHARDS = 1 << 15
SAMPLES_PER_SHARD = 24
LEAF_SIZE = 64


def _majority_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each group of hashes, counting one bit per half per pass."""
    non_empty = group_sizes > 0
    bit_counts = np.zeros((len(group_sizes), 2, 32), np.int64)
    starts = lengths_to_offsets(group_sizes)[:-1][non_empty]
    for bit in range(32):
        packed_sums = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts)
        bit_counts[non_empty, 1, bit], bit_counts[non_empty, 0, bit] = np.divmod(
            packed_sums, 1 << 32
        )
    is_majority = 2 * bit_counts.reshape(-1, 64) > group_sizes[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = text.Words.of(text.join_words(pc.ascii_lower(texts)))
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    last_words = first_words + np.repeat(widths, n_shingles) - 1
    hashes = hash_slices(
        words.data, words.starts[first_words], words.stops[last_words], HASH_SEED
    )
    return _majority_bits(hashes, n_shingles)


def simhash(column: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a non-null text as a signed 64-bit integer.

    A bit is 1 if it is set in the XXH64 hash of more than half the shingles, counting duplicates.
    A shingle is ``shingle_words`` words, ASCII-lowercased and joined by spaces. A shorter text
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> Columns:
        return {"bits": _compute_fingerprints(texts, shingle_words)}

    return map_to_struct(fingerprint_batch, "bits long", column)["bits"]


def _sample_for_sharding(nodes: DataFrame, shard_size: int) -> np.ndarray:
    """Collect a bounded sample to choose shard boundaries. It affects partitioning, not results."""
    n_nodes = nodes.count()
    min_shards = min(
        frames.shuffle_partitions(nodes.sparkSession), n_nodes // MIN_SHARD_SIZE
    )
    sample_size = (
        min(max(n_nodes // shard_size, min_shards), MAX_SHARDS) * SAMPLES_PER_SHARD
    )
    sample = nodes.where(
        F.pmod(F.xxhash64("node"), F.lit(max(n_nodes, 1))) < sample_size
    )
    return sample.toArrow()["node"].to_numpy().view(np.uint64)


def _search(
    nodes: DataFrame,
    max_distance: int,
    shard_size: int,
    emit_pairs: Callable[[np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Pass each pair of distinct ``node`` values within ``max_distance`` to ``emit_pairs`` once."""
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    full_metric = HammingMetric(ALL_BITS, max_distance)
    metrics_by_half = [
        (HammingMetric(mask, max_distance // 2), full_metric) for mask in HALF_MASKS
    ]
    sample = _sample_for_sharding(nodes, shard_size)
    partitioners = [
        VantageTree(sample, metrics, SAMPLES_PER_SHARD) for metrics in metrics_by_half
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["node"].to_numpy()
            all_primary = np.ones(len(batch), bool)
            for half, partitioner in enumerate(partitioners):
                rows, leaves, is_primary = partitioner.leaves(
                    points.view(np.uint64), all_primary
                )
                shards = leaves * len(metrics_by_half) + half
                yield pa.record_batch(
                    {"shard": shards, "node": points[rows], "home": is_primary}
                )

    def search_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        shards = batch["shard"].to_numpy()
        points = batch["node"].to_numpy().view(np.uint64)
        is_primary = batch["home"].to_numpy(zero_copy_only=False)
        for rows in group_slices(shards):
            half = shards[rows.start] % len(metrics_by_half)
            tree = VantageTree(
                points[rows][is_primary[rows]], metrics_by_half[half], LEAF_SIZE
            )
            for left, right in tree.pairs(np.sort(points[rows][~is_primary[rows]])):
                # To avoid duplicates, emit pairs that match in both halves from the first only.
                keep = (
                    hamming_distance(left, right, HALF_MASKS[0]) <= max_distance // 2
                ) == (half == 0)
                yield emit_pairs(left[keep].view(np.int64), right[keep].view(np.int64))

    sharded_nodes = nodes.mapInArrow(
        assign_shards, "shard long, node long, home boolean"
    )
    return map_groups(sharded_nodes, "shard", search_shards, schema)


def find_close_pairs(
    fingerprints: DataFrame, *, max_distance: int = 3, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``low, high, distance`` for distinct ``fingerprint`` values within ``max_distance``."""

    def order_pairs(left: np.ndarray, right: np.ndarray) -> Columns:
        return {"low": np.minimum(left, right), "high": np.maximum(left, right)}

    nodes = frames.materialise(
        fingerprints.selectExpr("fingerprint AS node").dropna().distinct()
    )
    pairs = _search(nodes, max_distance, shard_size, order_pairs, "low long, high long")
    return pairs.withColumn("distance", F.expr("bit_count(low ^ high)"))


def _assign_group_leaders(
    members: DataFrame, rank: Column, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each distinct fingerprint (``node``) to its component's minimum ``rank`` (``leader``)."""
    with ScratchScope(members.sparkSession) as scratch:
        nodes = frames.materialise(
            members.groupBy("node").agg(F.min(rank).alias("leader"))
        )
        edges = _search(
            nodes.select("node"), max_distance, shard_size, as_stars, EDGE_SCHEMA
        )
        return scratch.keep(with_component_minimum(nodes, edges, "leader"))


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the hexadecimal ``fingerprint`` and ``component_id`` for each row.

    Fingerprints share an edge if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Fingerprints are deduplicated before the search,
    and each task reduces its pairs to one edge per fingerprint. Shards hold about ``shard_size``
    fingerprints, or more if needed to stay within ``MAX_SHARDS``; sharding does not affect results.

    Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    Null ids are ignored when taking the minimum, so ``component_id`` is null only if all ids in the
    group are null. Texts are never truncated. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprint = simhash(frames.sanitise_text(), shingle_words)
    members = frames.materialise(documents.select("doc_id", fingerprint.alias("node")))
    leaders = _assign_group_leaders(members, F.col("doc_id"), max_distance, shard_size)
    return salted_join(members, leaders, ["node"], "inner").selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "leader AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one unmodified row per group found by :func:`group_near_duplicates`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties, such as duplicate rows, are
    broken by the text digest and then by the other columns. The documents are shuffled only once:
    a single aggregation both breaks ties and flags the group leaders.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", frames.text_digest()
    )
    fingerprint = simhash(frames.sanitise_text(), shingle_words)
    with ScratchScope(documents.sparkSession) as scratch:
        members = frames.materialise(
            documents.select(row_key.alias("own"), fingerprint.alias("node"))
        )
        leaders = _assign_group_leaders(members, F.col("own"), max_distance, shard_size)
        leaders = scratch.keep(frames.materialise(leaders.select("leader").distinct()))
    keyed_docs = frames.add_working_columns(documents, leader=row_key)
    input_cols = keyed_docs.columns[:-1]
    non_text_cols = [
        col
        for col, name in zip(input_cols, documents.columns)
        if name.lower() != "text"
    ]
    tie_break = F.struct(*non_text_cols).cast("string").alias("tie_break")
    deduplicated = (
        keyed_docs.select("leader", F.struct(*input_cols).alias("row"), tie_break)
        .unionByName(leaders.withColumn("leads", F.lit(True)), allowMissingColumns=True)
        .groupBy("leader")
        .agg(
            F.min_by("row", "tie_break").alias("row"), F.bool_or("leads").alias("leads")
        )
        .where("leads")
    )
    return frames.restore_columns(deduplicated.select("row.*"), documents)
