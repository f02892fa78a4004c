"""Select one text per near-duplicate group, using MinHash estimates of Jaccard similarity.

Editing a few percent of the words moves a near-duplicate outside a three-bit SimHash radius, even
though most shingles are unchanged. Here, texts are candidates if their sketches match in an LSH
band. Each is compared only with the first text in that bucket, so a group's cost is linear in its
size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm import frames, text
from cohortflow.llm.batches import Columns, as_lists, map_to_struct, concat_ranges
from cohortflow.llm.components import with_component_minimum
from cohortflow.operators.joins import lookup_join, salted_join
from cohortflow.workspace import ScratchScope

SHINGLE_TERMS = 3
SKETCH_SIZE = 64
BAND_SIZE = 4
MIN_SIMILARITY = 0.6
# Multiplying by an odd number permutes the 32-bit hashes.
_PERMUTATIONS = (
    text.mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


def _compute_minhash_sketches(texts: pa.Array) -> Columns:
    """Compute MinHash sketches of the shingles ending at each term; leading shingles are shorter."""
    terms = text.Words.of(text.normalize_terms(texts))
    hashes = terms.hashes()
    term_counts = np.diff(terms.offsets)
    shingles, positions = hashes, concat_ranges(np.zeros_like(term_counts), term_counts)
    for lag in range(1, SHINGLE_TERMS):
        shingles = text.mix64(
            shingles * text.GOLDEN_GAMMA + np.roll(hashes, lag) * (positions >= lag)
        )
    shingles, starts = shingles.astype(np.uint32), terms.offsets[:-1][term_counts > 0]
    min_hashes = np.zeros((SKETCH_SIZE, len(texts)), np.uint32)
    min_hashes[:, term_counts > 0] = [
        np.minimum.reduceat(shingles * factor, starts) for factor in _PERMUTATIONS
    ]
    offsets = np.arange(len(texts) + 1) * SKETCH_SIZE
    return {"sketch": as_lists(offsets, min_hashes.T.ravel().view(np.int32))}


def _build_lsh_edges(nodes: DataFrame) -> DataFrame:
    """Link each node to the smallest node in each of its buckets, subject to ``MIN_SIMILARITY``."""
    band_keys = (
        F.xxhash64("kind", F.lit(start), F.slice("sketch", start, BAND_SIZE))
        for start in range(1, SKETCH_SIZE, BAND_SIZE)
    )
    bands = nodes.select("node", F.explode(F.array(*band_keys)).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("node").alias("parent"), F.count("*").alias("size")
    )
    collisions = lookup_join(
        bands, frames.materialise(buckets.where("size > 1").drop("size")), "band"
    )
    candidate_pairs = frames.materialise(
        collisions.where("node > parent").select("node", "parent").distinct()
    )
    pairs_with_sketch = candidate_pairs.join(
        nodes.select("node", "sketch").hint("merge"), "node"
    )
    parent_sketches = nodes.selectExpr("node AS parent", "sketch AS theirs")
    match_count = F.expr(
        "size(array_remove(zip_with(sketch, theirs, (a, b) -> a = b), false))"
    )
    return (
        salted_join(
            pairs_with_sketch,
            parent_sketches,
            ["parent"],
            "inner",
            probe=candidate_pairs,
        )
        .where(match_count >= MIN_SIMILARITY * SKETCH_SIZE)
        .select("node", "parent")
    )


def find_group_representatives(
    documents: DataFrame, identifier: Column, partition_key: Column
) -> DataFrame:
    """Return the smallest ``identifier`` in each near-duplicate group as the column ``first``.

    Texts with the same ``partition_key`` are linked if their estimated similarity is at least
    ``MIN_SIMILARITY``, and each group is a connected component. Null texts and texts without
    letters are treated as duplicates of each other.
    """
    sketch = map_to_struct(
        _compute_minhash_sketches, "sketch array<int>", frames.sanitise_text()
    )["sketch"]
    with ScratchScope(documents.sparkSession) as scratch:
        nodes = frames.materialise(
            documents.select(
                identifier.alias("first"),
                partition_key.alias("kind"),
                sketch.alias("sketch"),
            )
            .groupBy("kind", "sketch")
            .agg(F.min("first").alias("first"))
            .withColumn("node", F.xxhash64("kind", "sketch"))
        )
        components = with_component_minimum(
            nodes.select("node", "first"), _build_lsh_edges(nodes), "first"
        )
        return scratch.keep(components.select("first").distinct())
