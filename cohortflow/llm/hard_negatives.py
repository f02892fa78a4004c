"""Exact hard negative mining for contrastive training, with candidates pruned by one-bit codes.

Vectors are quantised to integers so that scores are exact and reproducible across machines. For
each anchor-candidate pair, popcounts over the candidate's code (:mod:`cohortflow.llm.bit_codes`)
give guaranteed bounds on the score. The exact score is computed only if those bounds overlap a
target score range (a *band*), and each band narrows as its top-k candidates are found.

Positives and negatives use the same search. Positives come from the anchor's label, using one band
that covers all scores; negatives come from the other labels, using one band per positive.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm import bit_codes, frames
from cohortflow.llm.batches import Columns, map_to_struct
from cohortflow.llm.bit_codes import (
    CODE_FIELDS,
    Codes,
    QueryPlanes,
    group_by_dimension,
    vectors_to_matrix,
)
from cohortflow.llm.tiles import (
    BLOCK_VALUES,
    TopKAccumulator,
    slice_query_batches,
    search_in_tiles,
)
from cohortflow.workspace import ScratchScope

MAX_VALUES_PER_BATCH = 1 << 16
# Two vectors with squared norms below this cannot overflow a 64-bit score.
MAX_SCORE = 2**62
_EMPTY_BAND = f"named_struct('low', {MAX_SCORE}L, 'high', -{MAX_SCORE}L)"
_WHOLE_BAND = f"named_struct('low', -{MAX_SCORE}L, 'high', {MAX_SCORE}L)"


def _encode_rows(
    embeddings: DataFrame, is_anchor: Column, scale: int, seed: int
) -> DataFrame:
    """Materialise the valid rows with their quantised ``vector`` and its bit code."""
    squared_norm_bound = (
        f"aggregate(embedding, 0D, (sum, x) -> sum + pow(abs(x * {scale}D) + 1, 2))"
    )
    quantised = F.expr(
        f"transform(embedding, x -> int(floor(double(x) * {scale}))) AS vector"
    )
    valid_rows = embeddings.where(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm_bound} < {MAX_SCORE}D"
    ).select(
        F.col("vec_id").cast("long"), "label", quantised, is_anchor.alias("is_anchor")
    )

    def encode(vectors: pa.ListArray) -> Columns:
        return bit_codes.encode(group_by_dimension(vectors), len(vectors), seed)

    codes = map_to_struct(
        encode, CODE_FIELDS, F.col("vector"), piece_bytes=MAX_VALUES_PER_BATCH
    )
    return frames.materialise(frames.with_struct_fields(valid_rows, codes))


def may_score_in_bands(
    anchors: QueryPlanes, codes: Codes, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose score bounds overlap any of the anchor's bands."""
    centres, radii = anchors.certain_cosines(codes)
    norm_products = anchors.norms * codes.norms
    min_scores = (centres - radii) * norm_products
    max_scores = (centres + radii) * norm_products
    overlaps = np.zeros(norm_products.shape, bool)
    for low, high in zip(lows.T[..., None], highs.T[..., None]):
        overlaps |= (low <= high) & (max_scores >= low) & (min_scores <= high)
    return overlaps


def _search_tile(
    cell: int,
    visitors: pa.StructArray,
    chunks: Iterator[pa.StructArray],
    *,
    same_label: bool,
    k: int,
    seed: int,
) -> Columns:
    """Return the top ``k`` scores per anchor and band. All anchors need the same band count."""
    anchors = vectors_to_matrix(visitors.field("vector"), np.int64)
    anchor_ids = visitors.field("vec_id").to_numpy()
    anchor_labels = visitors.field("label").to_numpy(zero_copy_only=False)
    bands = visitors.field("bands").flatten()
    batches = slice_query_batches(len(anchors))
    lows, highs = (
        bands.field(bound).to_numpy().reshape(len(anchors), -1)
        for bound in ("low", "high")
    )
    planes = [
        QueryPlanes.of(anchors[batch].astype(np.float64), seed) for batch in batches
    ]
    # The accumulator keeps the smallest keys, so scores are negated.
    top_k = TopKAccumulator(lows.size, k, MAX_SCORE)
    list_ids = np.arange(lows.size).reshape(lows.shape)
    for chunk in chunks:
        codes = Codes.of(chunk)
        ids = chunk.field("vec_id").to_numpy()
        labels = chunk.field("label").to_numpy(zero_copy_only=False)
        vectors = vectors_to_matrix(chunk.field("vector"), np.int64)
        for batch, batch_planes in zip(batches, planes):
            min_scores = np.maximum(lows[batch], -top_k.keys[list_ids[batch], -1])
            max_scores = highs[batch]
            is_candidate = may_score_in_bands(
                batch_planes, codes, min_scores, max_scores
            ) & (ids != anchor_ids[batch, None])
            is_candidate &= (labels == anchor_labels[batch, None]) == same_label
            scores = np.zeros(is_candidate.shape, np.int64)
            for anchor_scores, mask, anchor in zip(
                scores, is_candidate, anchors[batch]
            ):
                anchor_scores[mask] = vectors[mask] @ anchor
            for band_list_ids, low, high in zip(
                list_ids[batch].T, min_scores.T[..., None], max_scores.T[..., None]
            ):
                rows, columns = np.nonzero(
                    is_candidate & (scores >= low) & (scores <= high)
                )
                top_k.offer(band_list_ids[rows], -scores[rows, columns], ids[columns])
    result_list_ids, keys, ids = top_k.entries()
    anchor_indices, band_indices = np.divmod(result_list_ids, lows.shape[1])
    query_ids = visitors.field("visitor").take(anchor_indices)
    return {"visitor": query_ids, "band": band_indices, "id": ids, "score": -keys}


def _top_k_per_band(
    rows: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    k: int,
    seed: int,
    block_values: int,
) -> DataFrame:
    """Return ``visitor, band, id, score, rank`` for the top ``k`` rows per anchor and band."""
    cell = F.xxhash64(F.size("vector"), *(["label"] if same_label else []))
    search_inputs = (
        df.withColumn("cell", cell) for df in (rows.drop("is_anchor"), anchors)
    )
    search = partial(_search_tile, same_label=same_label, k=k, seed=seed)
    schema = "visitor long, band int, id long, score long"
    rank_window = Window.partitionBy("visitor", "band").orderBy(F.desc("score"), "id")
    return (
        search_in_tiles(*search_inputs, search, schema, block_values)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(f"rank <= {k}")
    )


def _build_negative_bands(
    positives: DataFrame, percent: tuple[int, int], band_count: int
) -> DataFrame:
    """Build each anchor's bands: one per positive by rank, padded with empty bands to ``band_count``."""
    low, high = (
        f"CAST(score AS decimal(20, 0)) * {percentage} / 100" for percentage in percent
    )
    band = f"named_struct('low', bigint(ceil({low})), 'high', bigint(floor({high})))"
    sorted_bands = f"sort_array(collect_list(struct(rank, {band} AS band))).band"
    padded_bands = f"slice(concat({sorted_bands}, array_repeat({_EMPTY_BAND}, {band_count})), 1, {band_count}) AS bands"
    return positives.groupBy("visitor").agg(F.expr(padded_bands))


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Input rows have ``vec_id``, ``embedding`` and ``label``. Each component x is quantised to
    ``floor(scale * x)``, and a row's score is its inner product with the anchor. Rows are ranked by
    descending score, then ascending id. Each anchor is paired with the top ``positives`` other rows
    of its label. Each positive gets the top ``negatives`` rows of other labels that score within
    the inclusive ``percent`` range of its own score, so a positive that scores below zero gets
    none. The seed affects performance only, not the results.

    A row is excluded if its id, label or vector is null, a component is null or non-finite, or its
    scores could overflow 64 bits. Zero and empty vectors score 0. Vectors are compared only with
    those of the same dimension, and rows with the same id are never paired. Anchors are
    deduplicated, while duplicate candidates each count. Other columns are ignored, and empty input
    gives empty output.
    """
    if min(positives, negatives, scale) < 1 or not 0 <= percent[0] <= percent[1] <= 100:
        raise ValueError(
            "counts and scale must be positive, and percentages ascend from 0 to 100"
        )
    with ScratchScope(embeddings.sparkSession) as scratch:
        rows = _encode_rows(embeddings, is_anchor, scale, seed)
        distinct_anchors = (
            rows.where("is_anchor").select("vec_id", "label", "vector").distinct()
        )
        anchors = frames.materialise(
            distinct_anchors.withColumn("visitor", F.monotonically_increasing_id())
        )
        positive_queries = anchors.withColumn("bands", F.expr(f"array({_WHOLE_BAND})"))
        top_positives = frames.materialise(
            _top_k_per_band(rows, positive_queries, True, positives, seed, block_values)
        )
        negative_queries = frames.materialise(
            anchors.join(
                _build_negative_bands(top_positives, percent, positives), "visitor"
            )
        )
        top_negatives = _top_k_per_band(
            rows, negative_queries, False, negatives, seed, block_values
        )
        positive_pairs = top_positives.join(anchors, "visitor").selectExpr(
            "visitor",
            "rank - 1 AS band",
            "vec_id AS anchor_id",
            "id AS positive_id",
            "score AS positive_score",
        )
        triplets = positive_pairs.join(top_negatives, ["visitor", "band"]).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return scratch.keep(frames.materialise(triplets))
