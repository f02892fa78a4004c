"""Approximate Euclidean nearest neighbour search with random rotation and one-bit quantisation.

Each vector is assigned to the cell of its nearest centroid and stored with a binary code of its
residual (:mod:`cohortflow.llm.bit_codes`). A query probes its nearest cells and estimates its
distance to each code in them. A candidate is reranked by exact distance only if the estimate minus
its error bound could still beat the current k-th nearest. If the probed cells contain fewer than
k rows, as can happen for an outlier, the search expands to more cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm import bit_codes, frames
from cohortflow.llm.batches import Columns, as_lists, lengths_to_offsets, map_to_struct
from cohortflow.llm.bit_codes import (
    CODE_FIELDS,
    Codes,
    QueryPlanes,
    group_by_dimension,
    vectors_to_matrix,
)
from cohortflow.llm.centroids import CoarseQuantizer, fit_coarse_quantizer
from cohortflow.llm.tiles import (
    BLOCK_VALUES,
    TopKAccumulator,
    slice_query_batches,
    search_in_tiles,
)
from cohortflow.sources import files
from cohortflow.sources.tables import from_records, write_folder
from cohortflow.workspace import ScratchScope

MAX_VALUES_PER_BATCH = 1 << 16
# Larger components could overflow when squared. Single-precision values are far below this limit.
MAX_COMPONENT = 1e150
# Multiplier for the probe count when retrying a query that returned too few rows.
EXPANSION_FACTOR = 8
# An error bound wide enough to disable pruning, regardless of vector length.
_RERANK_ALL = 1e12
_MATCH_SCHEMA = "visitor long, query_id long, vec_id long, score double"
_CELL_SCHEMA = "cell long, centroid array<double>, probes long, seed long"


@dataclass(frozen=True)
class VectorIndex:
    """The ``vec_id, vector, cell`` and code of each valid row, with the quantiser and seed used."""

    entries: DataFrame
    cells: CoarseQuantizer
    seed: int

    def probing(self, n_probes: int) -> "VectorIndex":
        """Return a copy that probes ``n_probes`` cells per query, capped at the cell count."""
        if n_probes < 1:
            raise ValueError("a query must probe at least one cell")
        centroids = self.cells.centroids
        return replace(
            self, cells=CoarseQuantizer(centroids, min(n_probes, len(centroids)))
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).where(
        f"""
        vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> abs(x) < {MAX_COMPONENT}D)"""
    )


def _build_index_entries(
    vectors: DataFrame, cells: CoarseQuantizer, seed: int
) -> DataFrame:
    """Materialise each vector with its cell assignment and residual code."""

    def encode(batch: pa.ListArray) -> Columns:
        cell_ids = np.zeros(len(batch), np.int64)
        residuals = []
        for rows, matrix in group_by_dimension(batch):
            cell_ids[rows] = cells.nearest(matrix, 1)[:, 0]
            residuals.append((rows, matrix - cells.centre(cell_ids[rows])))
        return {"cell": cell_ids, **bit_codes.encode(residuals, len(batch), seed)}

    schema = f"cell long, {CODE_FIELDS}"
    encoded = map_to_struct(
        encode, schema, F.col("vector"), piece_bytes=MAX_VALUES_PER_BATCH
    )
    return frames.materialise(frames.with_struct_fields(vectors, encoded))


def build_index(
    embeddings: DataFrame,
    *,
    cell_rows: int = 4096,
    sample_values: int = 1 << 23,
    recall: float = 0.99,
    seed: int = 0,
) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding`` without shuffling the vectors.

    Centroids are fitted on a sample of at most ``sample_values`` components. The same sample is
    used to choose how many cells a query must probe to reach the target ``recall``.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Other columns are ignored, and empty input produces an empty index.
    """
    vectors = _filter_valid_vectors(embeddings)
    cells = fit_coarse_quantizer(vectors, cell_rows, sample_values, recall, seed)
    return VectorIndex(_build_index_entries(vectors, cells, seed), cells, seed)


def extend_index(index: VectorIndex, embeddings: DataFrame) -> VectorIndex:
    """Append rows, filtered as in :func:`build_index`, without reading the existing entries.

    Centroids are not refitted; use :func:`measure_recall` to decide when to rebuild.
    """
    new_entries = _build_index_entries(
        _filter_valid_vectors(embeddings), index.cells, index.seed
    )
    return replace(index, entries=index.entries.unionByName(new_entries))


def save_index(index: VectorIndex, folder: str) -> None:
    """Write an index as two Parquet tables. Raise ``FileExistsError`` if one already exists.

    The cells table is written last, so an interrupted save cannot be loaded and is safe to retry.
    """
    spark = index.entries.sparkSession
    cells = index.cells
    if files.list_names(spark, f"{folder}/cells"):
        raise FileExistsError(f"{folder} already holds an index")
    rows = [
        (*cell, cells.probes, index.seed)
        for cell in enumerate(cells.centroids.tolist())
    ]
    write_folder(index.entries, f"{folder}/entries")
    write_folder(from_records(spark, rows, _CELL_SCHEMA).coalesce(1), f"{folder}/cells")


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index written by :func:`save_index`, collecting only the centroids to the driver."""
    saved = spark.read.parquet(f"{folder}/cells").toArrow().sort_by("cell")
    cells = CoarseQuantizer(
        vectors_to_matrix(saved["centroid"].combine_chunks()),
        saved["probes"][0].as_py(),
    )
    return VectorIndex(
        spark.read.parquet(f"{folder}/entries"), cells, saved["seed"][0].as_py()
    )


def _probed_cells(vectors: pa.ListArray, cells: CoarseQuantizer) -> Columns:
    probed = np.zeros((len(vectors), cells.probes), np.int64)
    sizes = np.zeros(len(vectors), int)
    for rows, matrix in group_by_dimension(vectors):
        nearest = cells.nearest(matrix, cells.probes)
        probed[rows], sizes[rows] = nearest, nearest.shape[1]
    return {
        "cells": as_lists(
            lengths_to_offsets(sizes), probed[np.arange(cells.probes) < sizes[:, None]]
        )
    }


def should_rerank(
    queries: QueryPlanes, codes: Codes, max_distances: np.ndarray, deviations: float
) -> np.ndarray:
    """Return a mask of the query-code pairs whose distance may be within ``max_distances``."""
    cosines, errors = queries.likely_cosines(codes, deviations)
    cross_terms = (
        (cosines + errors + bit_codes.BOUND_TOLERANCE)
        * (2 * queries.norms)
        * codes.norms
    )
    return (
        queries.norms**2 + codes.norms**2 - cross_terms <= max_distances[:, None] ** 2
    )


def _search_tile(
    cell: int,
    visitors: pa.StructArray,
    chunks: Iterator[pa.StructArray],
    *,
    cells: CoarseQuantizer,
    seed: int,
    k: int,
    deviations: float,
) -> Columns:
    queries = vectors_to_matrix(visitors.field("vector"))
    query_ids = visitors.field("vec_id").to_numpy()
    batches = slice_query_batches(len(queries))
    planes = [
        QueryPlanes.of(queries[batch] - cells.centre(cell), seed) for batch in batches
    ]
    top_k = TopKAccumulator(len(queries), k, np.inf)
    for chunk in chunks:
        codes = Codes.of(chunk)
        ids = chunk.field("vec_id").to_numpy()
        vectors = vectors_to_matrix(chunk.field("vector"))
        for batch, batch_planes in zip(batches, planes):
            rerank_mask = should_rerank(
                batch_planes, codes, top_k.keys[batch, -1], deviations
            )
            rerank_mask &= ids != query_ids[batch, None]
            diffs = (
                vectors[mask] - query
                for mask, query in zip(rerank_mask, queries[batch])
            )
            sq_dists = [(diff**2).sum(axis=1) for diff in diffs]
            query_rows, columns = np.nonzero(rerank_mask)
            top_k.offer(
                batch.start + query_rows,
                np.sqrt(np.concatenate(sq_dists)),
                ids[columns],
            )
    query_rows, scores, ids = top_k.entries()
    row_ids = visitors.field("visitor").take(query_rows)
    return {
        "visitor": row_ids,
        "query_id": query_ids[query_rows],
        "vec_id": ids,
        "score": scores,
    }


def _search(
    index: VectorIndex, queries: DataFrame, k: int, deviations: float, block_values: int
) -> DataFrame:
    """Materialise the ``k`` nearest rows in each query's probed cells, keyed by ``visitor``."""
    search = partial(
        _search_tile, cells=index.cells, seed=index.seed, k=k, deviations=deviations
    )
    probe = partial(_probed_cells, cells=index.cells)
    probed = map_to_struct(
        probe, "cells array<long>", F.col("vector"), piece_bytes=MAX_VALUES_PER_BATCH
    )
    queries_with_cells = frames.materialise(frames.with_struct_fields(queries, probed))
    cell_queries = queries_with_cells.selectExpr(
        "* EXCEPT (cells)", "explode(cells) AS cell"
    )
    matches = search_in_tiles(
        index.entries, cell_queries, search, _MATCH_SCHEMA, block_values
    )
    rank = F.row_number().over(Window.partitionBy("visitor").orderBy("score", "vec_id"))
    return frames.materialise(matches.withColumn("rank", rank).where(f"rank <= {k}"))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    deviations: float = 2.5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows found per query.

    Queries need ``vec_id`` and ``embedding`` and are filtered like indexed rows. The score is the
    exact distance in double precision, with ties broken by the smaller id. Rows with the query's
    own id or a different dimension are excluded; if fewer than ``k`` remain, all are returned.
    Increasing ``deviations`` widens the error bounds, which improves recall but reranks more rows.

    Queries are deduplicated, but duplicate indexed rows count as separate neighbours. The query
    count is unlimited: a task holds up to ``block_values`` query components, or one longer vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    search = partial(_search, k=k, deviations=deviations, block_values=block_values)
    with ScratchScope(queries.sparkSession) as scratch:
        deduped = _filter_valid_vectors(queries).distinct()
        pending = frames.materialise(
            deduped.withColumn("visitor", F.monotonically_increasing_id())
        )
        matches = search(index, pending)
        while index.cells.probes < len(index.cells.centroids):
            pending = frames.materialise(
                pending.join(matches.where(f"rank = {k}"), "visitor", "anti")
            )
            if pending.isEmpty():
                break
            index = index.probing(EXPANSION_FACTOR * index.cells.probes)
            complete = matches.join(pending, "visitor", "anti")
            matches = frames.materialise(complete.unionByName(search(index, pending)))
        return scratch.keep(matches).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: VectorIndex, queries: DataFrame, *, k: int = 10, deviations: float = 2.5
) -> float:
    """Return the index's recall@k for the queries, or 1 if there are no true neighbours.

    The ground truth requires a brute-force search, so limit this to a few thousand queries.
    """
    exhaustive = index.probing(len(index.cells.centroids))
    with ScratchScope(queries.sparkSession):
        approximate = nearest_neighbours(
            index, queries, k=k, deviations=deviations
        ).drop("rank")
        exact = nearest_neighbours(
            exhaustive, queries, k=k, deviations=_RERANK_ALL
        ).drop("rank")
        return 1 - exact.exceptAll(approximate).count() / max(exact.count(), 1)
