"""Near-duplicate embedding detection with E8 lattice LSH and exact cosine verification.

Identical vectors are deduplicated into one *node*, and links within a dense cluster (a *ball*) are
counted without pairwise comparison (:mod:`cohortflow.llm.balls`). Cell keys are shuffled first,
without the vectors, which are then sent only to cells shared by multiple balls. Large cells are
split into bounded tiles that run in separate tasks. Each tile emits link counts and a spanning
forest rather than individual pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.draws import uniform_draw
from cohortflow.llm import frames
from cohortflow.llm.balls import assign_balls
from cohortflow.llm.batches import (
    Columns,
    as_lists,
    group_slices,
    map_groups,
    map_to_struct,
)
from cohortflow.llm.components import as_stars, with_component_minimum
from cohortflow.llm.lattice import (
    LatticeHash,
    choose_hashing,
    unit_vectors_by_dimension,
)
from cohortflow.operators.joins import lookup_join, salted_join
from cohortflow.workspace import ScratchScope

TILE_SIDE = 512
TILE_ENTRIES_PER_BATCH = 4096
MAX_PAIRS_PER_BATCH = 100_000
MAX_VALUES_PER_BATCH = 1 << 15
MIN_RADIUS = 1e-3
# Maximum number of vectors and of total components in the sample used to choose LSH parameters.
SAMPLE_ROWS = 1024
SAMPLE_VALUES = 1 << 22


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _sample_vectors(distinct_vectors: DataFrame) -> tuple[pa.ListArray, int]:
    """Return a bounded sample of the vectors and the total vector count."""
    row_count, max_dimension = distinct_vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    sample_size = min(SAMPLE_ROWS, SAMPLE_VALUES // max_dimension)
    draw = uniform_draw("hash size", 0, "vector")
    sample = (
        distinct_vectors.select("vector")
        .where(draw * row_count < sample_size)
        .orderBy(draw)
        .limit(sample_size)
    )
    return sample.toArrow()["vector"].combine_chunks(), row_count


def _build_nodes(
    vector_rows: DataFrame, hashing: LatticeHash | None, threshold: float
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors into nodes with a row count, minimum id, cell keys and ball.

    Return the nodes and the number of cell keys per vector in each hash table.
    """
    distinct_vectors = frames.materialise(
        vector_rows.where(_is_finite_nonzero(F.col("vector")))
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("component_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    radius = max(math.sqrt(2 - 2 * threshold), MIN_RADIUS)
    hashing = hashing or choose_hashing(*_sample_vectors(distinct_vectors), radius)
    per_table = 1 + hashing.probes

    def compute_cell_keys(vectors: pa.ListArray) -> Columns:
        keys = np.empty((len(vectors), hashing.tables * per_table), np.int64)
        for rows, unit_vectors in unit_vectors_by_dimension(vectors):
            keys[rows] = hashing.cells(unit_vectors, radius).reshape(len(rows), -1)
        return {
            "cells": as_lists(np.arange(len(vectors) + 1) * keys.shape[1], keys.ravel())
        }

    cells = map_to_struct(
        compute_cell_keys,
        "cells array<long>",
        F.col("vector"),
        piece_bytes=MAX_VALUES_PER_BATCH,
    )
    nodes = frames.materialise(frames.with_struct_fields(distinct_vectors, cells))
    home_cells = (
        _explode_cell_probes(nodes, per_table).where("home").select("node", "cell")
    )
    return assign_balls(nodes, home_cells, threshold), per_table


def _explode_cell_probes(nodes: DataFrame, per_table: int) -> DataFrame:
    return nodes.selectExpr("*", "posexplode(cells) AS (at, cell)").selectExpr(
        "*", f"int(at DIV {per_table}) AS table", f"at % {per_table} = 0 AS home"
    )


def _filter_shared_cells(probes: DataFrame, tile_side: int) -> DataFrame:
    """Keep probes of cells shared by multiple balls; add the cell's ``largest`` ball and ``grids``.

    ``visitors`` counts the nodes that probe a cell, and ``residents`` those indexed in it. Grid 0
    compares probes from outside the largest ball with all indexed nodes. Grid 1 compares that
    ball's probes with the indexed nodes outside it. This skips pairs within the largest ball, whose
    links are already known.
    """

    def build_grid_expr(part: int, query_count: str, indexed_count: str) -> str:
        height, width = (
            f"ceil(({count}) / {tile_side})" for count in (query_count, indexed_count)
        )
        return f"named_struct('part', {part}, 'height', {height}, 'width', {width})"

    other_balls_grid = build_grid_expr(0, "visitors - top.visitors", "residents")
    largest_ball_grid = build_grid_expr(1, "top.visitors", "residents - top.residents")
    grids = f"filter(array({other_balls_grid}, {largest_ball_grid}), grid -> grid.height * grid.width > 0) AS grids"
    cell_flags = probes.groupBy("cell").agg(
        F.expr("min(ball) < max(ball) AND bool_or(home) AS meet")
    )
    shared_cells = frames.materialise(cell_flags.where("meet").select("cell"))
    shared_probes = frames.materialise(
        lookup_join(probes, shared_cells, "cell", "semi")
    )
    cell_grids = (
        shared_probes.groupBy("cell", "ball")
        .agg(F.count("*").alias("visitors"), F.count_if("home").alias("residents"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("visitors", "residents", "ball")).alias("top"),
            F.sum("visitors").alias("visitors"),
            F.sum("residents").alias("residents"),
        )
        .selectExpr("cell", "top.ball AS largest", grids)
    )
    return lookup_join(shared_probes, frames.materialise(cell_grids), "cell")


def _assign_tiles(nodes: DataFrame, per_table: int, tile_side: int) -> DataFrame:
    """Assign each shared cell's nodes to tiles: query nodes as rows, indexed nodes as columns."""
    probes = _explode_cell_probes(nodes, per_table).select(
        "node", "ball", "cell", "table", "home"
    )
    row_tiles = (
        "if(visits, transform(sequence(0, width - 1), x -> y * width + x), array())"
    )
    column_tiles = (
        "if(resides, transform(sequence(0, height - 1), y -> y * width + x), array())"
    )
    tile_entries = (
        _filter_shared_cells(probes, tile_side)
        .selectExpr("* EXCEPT (grids)", "inline(grids)")
        .selectExpr(
            "*",
            "(ball = largest) = (part = 1) AS visits",
            "home AND (ball != largest OR part = 0) AS resides",
            "pmod(hash(node), height) AS y",
            "pmod(hash(node), width) AS x",
        )
        .selectExpr("*", f"explode(array_union({row_tiles}, {column_tiles})) AS place")
        .selectExpr(
            "node",
            "table",
            "xxhash64(cell, part, place) AS tile",
            "visits AND place DIV width = y AS visitor",
            "resides AND place % width = x AS resident",
        )
    )
    cells_prefix = F.slice("cells", 1, (F.col("table") + 1) * per_table)
    return tile_entries.join(
        nodes.drop("component_id", "ball_copies"), "node"
    ).withColumn("cells", cells_prefix)


def _find_similar_pairs(
    seats: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield (query, indexed) row pairs in each tile with cosine similarity >= ``threshold``."""
    tiles = seats["tile"].to_numpy()
    is_query, is_indexed = (
        seats[name].to_numpy(zero_copy_only=False) for name in ("visitor", "resident")
    )
    pair_buffer, buffered_count = [], 0
    for rows, unit_vectors in unit_vectors_by_dimension(seats["vector"]):
        for tile in group_slices(tiles[rows]):
            query_mask = is_query[rows[tile]]
            indexed_mask = is_indexed[rows[tile]]
            left, right = np.nonzero(
                unit_vectors[tile][query_mask] @ unit_vectors[tile][indexed_mask].T
                >= threshold
            )
            pair_buffer.append(
                np.array(
                    [rows[tile][query_mask][left], rows[tile][indexed_mask][right]]
                )
            )
            if (buffered_count := buffered_count + len(left)) >= MAX_PAIRS_PER_BATCH:
                yield np.hstack(pair_buffer)
                pair_buffer, buffered_count = [], 0
    if buffered_count:
        yield np.hstack(pair_buffer)


def _deduplicate_pairs(
    seats: pa.RecordBatch, pairs: np.ndarray, per_table: int
) -> np.ndarray:
    """Keep each pair only in the first hash table where it collides, so each link counts once."""
    nodes = seats["node"].to_numpy()
    tables = seats["table"].to_numpy()
    cells = seats["cells"].values.to_numpy().reshape(-1, per_table)
    table_offsets = seats["cells"].offsets.to_numpy() // per_table

    def probes_home_cell(
        query_rows: np.ndarray, indexed_rows: np.ndarray, table: int
    ) -> np.ndarray:
        home_cells = cells[table_offsets[indexed_rows] + table, :1]
        return (cells[table_offsets[query_rows] + table] == home_cells).any(axis=1)

    unique_pairs = []
    pairs = pairs[:, tables[pairs[0]] == tables[pairs[1]]]
    for table in range(tables.max() + 1):
        left, right = pairs
        in_table = tables[left] == table
        forward = probes_home_cell(left, right, table)
        backward = probes_home_cell(right, left, table)
        unique_pairs.append(
            pairs[:, in_table & forward & (~backward | (nodes[left] < nodes[right]))]
        )
        pairs = pairs[:, ~(in_table | forward | backward)]
    return np.hstack(unique_pairs)


def _link_tiles(
    seats: pa.RecordBatch, threshold: float, per_table: int
) -> Iterator[Columns]:
    """Yield each linked node's count of linked vectors and its smallest reachable node."""
    nodes = seats["node"].to_numpy()
    copies = seats["copies"].to_numpy()
    balls = seats["ball"].to_numpy()
    for similar_pairs in _find_similar_pairs(seats, threshold):
        cross_ball_pairs = similar_pairs[
            :, balls[similar_pairs[0]] != balls[similar_pairs[1]]
        ]
        pairs = _deduplicate_pairs(seats, cross_ball_pairs, per_table)
        linked_nodes, node_indices = np.unique(
            nodes[pairs].ravel(), return_inverse=True
        )
        stars = as_stars(*nodes[pairs])
        parents = linked_nodes.copy()
        parents[np.searchsorted(linked_nodes, stars["node"])] = stars["parent"]
        n_links = np.bincount(node_indices, copies[pairs[::-1]].ravel()).astype(
            np.int64
        )
        yield {"node": linked_nodes, "parent": parents, "n_links": n_links}


def group_similar_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    hashing: LatticeHash | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Append ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id`` and ``embedding``.

    Two rows are linked if they are LSH candidates and their cosine similarity is at least
    ``threshold``. ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in
    its connected component, and ``kept`` flags the rows with that id. Every row is indexed and cell
    sizes are not capped. Dense clusters take linear time; sparser ones are compared pairwise, in
    tiles of ``tile_side`` by ``tile_side``. By default, LSH parameters are chosen from the
    collision rate of dissimilar vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get the
    same result. A row with a null id is kept only if all ids in its component are null. Empty input
    gives empty output, and the new columns replace existing columns of the same names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector_rows = frames.add_working_columns(
        embeddings, vec_id=F.col("vec_id"), vector=F.col("embedding")
    )
    with ScratchScope(embeddings.sparkSession) as scratch:
        nodes, per_table = _build_nodes(vector_rows, hashing, threshold)
        link_tiles = partial(_link_tiles, threshold=threshold, per_table=per_table)
        tile_entries = _assign_tiles(nodes, per_table, tile_side)
        schema = "node long, parent long, n_links long"
        tile_links = frames.materialise(
            map_groups(tile_entries, "tile", link_tiles, schema, TILE_ENTRIES_PER_BATCH)
        )
        degrees = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        stars = tile_links.select("node", "parent").union(nodes.select("node", "ball"))
        edges = stars.where("node != parent").distinct()
        components = with_component_minimum(
            nodes.select("node", "component_id"), edges, "component_id"
        )
        vector_results = (
            nodes.selectExpr("node", "vector", "ball_copies AS copies")
            .join(components, "node")
            .join(degrees, "node", "left")
            .selectExpr(
                "vector", "component_id", "copies - 1 + coalesce(n_links, 0) AS n_links"
            )
        )
        vector_results = scratch.keep(frames.materialise(vector_results))
    component_id = F.coalesce("component_id", "vec_id")
    return frames.restore_columns(
        salted_join(vector_rows, vector_results, ["vector"], "left"),
        embeddings,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("vec_id")),
    )
