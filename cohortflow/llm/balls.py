"""Clusters of vectors in which every pair is guaranteed to meet the similarity threshold.

Two vectors within half the threshold angle of a centre are within the full angle of each other.
Such a *ball* is therefore a clique, and its edges can be counted without pairwise dot products.
Centres are searched for only in dense lattice cells. They are estimated from a sample, which
affects how much work is saved but never the resulting edges.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.draws import uniform_draw
from cohortflow.llm import frames
from cohortflow.llm.batches import Columns, group_slices, map_groups, map_to_struct
from cohortflow.llm.lattice import unit_vectors_by_dimension
from cohortflow.operators.joins import lookup_join, salted_join

DENSE_CELL_THRESHOLD = 32
SAMPLE_ROWS = 256
MIN_SAMPLED_MEMBERS = 8
NO_CENTRE = -1
_EPSILON = 1e-9


def _assign_neighbourhoods(node_cells: DataFrame, crowded: DataFrame) -> DataFrame:
    """Assign each node the densest ``cell`` of any node that shares a dense cell with it."""
    dense_members = frames.materialise(lookup_join(node_cells, crowded, "cell"))
    best_by_node = dense_members.groupBy("node").agg(
        F.max(F.struct("count", "cell")).alias("best")
    )
    best_by_cell = (
        dense_members.join(best_by_node, "node")
        .groupBy("cell")
        .agg(F.max("best").alias("best"))
    )
    candidates = lookup_join(dense_members, frames.materialise(best_by_cell), "cell")
    return candidates.groupBy("node").agg(F.max("best")["cell"].alias("cell"))


def _find_centres(sample: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    """Greedily cluster each neighbourhood, largest group first, and yield the normalised means."""
    cells = sample["cell"].to_numpy()
    result = {"cell": [], "centres": []}
    for rows in group_slices(cells):
        (_, unit_vectors), *_ = unit_vectors_by_dimension(sample["vector"][rows])
        centres = []
        while len(unit_vectors) >= MIN_SAMPLED_MEMBERS:
            adjacency = unit_vectors @ unit_vectors.T >= threshold
            is_member = adjacency[adjacency.sum(axis=1).argmax()]
            if is_member.sum() < MIN_SAMPLED_MEMBERS:
                break
            mean = unit_vectors[is_member].mean(axis=0)
            unit_vectors = unit_vectors[~is_member]
            centres.extend(mean / np.linalg.norm(mean))
        result["cell"].append(cells[rows.start])
        result["centres"].append(centres)
    yield result


def _match_first_centre(
    centres: pa.ListArray, vectors: pa.ListArray, least_cosine: float
) -> Columns:
    centre_ids = np.full(len(vectors), NO_CENTRE)
    values = centres.values.to_numpy()
    offsets = centres.offsets.to_numpy()
    for rows, unit_vectors in unit_vectors_by_dimension(vectors):
        dim = unit_vectors.shape[1]
        centre_counts = (offsets[rows + 1] - offsets[rows]) // dim
        for centre_id in reversed(range(centre_counts.max())):
            mask = centre_counts > centre_id
            centre = values[
                offsets[rows[mask], None] + centre_id * dim + np.arange(dim)
            ]
            centre_ids[
                rows[mask][(unit_vectors[mask] * centre).sum(axis=1) >= least_cosine]
            ] = centre_id
    return {"centre": centre_ids}


def assign_balls(
    nodes: DataFrame, node_cells: DataFrame, threshold: float
) -> DataFrame:
    """Add each node's ``ball`` (the ball's minimum node ID) and ``ball_copies`` (its total copies).

    ``node_cells`` maps each ``node`` to every ``cell`` it belongs to. A node outside all balls
    forms a singleton ball.
    """
    dense_cells = frames.materialise(
        node_cells.groupBy("cell").count().where(f"count >= {DENSE_CELL_THRESHOLD}")
    )
    if dense_cells.isEmpty():
        return nodes.selectExpr("*", "node AS ball", "copies AS ball_copies")
    vectors = nodes.select("node", "vector", "copies")
    assigned = frames.materialise(
        _assign_neighbourhoods(node_cells, dense_cells).join(vectors, "node")
    )
    cell_sizes = frames.materialise(assigned.groupBy("cell").count())
    random_key = uniform_draw("balls", 0, "vector")
    candidates = lookup_join(assigned, cell_sizes, "cell").where(
        random_key * F.col("count") < SAMPLE_ROWS
    )
    sample_rank = F.row_number().over(Window.partitionBy("cell").orderBy(random_key))
    sample = candidates.withColumn("turn", sample_rank).where(f"turn <= {SAMPLE_ROWS}")
    find_centres = partial(_find_centres, threshold=threshold)
    schema = "cell long, centres array<double>"
    centres = frames.materialise(
        map_groups(sample, "cell", find_centres, schema, 16 * SAMPLE_ROWS)
    )
    match_centre = partial(
        _match_first_centre, least_cosine=math.sqrt((1 + threshold) / 2) + _EPSILON
    )
    centre = map_to_struct(
        match_centre, "centre int", F.col("centres"), F.col("vector")
    )["centre"]
    members = frames.materialise(
        salted_join(assigned, centres.where("size(centres) > 0"), ["cell"], "inner")
        .select("node", "copies", "cell", centre.alias("centre"))
        .where(f"centre != {NO_CENTRE}")
    )
    ball_totals = members.groupBy("cell", "centre").agg(
        F.min("node").alias("ball"), F.sum("copies").alias("ball_copies")
    )
    node_balls = lookup_join(
        members, frames.materialise(ball_totals), ["cell", "centre"]
    )
    ball_columns = {
        "ball": F.coalesce("ball", "node"),
        "ball_copies": F.coalesce("ball_copies", "copies"),
    }
    joined = nodes.join(node_balls.select("node", *ball_columns), "node", "left")
    return frames.materialise(joined.withColumns(ball_columns))
