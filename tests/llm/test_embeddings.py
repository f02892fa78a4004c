"""Tests for lattice decoding, and for embedding grouping against a brute-force all-pairs search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import embeddings, lattice, queries
from cohortflow.llm.embeddings import group_similar_embeddings
from cohortflow.llm.lattice import NEIGHBOURS, nearest_lattice_point
from cohortflow.sources.tables import from_records
from tests.llm.support import (
    assert_columns_preserved,
    find_component_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_component_ids(list(range(len(vectors))), zip(*np.nonzero(adjacency)))
    return [(n, adjacency[n].sum(), root, n == root) for n, root in enumerate(roots)]


def run_embedding_grouping(spark, vectors, **options):
    vectors_df = from_records(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    ).repartition(3)
    return collect_sorted_rows(
        group_similar_embeddings(vectors_df, **options).select(RESULT_COLUMNS)
    )


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-4, 4, (2000, 8))
    nearest = nearest_lattice_point(points)
    assert NEIGHBOURS.shape == (240, 8) and np.all((NEIGHBOURS**2).sum(axis=1) == 2)
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        nearest % 1 == nearest[:, :1] % 1
    )
    assert np.all((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-12)


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(700, 64)))
    rotated = [
        rotate_vectors(base_vectors[:500], 0.9501, rng),
        rotate_vectors(base_vectors[500:], 0.9499, rng),
    ]
    link_counts = np.array(
        [
            row[1]
            for row in run_embedding_grouping(
                spark, np.vstack([base_vectors, *rotated])
            )
        ]
    )
    assert link_counts[:500].mean() >= 0.97 and link_counts.max() == 1
    assert not link_counts[500:700].any() and np.array_equal(
        link_counts[:700], link_counts[700:]
    )


@pytest.mark.parametrize("tile_side", [16, 512])
def test_dense_cluster_matches_brute_force_for_any_tile_size(spark, tile_side):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(150, 32)))
    cluster = rotate_vectors(np.tile(base_vectors[0], (120, 1)), 0.997, rng)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    duplicates = np.tile(cluster[0], (40, 1))
    vectors = np.vstack(
        [base_vectors, cluster, *chain[1:], duplicates, 3 * base_vectors[5:9]]
    )
    assert run_embedding_grouping(
        spark, vectors, tile_side=tile_side
    ) == brute_force_groups(vectors)


def test_dot_product_count_scales_linearly_for_dense_clusters(spark):
    rng = np.random.default_rng(3)
    centre = unit(rng.normal(size=(1, 32)))
    border_vectors = rotate_vectors(np.tile(centre, (4, 1)), 0.975, rng)

    def count_dot_products(cluster_size):
        vectors = np.vstack(
            [
                border_vectors,
                rotate_vectors(np.tile(centre, (cluster_size, 1)), 0.995, rng),
            ]
        )
        vectors_df = from_records(
            spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
        ).toDF("vec_id", "vector")
        assignments_df = embeddings._assign_tiles(
            *embeddings._build_nodes(vectors_df, None, 0.95), embeddings.TILE_SIDE
        )
        pair_counts_df = assignments_df.groupBy("tile").agg(
            F.expr("count_if(visitor) * count_if(resident) AS n")
        )
        return pair_counts_df.agg(F.sum("n")).first()[0]

    assert 0 < count_dot_products(2000) < 2.3 * count_dot_products(1000) < 200 * 2000


@pytest.mark.parametrize(
    ("mean_cosine", "rows", "blocks"),
    [(0, 1e8, 3), (0.75, 1e3, 3), (0.75, 1e7, 4), (0.75, 1e9, 5)],
)
def test_hash_length_grows_with_collisions_and_preserves_recall(
    mean_cosine, rows, blocks
):
    rng = np.random.default_rng(4)
    radius = math.sqrt(0.1)
    shared_direction = np.tile(unit(rng.normal(size=64)), (1000, 1))
    vectors = rotate_vectors(shared_direction, math.sqrt(mean_cosine), rng)
    hashing = lattice.choose_hashing(pa.array(vectors.tolist()), rows, radius)
    cells, rotated_cells = (
        hashing.cells(v, radius)
        for v in (vectors, rotate_vectors(vectors, 0.9501, rng))
    )
    collisions = (cells == rotated_cells[..., :1]) | (rotated_cells == cells[..., :1])
    assert hashing.blocks == blocks and collisions.any(axis=(1, 2)).mean() >= 0.97


def test_similarity_threshold_is_inclusive(spark):
    rows = [(0, [1.0, 0.0, 0.0, 0.0]), (1, [1.0, 1.0, 1.0, 1.0])]
    groups_df = group_similar_embeddings(
        from_records(spark, rows, VECTOR_SCHEMA), threshold=0.5
    )
    assert collect_sorted_rows(groups_df.select(RESULT_COLUMNS)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
    ]


def test_sample_embedding_groups_match_brute_force(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert collect_sorted_rows(
        queries.embedding_groups(spark, data_dir)
    ) == brute_force_groups(vectors)


def test_grouping_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e200, 2e200]),
        (21, [1e-200, 2e-200]),
    ]
    rows += [(22, [1.0, 2.0, 0.0]), (23, [5.0, -1.0]), (23, [5.0, -1.0])]
    rows += [(None, [1.0, 2.0]), (None, [-1.0, -2.0])]
    vectors_df = with_conflicting_columns(
        from_records(spark, rows, VECTOR_SCHEMA)
    ).selectExpr("*", "0 AS kept")
    result = group_similar_embeddings(vectors_df).toArrow()
    assert_columns_preserved(result)
    assert collect_sorted_rows(result.select(RESULT_COLUMNS)) == [
        (None, 0, None, True),
        (None, 2, 20, False),
        *((n, 0, n, True) for n in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert run_embedding_grouping(spark, np.zeros((0, 4))) == []
