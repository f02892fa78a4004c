"""Test nearest neighbour search and hard negative mining against brute force."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import (
    bit_codes,
    hard_negatives,
    neighbours,
    queries,
    queries_sql,
    tiles,
)
from cohortflow.llm.bit_codes import Codes, QueryPlanes
from cohortflow.sources.tables import from_records
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_gaussian_vectors(count, dim, seed=0):
    return (
        np.random.default_rng(seed)
        .normal(size=(count, dim))
        .astype(np.float32)
        .astype(float)
    )


def generate_clustered_vectors(count, dim, num_clusters):
    centroids = (
        3
        * generate_gaussian_vectors(num_clusters, dim, 1)[
            np.arange(count) % num_clusters
        ]
    )
    return (
        (centroids + generate_gaussian_vectors(count, dim, 2))
        .astype(np.float32)
        .astype(float)
    )


def vectors_to_rows(vectors, labels=3):
    return [(n, vector, n % labels) for n, vector in enumerate(vectors.tolist())]


def encode_vectors(vectors):
    columns = bit_codes.encode(
        [(np.arange(len(vectors)), vectors)], len(vectors), seed=0
    )
    return Codes.of(pa.record_batch(columns).to_struct_array())


EDGE_CASE_ROWS = [
    *vectors_to_rows(np.sign(generate_gaussian_vectors(40, 3)) / 2),
    *(
        (50, None, 0),
        (51, [], 0),
        (52, [], 0),
        (53, [], 1),
        (54, [0.0] * 3, 0),
        (55, [0.0] * 3, 1),
    ),
    *(
        (56, [1.0, None, 1.0], 0),
        (57, [1.0, math.nan, 1.0], 1),
        (58, [math.inf, 1.0, 1.0], 2),
    ),
    *((None, [0.5] * 3, 0), (59, [0.5] * 3, None), (60, [2.0**127, 0.0, 1.0], 0)),
    *((61, [0.5, 0.25, 0.5], 1), (61, [0.5, 0.25, 0.5], 1), (61, [-1.0, 0.25, 0.5], 1)),
    *((-(2**63), [0.25] * 3, 1), (2**63 - 1, [0.25] * 3, 2), (62, [1.0], 0)),
    *(
        (70 + n, (np.arange(20_000) % 4 < n + 1).astype(float).tolist(), n // 2)
        for n in range(4)
    ),
]


def test_rotation_preserves_inner_products():
    vectors = generate_gaussian_vectors(5, 100)
    rotated = bit_codes.rotate(vectors, seed=3)
    assert rotated.shape == (5, 128) and not np.allclose(
        rotated, bit_codes.rotate(vectors, seed=4)
    )
    np.testing.assert_allclose(rotated @ rotated.T, vectors @ vectors.T)


@pytest.mark.parametrize("length", [64, 200])
def test_cosine_estimates_are_unbiased_and_mostly_within_error_bounds(length):
    vectors = generate_gaussian_vectors(300, length)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    planes = QueryPlanes.of(vectors, 0)
    codes = encode_vectors(vectors)
    estimates, bounds = planes.likely_cosines(codes, deviations=2.5)
    assert (
        np.abs(np.diag(estimates) - 1) <= planes.rounding[:, 0] / codes.alignments
    ).all()
    slope_and_intercept = np.polyfit(
        (unit_vectors @ unit_vectors.T).ravel(), estimates.ravel(), 1
    )
    assert slope_and_intercept == pytest.approx([1, 0], abs=0.02)
    assert (
        0.97
        < (np.abs(estimates - unit_vectors @ unit_vectors.T) <= bounds).mean()
        < 0.999
    )


@pytest.mark.parametrize("length", [1, 3, 64, 200])
def test_worst_case_bounds_contain_all_inner_products(length):
    basis = np.eye(length)
    rotation = bit_codes.rotate(basis, 0).T
    corners = np.sign(generate_gaussian_vectors(20, len(rotation))) @ rotation
    vectors = np.vstack(
        [
            generate_gaussian_vectors(100, length),
            basis,
            corners,
            -corners,
            np.zeros((1, length)),
        ]
    )
    planes = QueryPlanes.of(vectors, 0)
    codes = encode_vectors(vectors)
    centres, radii = (
        part * planes.norms * codes.norms for part in planes.certain_cosines(codes)
    )
    assert (np.abs(vectors @ vectors.T - centres) <= radii).all()


def test_bounds_prune_most_distant_vectors():
    vectors = generate_clustered_vectors(2000, 64, 40)
    planes = QueryPlanes.of(vectors[:20], 0)
    codes = encode_vectors(vectors)
    distances = np.linalg.norm(vectors[:20, None] - vectors, axis=2)
    assert (
        neighbours.should_rerank(planes, codes, np.sort(distances)[:, 10], 2.5).mean()
        < 0.05
    )
    thresholds = np.sort(vectors[:20] @ vectors.T)[:, [-6]]
    assert (
        hard_negatives.may_score_in_bands(
            planes, codes, thresholds, thresholds + np.inf
        ).mean()
        < 0.1
    )


def brute_force_nearest(rows, query_rows, k):
    def filter_valid_vectors(input_rows):
        return [
            (vec_id, tuple(vector))
            for vec_id, vector, _ in input_rows
            if vec_id is not None and vector and None not in vector
            if any(vector) and math.isfinite(sum(vector))
        ]

    results, corpus = [], filter_valid_vectors(rows)
    for query_id, query in set(filter_valid_vectors(query_rows)):
        candidates = (
            row for row in corpus if row[0] != query_id and len(row[1]) == len(query)
        )
        scored = ((math.dist(query, vector), vec_id) for vec_id, vector in candidates)
        results += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(scored)[:k], start=1)
        ]
    return pa.table(list(zip(*results)), ["query_id", "rank", "vec_id", "score"])


@pytest.mark.parametrize(
    ("vectors", "most_probes"),
    [
        (generate_gaussian_vectors(3000, 64), 10),
        (generate_gaussian_vectors(3000, 64) // 0.25 + 64, 10),
        (generate_clustered_vectors(3000, 96, 30), 3),
    ],
    ids=["scattered", "off centre", "clustered"],
)
def test_recall_against_brute_force(spark, vectors, most_probes):
    rows = vectors_to_rows(vectors)
    df = from_records(spark, rows, SCHEMA).repartition(3)
    index = neighbours.build_index(df, cell_rows=300)
    assert index.entries.count() == 3000 and index.cells.probes <= most_probes
    actual = collect_sorted_rows(
        neighbours.nearest_neighbours(index, df.where("vec_id % 47 = 0"))
    )
    exact = {
        (row[0], row[2])
        for row in collect_sorted_rows(brute_force_nearest(rows, rows[::47], 10))
    }
    assert len(actual) == len(exact)
    assert sum(
        (query_id, vec_id) in exact for query_id, _, vec_id, _ in actual
    ) >= 0.97 * len(exact)
    distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-14)


def test_neighbours_handle_edge_cases_and_ties_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MIN_LANE_ITEMS", 1)
    df = with_conflicting_columns(
        from_records(spark, EDGE_CASE_ROWS, SCHEMA)
    ).selectExpr("*", "1 vector")
    index = neighbours.build_index(df)
    actual = neighbours.nearest_neighbours(
        index, df, k=6, deviations=8, block_values=1000
    )
    assert_same_rows(actual, brute_force_nearest(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 6))
    assert neighbours.nearest_neighbours(index, df.limit(0)).isEmpty()
    assert neighbours.nearest_neighbours(
        neighbours.build_index(df.limit(0)), df
    ).isEmpty()


def test_duplicate_vectors_break_ties_by_id(spark):
    vectors = generate_gaussian_vectors(900, 16)
    vectors[::3] = vectors[0]
    df = from_records(spark, vectors_to_rows(vectors), SCHEMA)
    index = neighbours.build_index(df, cell_rows=100)
    actual = neighbours.nearest_neighbours(index, df.where("vec_id = 6"), k=4)
    assert collect_sorted_rows(actual) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
        (6, 4, 12, 0.0),
    ]


@pytest.fixture(scope="module")
def in_small_cells(spark):
    """Return random vector rows, their DataFrame, and an index that probes one of its 20 cells."""
    rows = vectors_to_rows(generate_gaussian_vectors(400, 8))
    df = from_records(spark, rows, SCHEMA)
    return rows, df, neighbours.build_index(df, cell_rows=20).probing(1)


def test_search_probes_more_cells_until_k_neighbours_are_found(in_small_cells):
    _, df, index = in_small_cells
    cell_sizes = [
        size for _, size in collect_sorted_rows(index.entries.groupBy("cell").count())
    ]
    assert min(cell_sizes) <= 20 < max(cell_sizes)
    actual = collect_sorted_rows(neighbours.nearest_neighbours(index, df, k=20))
    assert [row[:2] for row in actual] == [
        (n, rank) for n in range(400) for rank in range(1, 21)
    ]
    assert len({(query_id, vec_id) for query_id, _, vec_id, _ in actual}) == len(actual)


def test_measure_recall_matches_brute_force(in_small_cells):
    rows, df, index = in_small_cells
    actual, exact = (
        {(row[0], row[2]) for row in collect_sorted_rows(result)}
        for result in (
            neighbours.nearest_neighbours(index, df, k=3),
            brute_force_nearest(rows, rows, 3),
        )
    )
    recall = neighbours.measure_recall(index, df, k=3)
    assert recall == pytest.approx(len(actual & exact) / len(exact)) and recall < 0.9


def test_extending_saved_index_matches_full_build(spark, in_small_cells, tmp_path):
    _, df, index = in_small_cells
    neighbours.save_index(
        replace(index, entries=index.entries.where("vec_id < 99")), str(tmp_path)
    )
    loaded = neighbours.load_index(spark, str(tmp_path))
    extended = neighbours.extend_index(loaded, df.where("vec_id >= 99"))
    assert_same_rows(extended.entries, index.entries)
    assert (
        extended.cells.probes == 1
        and (extended.cells.centroids == index.cells.centroids).all()
    )
    with pytest.raises(FileExistsError):
        neighbours.save_index(extended, str(tmp_path))


def test_empty_index_can_be_saved_and_extended(spark, in_small_cells, tmp_path):
    _, df, _ = in_small_cells
    neighbours.save_index(neighbours.build_index(df.limit(0)), str(tmp_path))
    extended = neighbours.extend_index(neighbours.load_index(spark, str(tmp_path)), df)
    assert extended.entries.count() == 400


def test_nearest_embeddings_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual, exact = (
        {(row[0], row[2]) for row in collect_sorted_rows(result)}
        for result in (
            queries.nearest_embeddings(spark, data_dir),
            run_sql(data_dir, queries_sql.EXACT_NEAREST_EMBEDDINGS),
        )
    )
    assert len(actual) == len(exact) and len(actual & exact) >= 0.97 * len(exact)


def brute_force_negatives(rows, is_anchor, positives=5, negatives=10, percent=(30, 90)):
    valid_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label) and None not in vector
        if all(abs(x) < 2**20 for x in vector)
    ]
    results = []
    for anchor_id, anchor, anchor_label in {
        row for row in valid_rows if is_anchor(row[0])
    }:
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label)
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        for positive_score, positive_id in [
            (-key, n) for key, n, label in ranked if label == anchor_label
        ][:positives]:
            candidates = [
                (n, positive_score, -key)
                for key, n, label in ranked
                if label != anchor_label
                and percent[0] * positive_score
                <= -100 * key
                <= percent[1] * positive_score
            ]
            results += [
                (anchor_id, positive_id, rank, *c)
                for rank, c in enumerate(candidates[:negatives], 1)
            ]
    return sorted(results)


@pytest.mark.parametrize(
    "vectors",
    [
        generate_gaussian_vectors(1500, 64) / 8,
        generate_clustered_vectors(1500, 70, 9),
        generate_gaussian_vectors(3, 8)[np.arange(1500) % 7 % 3] + 1,
    ],
    ids=["scattered", "clustered", "copies"],
)
def test_hard_negatives_match_brute_force(spark, vectors):
    rows = vectors_to_rows(vectors.astype(np.float32), labels=4)
    df = from_records(spark, rows, SCHEMA).repartition(3)
    actual = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 37 == 0)
    assert (
        collect_sorted_rows(actual)
        == brute_force_negatives(rows, lambda n: n % 37 == 0)
        != []
    )


def test_hard_negatives_handle_edge_cases_and_ties_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MIN_LANE_ITEMS", 1)
    df = with_conflicting_columns(
        from_records(spark, EDGE_CASE_ROWS, SCHEMA)
    ).selectExpr("*", "1 vector")
    options = {"positives": 12, "negatives": 3, "percent": (25, 100)}
    actual = hard_negatives.mine_hard_negatives(
        df, F.lit(True), block_values=1000, **options
    )
    assert collect_sorted_rows(actual) == brute_force_negatives(
        EDGE_CASE_ROWS, lambda _: True, **options
    )
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).isEmpty()


def test_score_band_bounds_are_inclusive(spark):
    scores = [(1, "a"), (100, "a"), (29, "b"), (30, "b"), (90, "c"), (91, "b")]
    rows = [(n, [score / 256], label) for n, (score, label) in enumerate(scores)]
    df = from_records(spark, rows, SCHEMA.replace("label int", "label string"))
    actual = hard_negatives.mine_hard_negatives(df, F.col("vec_id") == 0)
    assert collect_sorted_rows(actual) == [(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)]
