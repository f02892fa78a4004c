"""Test SimHash fingerprints, VP-tree search and connected components against brute force."""

import hashlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortflow.llm import queries, simhash
from cohortflow.llm.components import connected_components
from cohortflow.llm.vantage_tree import ALL_BITS, HammingMetric, VantageTree
from cohortflow.llm.xxh64 import hash_slices
from cohortflow.sources.tables import from_arrays, from_records
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    find_component_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return Counter(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            find_component_ids(ids, edges),
        )
    )


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 150])
def test_hash_slices_matches_xxhash_for_all_lengths(size, seed):
    data = np.random.default_rng(0).bytes(size)
    starts, stops = np.triu_indices(size + 1)
    hashes = hash_slices(np.frombuffer(data, np.uint8), starts, stops, seed)
    expected = [
        xxhash.xxh64_intdigest(data[start:stop], seed)
        for start, stop in zip(starts, stops)
    ]
    assert hashes.tolist() == expected


def generate_clustered_fingerprints():
    """Generate random fingerprints, near-duplicates, and a cluster sharing its low 32 bits."""
    rng = np.random.default_rng(0)
    uniform = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (1500, 5), dtype=np.uint64)
    near_duplicates = uniform[rng.integers(0, 60, 1500)]
    near_duplicates ^= np.bitwise_or.reduce(
        bit_flips * (rng.random((1500, 5)) < 0.5), axis=1
    )
    dense_cluster = rng.integers(0, 2**13, 700, dtype=np.uint64) << 40
    return np.unique(
        np.concatenate([uniform, near_duplicates, dense_cluster]).view(np.int64)
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(3, 100), (3, 10_000), (4, 300)]
)
def test_close_pairs_are_exact_for_any_shard_size(spark, max_distance, shard_size):
    values = generate_clustered_fingerprints()
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    low, high = np.nonzero(np.triu(distances <= max_distance, 1))
    df = from_arrays(spark, fingerprint=np.tile(values, 2))
    actual = simhash.find_close_pairs(
        df, max_distance=max_distance, shard_size=shard_size
    )
    assert collect_sorted_rows(actual) == list(
        zip(values[low], values[high], distances[low, high])
    )


def test_triangle_inequality_prunes_most_leaves():
    values = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    tree = VantageTree(
        values,
        [HammingMetric(simhash.HALF_MASKS[0], 1), HammingMetric(ALL_BITS, 3)],
        32,
    )
    visits, leaves, is_home_leaf = tree.leaves(values, np.ones(len(values), bool))
    assert is_home_leaf.sum() == len(values)
    assert len(visits) / len(values) < 0.01 * len(set(leaves))


def test_connected_components_of_chain_and_star_across_partitions(spark):
    nodes = np.random.default_rng(2).permutation(400)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[151:390]),
    ] * 2
    edges_df = from_arrays(
        spark, node=np.max(edges, axis=1), parent=np.min(edges, axis=1)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_rows(connected_components(edges_df))
    roots = find_component_ids(list(range(400)), edges)
    assert actual == [(node, root) for node, root in enumerate(roots) if node != root]


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert Counter(
        collect_sorted_rows(queries.simhash_groups(spark, data_dir))
    ) == expected_groups(rows)


def test_deduplicates_edge_case_rows_and_skewed_group(spark):
    original = generate_text("hot", 900)
    rows = [(n, original + f" edit{n}" * (n % 2)) for n in range(40)] + EDGE_CASE_ROWS
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    expected = expected_groups(rows)
    assert (
        Counter(collect_sorted_rows(simhash.group_near_duplicates(documents)))
        == expected
    )

    deduplicated = simhash.drop_near_duplicates(documents).toArrow()
    assert_columns_preserved(deduplicated)
    assert deduplicated.column_names == documents.columns
    # Two different texts share doc_id 1009, and each forms its own group.
    representative_ids = [*{group_id for _, _, group_id in expected}, 1009]
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(representative_ids)


@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_duplicate_ids_break_ties_by_text_hash_then_other_columns(spark, step):
    texts = ["same words here", "Same  words HERE"]
    rows = [(7, text, source) for text in texts for source in ("first", "second")][
        ::step
    ]
    documents = from_records(spark, rows, "doc_id long, text string, source string")
    expected_text = min(texts, key=lambda text: hashlib.sha256(text.encode()).digest())
    assert collect_sorted_rows(simhash.drop_near_duplicates(documents)) == [
        (7, expected_text, "first")
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(create_documents_df(spark, [])).collect() == []
