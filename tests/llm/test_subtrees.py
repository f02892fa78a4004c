"""Test the internal nodes and maximal repeats of suffix subtrees against brute force."""

from itertools import combinations, permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import suffix_tree, text
from cohortflow.llm.subtrees import Subtree
from tests.llm.support import generate_text

WORDS = st.sampled_from(["a", "A", "a\x00"])
# Each leaf is a (left context, suffix) pair of word lists.
LEAVES = st.lists(
    st.tuples(st.lists(WORDS, max_size=5), st.lists(WORDS, min_size=1, max_size=6)),
    min_size=1,
    max_size=30,
)


def build_subtree(leaves):
    spans = pa.array([" \t".join(context + suffix) for context, suffix in leaves])
    return Subtree.of(spans, np.array([len(context) for context, _ in leaves]))


def brute_force_match_lengths(leaves, min_words):
    match_lengths = np.zeros((2, len(leaves)), int)
    for (i, (context, suffix)), (_, other) in permutations(enumerate(leaves), 2):
        left_len = len(commonprefix([context[::-1], other[0][::-1]]))
        right_len = len(commonprefix([suffix, other[1]]))
        if right_len and left_len + right_len >= min_words:
            match_lengths[:, i] = np.maximum(match_lengths[:, i], (left_len, right_len))
    return match_lengths


@settings(deadline=None, database=None)
@given(LEAVES)
def test_internal_nodes_match_longest_common_prefixes(leaves):
    suffixes = [tuple(suffix) for _, suffix in leaves]
    paths = {commonprefix(pair) for pair in combinations(suffixes, 2)} - {()}
    expected = [
        (
            len(path),
            [i for i, suffix in enumerate(suffixes) if suffix[: len(path)] == path],
        )
        for path in paths
    ]
    actual = [
        (depth, sorted(leaf_indices[nodes == node].tolist()))
        for depth, leaf_indices, nodes in build_subtree(leaves).internal_nodes(1)
        for node in set(nodes)
    ]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(LEAVES, st.integers(1, 8))
def test_repeats_match_brute_force(leaves, min_words):
    actual = build_subtree(leaves).repeats(min_words)
    np.testing.assert_array_equal(actual, brute_force_match_lengths(leaves, min_words))


def test_nested_repeats_longer_than_window_end_at_first_mismatch():
    words = generate_text("nested", 200).split()
    match_lengths = [(40, 160), (40, 160), (30, 90), (5, 30), (5, 29)]
    leaves = [
        (
            [f"own{n}", *words[40 - left_len : 40]],
            [*words[40 : 40 + right_len], f"own{n}"],
        )
        for n, (left_len, right_len) in enumerate(match_lengths)
    ]
    assert list(zip(*build_subtree(leaves).repeats(35))) == [
        *match_lengths[:-1],
        (0, 0),
    ]


def test_repeats_are_exact_when_all_word_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        text.Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    shared = generate_text("shared", 36)
    passages = pa.array([f"one {shared}", f"{shared} two", generate_text("other", 80)])
    digests = pa.array([bytes([n]) * 16 for n in range(3)])
    no_hot_keys = np.empty(0, np.uint64)
    leaves = suffix_tree._deal(
        passages,
        digests,
        pa.array([0] * 3),
        pa.array([1] * 3),
        window=35,
        crowded=no_hot_keys,
    )
    (repeats,) = suffix_tree._find_subtree_repeats(pa.record_batch(leaves), 35)
    passage_ids = [digest[0] for digest in repeats["digest"].to_pylist()]
    expected = [(0, 1, 36), (0, 2, 37), (1, 0, 35), (1, 1, 36)]
    assert list(zip(passage_ids, repeats["start"], repeats["stop"])) == expected
