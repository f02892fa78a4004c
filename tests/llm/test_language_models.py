"""Tests for context-tree weighting and the unigram baseline against reference implementations."""

import math
import re
import zlib
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest
import xxhash

from cohortflow.llm import context_tree, queries, tokens, unigram
from cohortflow.llm.frames import join_on_text_digest
from cohortflow.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    tokenize_lowercase,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def iter_bit_contexts(text, depth):
    """Yield (bit prefix of the current byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\n" * depth + " ".join(tokenize_lowercase(text)).encode() + b"\n"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], bits[
                bit_index
            ]


def weighted_probability(events, depth, level=0):
    """Compute the CTW probability recursively, using a sequential Krichevsky-Trofimov estimate."""
    estimate, bit_counts = 1.0, Counter()
    for _, bit in events:
        estimate *= (bit_counts[bit] + 0.5) / (bit_counts.total() + 1)
        bit_counts[bit] += 1
    if level == depth:
        return estimate
    child_probs = (
        weighted_probability(
            [e for e in events if e[0][level] == byte], depth, level + 1
        )
        for byte in {context[level] for context, _ in events}
    )
    return (estimate + math.prod(child_probs)) / 2


def log10_probability(text, train_texts, depth):
    train_events = [
        event
        for train_text in train_texts
        for event in iter_bit_contexts(train_text, depth)
    ]
    total = 0.0
    for bit_prefix, context, bit in iter_bit_contexts(text, depth):
        events = [event[1:] for event in train_events if event[0] == bit_prefix]
        joint_prob = weighted_probability([*events, (context, bit)], depth)
        total += math.log10(joint_prob / weighted_probability(events, depth))
    return total


def expected_word_scores(text, counts):
    tokens = [*tokenize_lowercase(text), None]
    denominator = counts.total() + len(counts) + 1
    base_score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(base_score),
    )


def word_counts(texts):
    return Counter(
        token for text in texts for token in [*tokenize_lowercase(text), None]
    )


@pytest.mark.parametrize(("depth", "max_common"), [(2, 1), (5, 60)])
def test_code_lengths_match_recursive_definition(spark, depth, max_common):
    train_texts = [
        "the cat sat on the mat",
        "The  cat\tate",
        "naïve théâtre",
        "",
        None,
        "the the the",
    ]
    texts = [*train_texts[:2], "the rat sat", "the rat sat", "Zebra ü", None, " "]
    model = context_tree.fit_context_tree(
        create_documents_df(spark, enumerate(train_texts)), depth=depth
    )
    documents = create_documents_df(spark, enumerate(texts))
    lengths = context_tree.code_lengths(documents, model, max_common=max_common)
    rows = join_on_text_digest(documents, lengths).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.score == pytest.approx(
            log10_probability(row.text, train_texts, depth)
        )
        assert row.n_bytes == len(list(iter_bit_contexts(row.text, depth))) // 8
        assert row.bits_per_byte * row.n_bytes == pytest.approx(
            -row.score / math.log10(2)
        )


def test_splitting_skewed_context_preserves_scores(spark, monkeypatch):
    # Synthetic data: thousands of distinct words with the same suffix.
    words = ["".join(letters) + "zzz" for letters in product(ascii_lowercase, repeat=3)]
    texts = [" ".join(f"{word}{n % 7}" for word in words[n::40]) for n in range(40)]
    model = context_tree.fit_context_tree(
        create_documents_df(spark, enumerate(texts[:30]))
    )
    documents = create_documents_df(spark, enumerate([*texts[25:], "Zebra ü zzzé"]))

    def get_max_subtree_size_and_scores(subtree_grams):
        monkeypatch.setattr(context_tree, "MIN_SUBTREE_GRAMS", subtree_grams)
        assignments_df = context_tree._assign_subtrees(
            model.counts, model.depth, subtree_grams
        )
        subtree_sizes = Counter(assignments_df.toArrow()["subtree"].to_pylist())
        lengths = context_tree.code_lengths(
            documents, model, subtree_grams=subtree_grams
        )
        return max(subtree_sizes.values()), [
            row.score for row in sorted(lengths.collect())
        ]

    unsplit = get_max_subtree_size_and_scores(10**9)
    split = get_max_subtree_size_and_scores(600)
    assert split[0] <= 600 < 4000 < unsplit[0] and split[1] == pytest.approx(
        unsplit[1], rel=1e-9
    )


def test_empty_context_tree_scores_eight_bits_per_byte(spark):
    empty_df = create_documents_df(spark, [])
    model = context_tree.fit_context_tree(empty_df)
    assert context_tree.score_documents(empty_df, model).collect() == []
    documents = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    scored = context_tree.score_documents(documents, model).toArrow()
    assert_columns_preserved(scored, replaced=["score"])
    assert scored["bits_per_byte"].to_pylist() == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("max_common", [1, 500])
def test_unigram_scores_are_independent_of_broadcast_vocabulary(spark, max_common):
    train_rows = [*EDGE_CASE_ROWS[:9], (1, generate_text(1, 300))]
    model = unigram.fit_unigram_model(create_documents_df(spark, train_rows))
    documents = create_documents_df(spark, EDGE_CASE_ROWS)
    scores = unigram.unigram_scores(documents, model, max_common=max_common)
    rows = join_on_text_digest(documents, scores).collect()
    counts = word_counts(text for _, text in train_rows)
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_word_scores(
            row.text, counts
        )


def test_long_or_unseen_hot_keys_are_salted(spark, monkeypatch):
    long_word = "x" * (tokens.MAX_COMMON_BYTES + 1)
    unseen_word = "unseen"
    train_texts = [f"{long_word} {generate_text(n, 20)}" for n in range(5)]
    model = unigram.fit_unigram_model(
        create_documents_df(spark, enumerate(train_texts))
    )
    documents = create_documents_df(
        spark,
        [(n, f"{long_word} {generate_text(n, 3)} {unseen_word}") for n in range(90)],
    )
    salt_counts, find_hot_keys = {}, joins._hot_keys

    def record_hot_keys(*args):
        hot_keys_df = find_hot_keys(*args)
        salt_counts.update(hot_keys_df.collect())
        return hot_keys_df

    monkeypatch.setattr(tokens, "PROBED_TEXTS", 0.5)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "_hot_keys", record_hot_keys)
    scores = unigram.unigram_scores(documents, model)
    for word in (long_word, unseen_word):
        assert (
            salt_counts[
                int.from_bytes(xxhash.xxh64_digest(word.encode(), 42), signed=True)
            ]
            > 3
        )
    rows = join_on_text_digest(documents, scores).collect()
    counts = word_counts(train_texts)
    assert len(rows) == 90
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_word_scores(
            row.text, counts
        )


def test_token_lookup_uses_single_salted_join_with_many_duplicates(
    spark, monkeypatch, capsys
):
    texts = [f"{generate_text('copied', 10)} unseen"] * 200 + [
        generate_text(n, 10) for n in range(50)
    ]
    model = unigram.fit_unigram_model(
        create_documents_df(spark, enumerate(texts[-20:]))
    )
    documents = create_documents_df(spark, enumerate(texts))
    monkeypatch.setattr(tokens, "PROBED_TEXTS", 1.0)
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    lookup_df = model.counts.selectExpr("*", "1D AS n_known")
    sums = tokens.sum_token_values(
        documents, unigram._tokenize, lookup_df, {"n_known": 0.0}, 1
    )
    sums.explain()
    (join_node,) = re.findall(r"\w+Join .*", capsys.readouterr().out)
    assert "_salt" in join_node
    rows = join_on_text_digest(documents, sums).collect()
    counts = word_counts(texts[-20:])
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_tokens, row.n_known) == expected_word_scores(row.text, counts)[:2]


def test_language_model_scores_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    held_out_ids = {n for n in texts if zlib.crc32(b"%d" % n) % 7 == 2}
    counts = word_counts(text for n, text in texts.items() if n not in held_out_ids)
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == expected_word_scores(
            texts[row.doc_id], counts
        )
    held_out_bpb = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert 1 < held_out_bpb[len(held_out_bpb) // 2] < 2.6
