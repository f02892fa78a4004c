"""Tests for quality, language and toxicity classifiers: held-out accuracy, math and edge cases."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import block_max, language, quality, queries, toxicity
from cohortflow.llm.batches import lengths_to_offsets
from cohortflow.llm.block_max import NO_ROW, BlockMaxIndex, SparseVectors
from cohortflow.sources.tables import from_records
from cohortflow.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

LABELS = "doc_id long, quality int, toxic int"
# Synthetic placeholder words for insults.
INSULTS = ["zorgle", "blarp", "snerk", "wumf", "quagle"]


def compute_recall_and_brier(scored_df, data_dir, label_col, num_folds, held_out_fold):
    labels_by_id = {
        row["doc_id"]: row[label_col] for row in read_table_rows(data_dir, "labels")
    }
    rows = scored_df.toArrow().to_pylist()
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    eval_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    brier = np.mean(
        [(row["score"] - labels_by_id[row["doc_id"]]) ** 2 for row in eval_rows]
    )
    confusion = Counter(
        (labels_by_id[row["doc_id"]], row["predicted"]) for row in eval_rows
    )
    return [
        confusion[c, c] / (confusion[c, 0] + confusion[c, 1]) for c in (0, 1)
    ], brier


def test_quality_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    recalls, brier = compute_recall_and_brier(
        queries.quality_scores(spark, data_dir), data_dir, "quality", 3, 1
    )
    assert min(recalls) > 0.97 and brier < 0.02


def test_document_statistics_match_hand_computed_values():
    rows = quality.document_statistics(
        pa.array(["go go Go!\n\ngo go Go!\n42 #", "", "#"])
    )
    stats = dict(zip(quality.STATISTICS, rows[0]))
    expected_sizes = {"words": 8, "word_length": 17 / 8, "line_words": 8 / 3}
    expected_ratios = {
        "capitals": 2 / 17,
        "digits": 2 / 17,
        "punctuation": 0,
        "symbols": 3 / 17,
        "repeated_words": 4 / 8,
        "commonest_word": 3 / 8,
        "echoed_words": 2 / 8,
        "repeated_lines": 1 / 3,
        "closed_lines": 2 / 3,
    }
    assert {name: math.expm1(stats[name]) for name in expected_sizes} == pytest.approx(
        expected_sizes
    )
    assert {
        name: math.sin(stats[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert not rows[1].any()


def test_quality_discriminant_matches_reference_formula(spark):
    texts = [
        generate_text(n, 20 + n) + "." if n % 3 else generate_text(n, n).upper() + " $$"
        for n in range(90)
    ]
    y_true = np.array([int(n % 3 > 0) for n in range(90)])
    invalid_labels = [
        (None, 1, 0),
        (1004, None, 0),
        (1005, 0, 0),
        (1005, 1, 0),
        (1006, 7, 0),
    ]
    labels = [(n, int(value), 0) for n, value in enumerate(y_true)] * 2 + invalid_labels
    documents = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    model = quality.fit_quality_model(
        documents, from_records(spark, labels, LABELS), pooling=0.3, shrinkage=0.2
    )
    features = quality.document_statistics(pa.array(texts))
    class_covs = [np.cov(features[y_true == c].T, bias=True) for c in (0, 1)]
    pooled_cov = (class_covs[0] + 2 * class_covs[1]) / 3
    log_densities = []
    for c, class_cov in enumerate(class_covs):
        blended_cov = 0.7 * class_cov + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(
            0.2 * np.diag(blended_cov) + quality.VARIANCE_FLOOR
        )
        centred = features - features[y_true == c].mean(axis=0)
        sq_distances = np.einsum(
            "ni,ij,nj->n", centred, np.linalg.inv(covariance), centred
        )
        log_prior = math.log((y_true == c).sum() + 1)
        log_densities.append(
            log_prior - 0.5 * (np.linalg.slogdet(covariance)[1] + sq_distances)
        )
    assert model.log_odds(features) == pytest.approx(
        log_densities[1] - log_densities[0], rel=1e-6
    )

    scored = quality.score_quality(with_conflicting_columns(documents), model).toArrow()
    assert_columns_preserved(scored, replaced=["score"])
    scores = dict(zip(scored["text"].to_pylist(), scored["score"].to_pylist()))
    assert len(scored) == 90 + len(EDGE_CASE_ROWS) and scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1004, 0, 0), (1005, 0, 0)], 0.25)]
)
def test_quality_falls_back_to_prior_when_class_is_missing(spark, labels, score):
    documents = create_documents_df(spark, EDGE_CASE_ROWS)
    model = quality.fit_quality_model(documents, from_records(spark, labels, LABELS))
    scored = quality.score_quality(documents, model).toArrow()
    assert scored["score"].to_pylist() == pytest.approx([score] * len(EDGE_CASE_ROWS))
    assert set(scored["predicted"].to_pylist()) == {int(score == 0.5)}
    assert quality.score_quality(create_documents_df(spark, []), model).collect() == []


def test_language_identification_on_held_out_documents(spark, data_dir):
    lang_by_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).where("held_out").collect()
    assert {row.doc_id for row in rows} == {
        n for n in lang_by_id if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == lang_by_id[row.doc_id] for row in rows]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.03


def test_language_identification_rejects_ambiguous_text(spark):
    shared_vocab = "ba do gu".split()
    vocab_by_lang = {
        "east": "xi zhe qu wen".split(),
        "west": "stra mor fil ght".split(),
    }
    rows = [
        (n, generate_text(n, 20, vocab_by_lang[lang] if n % 4 else shared_vocab), lang)
        for n, lang in enumerate(["east", "west", "west", "east", "east"] * 200)
    ]
    rows += [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS] + [
        (1, None, "x"),
        (2, "12", "y"),
    ]
    documents = from_records(spark, rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(documents, buckets=4096)
    assert model.languages == ("east", "west")
    repartitioned_model = language.fit_language_model(
        documents.repartition(5), buckets=4096
    )
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)

    eval_rows = [
        (1, generate_text("a", 30, vocab_by_lang["east"])),
        (2, generate_text("b", 30, shared_vocab)),
        *EDGE_CASE_ROWS,
    ]
    result = language.identify_languages(
        with_conflicting_columns(create_documents_df(spark, eval_rows)), model
    )
    assert_columns_preserved(table := result.toArrow(), replaced=["score"])
    rows_by_id = {row["doc_id"]: row for row in table.to_pylist()}
    assert len(table) == len(eval_rows)
    assert (
        rows_by_id[1]["lang_pred"] == "east"
        and rows_by_id[2]["rejected"]
        and not rows_by_id[1]["rejected"]
    )
    assert rows_by_id[2]["score"] < 0.8 < rows_by_id[1]["score"]
    for doc_id in (1001, 1002, 1003, 1007):
        assert [rows_by_id[doc_id][n] for n in ("lang_pred", "score", "rejected")] == [
            "und",
            0,
            True,
        ]
    assert rows_by_id[1006]["lang_pred"] in vocab_by_lang


def reference_subword_hashes(text, num_buckets):
    """Hash the character n-grams of each space-padded word, one character at a time."""
    hashes = []
    for padded in (f" {word} " for word in text.split()):
        for start, length in product(range(len(padded)), range(1, 5)):
            if (
                start + length <= len(padded)
                and (ngram := padded[start : start + length]).strip()
            ):
                state = 0
                for char in ngram:
                    state = (state ^ ord(char)) * 0x9E3779B1 % 2**32
                    state ^= state >> 15
                hashes.append(state % (num_buckets - 1) + 1)
    return hashes


def test_logits_and_gradients_match_reference():
    rng = np.random.default_rng(0)
    texts = ["ab straße ab", "中文 a"]
    y_true = np.array([2, 0])
    initial_weights = [rng.normal(size=shape) for shape in ((30, 4), (4, 3))]
    initial_weights[0][0] = 0

    def compute_logits(embeddings, output):
        return (
            np.array(
                [
                    embeddings[reference_subword_hashes(t, 30)].mean(axis=0)
                    for t in texts
                ]
            )
            @ output
        )

    def compute_loss(*weights):
        logits = compute_logits(*weights)
        return (np.logaddexp.reduce(logits, axis=1) - logits[[0, 1], y_true]).sum()

    model = language.LanguageModel(
        ("x", "y", "z"), *(weights.copy() for weights in initial_weights)
    )
    np.testing.assert_allclose(
        model.logits(pa.array(texts))[0], compute_logits(*initial_weights)
    )
    language._apply_gradient_step(model, pa.array(texts), y_true, rate=1.0)
    gradients = initial_weights[0] - model.embeddings, len(texts) * (
        initial_weights[1] - model.output
    )
    perturbations = [
        1e-6 * rng.normal(size=weights.shape) for weights in initial_weights
    ]
    loss_delta = compute_loss(
        *map(np.add, initial_weights, perturbations)
    ) - compute_loss(*map(np.subtract, initial_weights, perturbations))
    assert loss_delta / 2 == pytest.approx(
        sum(map(np.vdot, gradients, perturbations)), rel=1e-4
    )

    tied_predictions = replace(model, output=np.zeros((4, 3))).predict(pa.array(texts))
    assert tied_predictions["lang_pred"].tolist() == ["x", "x"]


def test_sampling_keeps_all_passages_of_rare_language(spark):
    rows = [(generate_text(n, 800), "wordy") for n in range(50)]
    rows += [(generate_text(n, 5), "rare") for n in range(10)]
    documents = from_records(spark, rows, "text string, lang string")
    sample = language._sample_passages(documents, max_documents=1000, max_passages=100)
    assert Counter(sample["lang"].to_pylist()) == {"wordy": 90, "rare": 10}


def test_empty_language_model_predicts_undetermined(spark):
    empty_df = from_records(spark, [], "doc_id long, text string, lang string")
    model = language.fit_language_model(empty_df)
    assert language.identify_languages(empty_df, model).collect() == []
    rows = language.identify_languages(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert {row.lang_pred for row in rows} == {"und"}


def test_toxicity_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = materialize(queries.toxicity_scores(spark, data_dir))
    recalls, brier = compute_recall_and_brier(scored, data_dir, "toxic", 5, 0)
    assert recalls[0] > 0.99 and recalls[1] > 0.89 and brier < 0.03
    assert scored.where("size(evidence) = 0").count() < 0.01 * scored.count()


def generate_near_duplicates(text, count):
    """Return near-duplicates of a text with 0% to 3% of the words replaced."""
    words = np.array(text.split(), object)
    rng = np.random.default_rng(0)
    return [
        " ".join(
            np.where(rng.random(len(words)) < edit_rate, rng.permutation(words), words)
        )
        for edit_rate in np.linspace(0, 0.03, count)
    ]


def test_near_duplicates_of_long_toxic_text_do_not_reduce_recall(spark):
    clean = [generate_text(n, 30) for n in range(180)]
    toxic = [f"{generate_text(n, 30)} {INSULTS[n % 3]}" for n in range(200, 280)]
    # Synthetic data: near-duplicates of one long text make up a third of the labelled rows.
    long_text = " ".join(["zorgle", *map("".join, product("bcfgjqwxz", repeat=4))])
    toxic_train = toxic[:50] + generate_near_duplicates(long_text, 100)
    held_out = fit_and_score_toxicity(
        spark, clean[:150], toxic_train, clean[150:] + toxic[50:]
    )
    assert [row.predicted for row in held_out] == [0] * 30 + [1] * 30


def test_sampling_keeps_one_near_duplicate_per_label(spark):
    # Synthetic data: near-duplicates under both labels, some sharing a doc_id.
    near_duplicates = generate_near_duplicates(generate_text("copied", 3000), 200)
    rows = [(n, generate_text(n, 30)) for n in range(20)] + list(
        enumerate(near_duplicates[:150], 100)
    )
    rows += [(100, text) for text in near_duplicates[150:]] + [
        (0, generate_text("same id, other text", 30))
    ]
    labels = from_records(spark, [(n, 1, int(100 <= n < 240)) for n, _ in rows], LABELS)
    model = toxicity.fit_toxicity_model(
        create_documents_df(spark, rows), labels, max_examples=23
    )
    assert model.example_ids.tolist() == [0, *range(20), 100, 240]


def test_toxicity_fit_keeps_all_qualifying_terms_or_raises(spark, monkeypatch):
    # Synthetic data: thousands of toxic terms, all with stronger evidence than "wumf".
    common_terms = ["".join(letters) for letters in product("bcfgjqwxz", repeat=4)]
    toxic = [
        f"{generate_text(n, 9000)} {' '.join(common_terms)}" for n in range(200, 230)
    ]
    toxic += [f"{generate_text(n, 30)} wumf" for n in range(300, 312)]
    documents = create_documents_df(
        spark, list(enumerate([generate_text(n, 30) for n in range(150)] + toxic))
    )
    labels = from_records(spark, [(n, 1, int(n >= 150)) for n in range(192)], LABELS)
    model = toxicity.fit_toxicity_model(documents, labels)
    assert {*common_terms, "wumf"} <= set(model.vocabulary.terms.to_pylist())
    assert model.score(pa.array(["you wumf"]))["predicted"].tolist() == [1]

    monkeypatch.setattr(toxicity, "MAX_TERMS", len(common_terms))
    with pytest.raises(ValueError, match="too large"):
        toxicity.fit_toxicity_model(documents, labels)


def test_block_max_index_raises_when_too_large():
    vectors = SparseVectors(np.array([0, 1]), np.array([0]), np.array([1.0]))
    with pytest.raises(ValueError, match="too large"):
        BlockMaxIndex(vectors, block_max.MAX_CELLS + 1)


@pytest.mark.parametrize(("own_topic", "k"), [(0.04, 7), (0.7, 7), (0.7, 200)])
def test_block_max_search_is_exact_and_skips_blocks(own_topic, k):
    rng = np.random.default_rng(0)

    def generate_vectors(size):
        term_probs = np.where(
            np.arange(60) % 6 == rng.integers(6, size=(size, 1)), own_topic, 0
        )
        term_mask = rng.random((size, 120)) < np.hstack(
            [term_probs, np.full((size, 60), 0.04)]
        )
        dense = rng.integers(1, 3, (size, 120)) * term_mask
        dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
        offsets = lengths_to_offsets(np.count_nonzero(dense, axis=1))
        return dense, SparseVectors(offsets, np.nonzero(dense)[1], dense[dense > 0])

    (dense_examples, sparse_examples), (dense_queries, sparse_queries) = (
        generate_vectors(3000),
        generate_vectors(600),
    )
    index = BlockMaxIndex(sparse_examples, 120)
    with patch.object(
        index, "_score_blocks", wraps=index._score_blocks
    ) as score_blocks_spy:
        rows, scores = index.search(sparse_queries, k)
    cosines = (dense_queries @ dense_examples.T).round(12)
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
    np.testing.assert_allclose(scores, np.take_along_axis(cosines, top_k, axis=1))
    assert np.array_equal(rows, np.where(scores > 0, top_k, NO_ROW))
    blocks_scored = sum(call.args[-1].sum() for call in score_blocks_spy.call_args_list)
    assert blocks_scored < 0.6 * len(dense_queries) * index.n_blocks


def reference_tfidf_vectors(texts, labels, stems):
    """Return L2-normalised TF-IDF vectors over the vocabulary of the first len(labels) texts."""
    bags = [Counter(re.findall(r"[^\W\d_]+", (text or "").lower())) for text in texts]
    for bag, stem in product(bags, stems):
        bag.update(
            [stem for w in bag.elements() if w.startswith(stem[:-1]) and w.isalpha()]
        )
    columns = []
    for word in sorted(set().union(*bags[: len(labels)])):
        observed = np.zeros((2, 2))
        np.add.at(
            observed, ([int(word in bag) for bag in bags[: len(labels)]], labels), 1
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(labels)
        g_statistic = 2 * sum(
            n * math.log(n / e) for n, e in zip(observed.flat, expected.flat) if n
        )
        association = (observed[1, 1] > expected[1, 1]) / (
            1 + (16 / max(g_statistic, 1e-9)) ** 4
        )
        boost = 1 + 12 * association * (observed[1, 1] / observed[1].sum()) ** 2
        idf = 1 + math.log((1 + len(bags)) / (1 + sum(word in bag for bag in bags)))
        columns.append(
            [b[word] and (1 + math.log(b[word])) * idf * boost for b in bags]
        )
    return np.transpose(columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-9))


def test_toxicity_matches_weighted_knn_over_full_vocabulary(spark):
    rng = np.random.default_rng(1)
    toxic_suffixes = [
        " ".join(rng.choice(INSULTS, 4)) * (n % 4 == 0) for n in range(240)
    ]
    rows = [
        (n, f"{generate_text(n, 30)}, {suffix.title()}!")
        for n, suffix in enumerate(toxic_suffixes)
    ] + EDGE_CASE_ROWS
    y_true = np.array([int(n % 4 == 0) for n in range(200)])
    labels = [(n, 1, int(y_true[n])) for n in range(200)] + [
        (None, 1, 1),
        (1001, 1, None),
    ]
    documents = with_conflicting_columns(create_documents_df(spark, rows))
    labels = from_records(spark, labels, LABELS)
    model = toxicity.fit_toxicity_model(documents, labels, neighbours=3)
    stems = [term for term in model.vocabulary.terms.to_pylist() if term.endswith("*")]
    assert model.vocabulary.terms.filter(model.telling).to_pylist() == sorted(INSULTS)

    texts = [text for _, text in rows]
    vectors = reference_tfidf_vectors(texts, y_true, stems)
    scored = toxicity.score_toxicity(documents, model).toArrow()
    assert_columns_preserved(scored, replaced=["score"])
    for row in scored.to_pylist():
        cosines = (vectors[:200] @ vectors[texts.index(row["text"])]).round(12)
        nearest = [n for n in np.argsort(-cosines, kind="stable")[:3] if cosines[n] > 0]
        expected = [[n, y_true[n], pytest.approx(cosines[n])] for n in nearest]
        assert [list(neighbour.values()) for neighbour in row["evidence"]] == expected
        similarities = np.append(cosines[nearest], 0.5)
        weighted_vote = np.average(
            [*y_true[nearest], 50.5 / 202],
            weights=similarities**2 / (1.05 - similarities),
        )
        odds = (weighted_vote / (1 - weighted_vote)) ** model.slope * math.exp(
            model.intercept
        )
        assert row["score"] == pytest.approx(odds / (1 + odds))
        insults = (
            toxic_suffixes[row["doc_id"]].split() if row["doc_id"] in range(240) else []
        )
        assert (row["predicted"], set(row["terms"])) == (bool(insults), set(insults))
    non_toxic = toxicity.drop_toxic(documents, model).toArrow()
    assert_columns_preserved(non_toxic)
    assert (
        len(non_toxic) == len(rows) - 60 and non_toxic.column_names == documents.columns
    )


def test_platt_scaling_recovers_known_parameters():
    logits = np.random.default_rng(0).normal(0, 3, 20_000)
    labels = np.random.default_rng(1).random(len(logits)) < 1 / (
        1 + np.exp(1 - 0.5 * logits)
    )
    assert toxicity._fit_platt_scaling(logits, labels) == pytest.approx(
        (0.5, -1), abs=0.05
    )


def fit_and_score_toxicity(spark, clean, toxic, eval_texts):
    """Fit a model on clean and toxic texts and return scored rows for eval_texts, in input order."""
    labels = [(n, 1, int(n >= len(clean))) for n in range(len(clean) + len(toxic))]
    train_df = create_documents_df(spark, list(enumerate(clean + toxic)))
    model = toxicity.fit_toxicity_model(train_df, from_records(spark, labels, LABELS))
    scored = toxicity.score_toxicity(
        create_documents_df(spark, list(enumerate(eval_texts))), model
    )
    return sorted(scored.collect())


def test_unseen_insult_variant_is_matched_by_stem(spark):
    clean = [generate_text(n, 30) for n in range(150)]
    # Synthetic data: one insult stem with a different suffix in every document.
    suffixes = [consonant + vowel for consonant in "bcdfghjk" for vowel in "aeiou"]
    toxic = [f"{generate_text(suffix, 30)} zörgl{suffix}" for suffix in suffixes]
    toxic_row, clean_row = fit_and_score_toxicity(
        spark, clean, toxic, [f"{generate_text('a', 30)} ZÖRGLYX", "zör gl zörn"]
    )
    assert (toxic_row.predicted, toxic_row.terms) == (1, ["zörgl*"])
    assert (clean_row.predicted, clean_row.terms) == (0, [])


def test_single_toxic_term_in_long_text_is_not_flagged(spark):
    clean = [generate_text(n, 30) for n in range(150)] + [
        f"{generate_text(n, 900)} wumf" for n in range(150, 166)
    ]
    toxic = [generate_text(n, 30) + " wumf" * 4 for n in range(200, 260)]
    eval_texts = [
        generate_text("a", 30) + " wumf" * 4,
        f"{generate_text('b', 900)} wumf",
    ]
    toxic_row, clean_row = fit_and_score_toxicity(spark, clean, toxic, eval_texts)
    assert toxic_row.terms == clean_row.terms == ["wumf"]
    assert (toxic_row.predicted, clean_row.predicted) == (1, 0)


def test_empty_toxicity_model_flags_no_documents(spark):
    empty_df = create_documents_df(spark, [])
    model = toxicity.fit_toxicity_model(empty_df, from_records(spark, [], LABELS))
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    scores = toxicity.score_toxicity(
        create_documents_df(spark, EDGE_CASE_ROWS), model
    ).toArrow()["score"]
    assert scores.to_pylist() == pytest.approx([0.25] * len(EDGE_CASE_ROWS))
