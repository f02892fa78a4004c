"""Test the toxicity model's peak memory during fitting and its serialized size."""

import pickle
import tracemalloc
from string import ascii_lowercase

import numpy as np
import pytest

from cohortflow.llm import block_max, toxicity
from cohortflow.llm.batches import lengths_to_offsets
from cohortflow.llm.block_max import BlockMaxIndex, SparseVectors
from tests.llm.support import create_documents_df


def test_peak_fit_memory_and_serialized_size_are_bounded_per_posting(spark):
    # Synthetic documents built from random letters.
    rng = np.random.default_rng(0)
    num_docs = 2000
    words_per_doc = 1000
    words = np.array(
        ["".join(word) for word in rng.choice([*ascii_lowercase], (25_000, 7))]
    )
    rows = [
        (n, " ".join(rng.choice(words, words_per_doc, replace=False)))
        for n in range(num_docs)
    ]
    documents = create_documents_df(spark, rows)
    labels = spark.range(num_docs).selectExpr(
        "id AS doc_id", "int(id % 10 = 0) AS toxic"
    )
    tracemalloc.start()
    try:
        model = toxicity.fit_toxicity_model(documents, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.example_ids) == num_docs and len(model.vocabulary) >= len(
        set(words)
    )
    assert peak_bytes < 36 * num_docs * words_per_doc
    assert len(pickle.dumps(model)) < 5 * num_docs * words_per_doc


@pytest.mark.parametrize("entries_at_once", [1, 100, 10**6])
def test_search_applies_weights_to_indexed_counts(monkeypatch, entries_at_once):
    monkeypatch.setattr(block_max, "ENTRIES_AT_ONCE", entries_at_once)
    rng = np.random.default_rng(1)
    shape = (2 * block_max.BLOCK_ROWS, 60)
    counts = rng.integers(1, 256, shape, np.uint8) * (
        rng.random(shape) < 1 / np.r_[2:62]
    )
    counts[[0, 17, -1]] = 0
    scales = rng.random(shape)
    scales /= np.linalg.norm(counts * scales, axis=1, keepdims=True) + 1
    weights = counts * scales
    offsets = lengths_to_offsets((counts > 0).sum(axis=1))
    indexed_vectors, query_vectors = (
        SparseVectors(offsets, np.nonzero(counts)[1], dense[counts > 0])
        for dense in (counts, weights)
    )
    index = BlockMaxIndex(
        indexed_vectors, 60, lambda rows, terms, values: values * scales[rows, terms]
    )
    rows, scores = index.search(query_vectors, 5)
    inner_products = weights @ weights.T
    top_rows = np.argsort(-inner_products, kind="stable")[:, :5]
    assert scores == pytest.approx(np.take_along_axis(inner_products, top_rows, 1))
    assert (rows == np.where(scores > 0, top_rows, block_max.NO_ROW)).all()
