"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a few document-level features. High-quality text clusters tightly
while low-quality text has high variance, which a linear decision boundary cannot capture.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Columns,
    as_lists,
    offsets_to_parent_indices,
    map_to_struct,
)
from cohortflow.llm.frames import clean_labels, sanitise_text, with_struct_fields
from cohortflow.llm.text import Words

STATISTICS = (
    "words",
    "word_length",
    "line_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "repeated_words",
    "commonest_word",
    "echoed_words",
    "repeated_lines",
    "closed_lines",
)
VARIANCE_FLOOR = 1e-6

_OTHER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _KINDS = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[:128] = _SYMBOL
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _OTHER
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _OTHER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
_BYTE_CLASSES[list(b".,;:?'\"()-")] = _PUNCTUATION
_TERMINAL_PUNCTUATION = list(b'.!?"')


def _count_hashes(
    doc_indices: np.ndarray, hashes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash count and the maximum hash frequency for each text."""
    keys = (doc_indices << 40) | (hashes >> np.uint64(24)).astype(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, unique_keys >> 40, counts)
    return np.bincount(unique_keys >> 40, minlength=texts), max_counts


def _arcsine_proportion(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Apply the variance-stabilising arcsine square root transform to ``counts / totals``."""
    return np.arcsin(np.sqrt(counts / np.maximum(totals, 1)))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text: log sizes and arcsine-transformed proportions."""
    n_docs, words = len(texts), Words.of(texts)
    hashes = words.hashes()
    doc_indices = offsets_to_parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    n_bytes = np.bincount(doc_indices, words.stops - words.starts, n_docs)
    bins = (
        offsets_to_parent_indices(words.text_offsets) * len(_KINDS)
        + _BYTE_CLASSES[words.data]
    )
    class_counts = np.bincount(bins, minlength=n_docs * len(_KINDS)).reshape(n_docs, -1)
    distinct_words, max_word_counts = _count_hashes(doc_indices, hashes, n_docs)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )

    line_ids = (
        np.searchsorted(np.flatnonzero(words.data == 0x0A), words.starts) + doc_indices
    )
    first_words = np.flatnonzero(np.diff(line_ids, prepend=-1))
    last_words = np.flatnonzero(np.diff(line_ids, append=-1))
    n_lines = np.bincount(doc_indices[first_words], minlength=n_docs)
    distinct_lines, _ = _count_hashes(
        doc_indices[first_words], np.add.reduceat(hashes, first_words), n_docs
    )
    ends_sentence = np.isin(
        words.data[words.stops[last_words] - 1], _TERMINAL_PUNCTUATION
    )

    features = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(n_bytes / np.maximum(n_words, 1)),
        "line_words": np.log1p(n_words / np.maximum(n_lines, 1)),
        "capitals": _arcsine_proportion(class_counts[:, _CAPITAL], n_bytes),
        "digits": _arcsine_proportion(class_counts[:, _DIGIT], n_bytes),
        "punctuation": _arcsine_proportion(class_counts[:, _PUNCTUATION], n_bytes),
        "symbols": _arcsine_proportion(class_counts[:, _SYMBOL], n_bytes),
        "repeated_words": _arcsine_proportion(n_words - distinct_words, n_words),
        "commonest_word": _arcsine_proportion(
            np.maximum(max_word_counts - 1, 0), n_words
        ),
        "echoed_words": _arcsine_proportion(
            np.bincount(doc_indices[1:], repeats_previous, n_docs), n_words
        ),
        "repeated_lines": _arcsine_proportion(n_lines - distinct_lines, n_lines),
        "closed_lines": _arcsine_proportion(
            np.bincount(doc_indices[last_words], ends_sentence, n_docs), n_lines
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS])


@dataclass(frozen=True)
class Gaussian:
    """A class's prior and density. ``factor`` is the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, omitting the constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (points - self.mean).T)
        half_log_det = np.log(np.diag(self.factor)).sum()
        return np.log(self.prior) - half_log_det - 0.5 * (whitened**2).sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Gaussians for the low- and high-quality classes, with precomputed Cholesky factors."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit the model from per-class sums of outer products of ``(1, *features)``."""
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        dim = moments.shape[1] - 1
        if not counts.all():
            return cls(
                *(Gaussian(prior, np.zeros(dim), np.eye(dim)) for prior in priors)
            )
        means = moments[:, 0, 1:] / counts[:, None]
        scatters = moments[:, 1:, 1:] - np.einsum("k,ki,kj->kij", counts, means, means)
        pooled_cov = scatters.sum(axis=0) / counts.sum()
        classes = []
        for prior, count, mean, scatter in zip(priors, counts, means, scatters):
            blended_cov = (1 - pooling) * scatter / count + pooling * pooled_cov
            diagonal = np.diag(shrinkage * np.diag(blended_cov) + VARIANCE_FLOOR)
            factor = np.linalg.cholesky((1 - shrinkage) * blended_cov + diagonal)
            classes.append(Gaussian(prior, mean, factor))
        return cls(*classes)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the high-quality class for each feature row."""
        return self.good.log_density(features) - self.poor.log_density(features)


def _statistics_with_intercept(texts: pa.Array) -> Columns:
    rows = np.column_stack([np.ones(len(texts)), document_statistics(texts)])
    return {"values": as_lists(np.arange(len(rows) + 1) * rows.shape[1], rows.ravel())}


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit on all labelled ``documents``, collecting only two small matrices to the driver.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards its
    own diagonal by ``shrinkage``. Null ids, null labels and conflicting labels are ignored. If
    either class has no examples, every score is the smoothed high-quality prior (0.5 with no data).
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    features = map_to_struct(
        _statistics_with_intercept, "values array<double>", sanitise_text()
    )
    products = "flatten(transform(row.values, a -> transform(row.values, b -> a * b)))"
    sums = (
        documents.select("doc_id", features.alias("row"))
        .join(clean_labels(labels, label), "doc_id")
        .selectExpr("label", f"posexplode({products}) AS (cell, product)")
        .groupBy("label", "cell")
        .agg(F.sum("product"))
    )
    dim = len(STATISTICS) + 1
    moments = np.zeros((2, dim * dim))
    for class_label, flat_index, total in sums.collect():
        moments[class_label, flat_index] = total
    return QualityModel.from_moments(moments.reshape(2, dim, dim), pooling, shrinkage)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of high quality), ``predicted`` and ``log_odds``.

    Each score depends only on the row's full ``text``, so no shuffle is needed and duplicate rows
    get identical scores. Empty input produces empty output, null text is treated as empty, and a
    score of exactly 0.5 predicts 1. Existing columns with the same names are overwritten.
    """

    def score(texts: pa.Array) -> Columns:
        log_odds = model.log_odds(document_statistics(texts))
        scores = np.exp(-np.logaddexp(0, -log_odds))
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(int),
            "log_odds": log_odds,
        }

    schema = "score double, predicted int, log_odds double"
    return with_struct_fields(documents, map_to_struct(score, schema, sanitise_text()))
