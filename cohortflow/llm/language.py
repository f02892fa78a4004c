"""Language identification by averaged embeddings of hashed subwords (Joulin et al., 2017).

Each text is represented by the mean embedding of its terms' character n-grams, and a linear softmax
classifier predicts its language. Held-out passages are used to calibrate the confidence scores and
the rejection threshold.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.draws import uniform_draw
from cohortflow.llm import text
from cohortflow.llm.batches import Columns, offsets_to_parent_indices, map_to_struct
from cohortflow.llm.frames import materialise, sanitise_text, with_struct_fields
from cohortflow.workspace import ScratchScope

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
LONGEST_SUBWORD = 4
PASSAGE_CHARS = 120
BATCH_PASSAGES = 32
CALIBRATION_SHARE = 0.15
SCORING_BYTES = 1 << 19


def _hash_subwords(terms: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams starting at each character in strings of space-separated terms.

    Return the bucket ids, with one row per n-gram length, and the offsets that delimit the strings.
    Spaces mark term boundaries; bucket 0 is reserved for n-grams that would cross one.
    """
    code_points, offsets = text.to_code_points(text.add_affixes(terms, " ", " "))
    padded = np.concatenate(
        [code_points, np.full(LONGEST_SUBWORD, ord(" "), np.uint32)]
    )
    lookahead = np.lib.stride_tricks.sliding_window_view(padded, len(code_points))[
        :LONGEST_SUBWORD
    ]
    is_letter = lookahead != ord(" ")
    bucket_ids = np.zeros(lookahead.shape, np.uint32)
    hash_state = np.zeros(len(code_points), np.uint32)
    for end in range(LONGEST_SUBWORD):
        hash_state = (hash_state ^ lookahead[end]) * np.uint32(0x9E3779B1)
        hash_state ^= hash_state >> 15
        within_term = is_letter[1:end].all(axis=0) & is_letter[: end + 1].any(axis=0)
        bucket_ids[end] = (hash_state % (buckets - 1) + 1) * within_term
    return bucket_ids, offsets


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, softmax weights and calibration parameters.

    Mean pooling discards text length, so logits are scaled by ``sharpness * evidence ** growth``,
    where evidence increases with text length and saturates at the length of one passage.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    reject_below: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and evidence, embedding each distinct term only once."""
        terms, text_indices = text.split_words(text.normalize_terms(texts))
        terms = terms.dictionary_encode()
        bucket_ids, offsets = _hash_subwords(terms.dictionary, len(self.embeddings))
        char_embeddings = sum(self.embeddings.take(row, axis=0) for row in bucket_ids)
        term_embeddings = np.add.reduceat(
            char_embeddings, offsets[:-1], dtype=np.float64
        )
        ngrams_per_term = np.add.reduceat(
            np.count_nonzero(bucket_ids, axis=0), offsets[:-1]
        )
        term_ids = terms.indices.to_numpy()
        text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        embedding_sums = np.zeros((len(texts), self.embeddings.shape[1]))
        embedding_sums[text_indices[text_starts]] = np.add.reduceat(
            term_embeddings.take(term_ids, axis=0), text_starts
        )
        ngrams_per_text = np.bincount(
            text_indices, ngrams_per_term[term_ids], len(texts)
        )[:, None]
        evidence = np.minimum(ngrams_per_text / (LONGEST_SUBWORD * PASSAGE_CHARS), 1)
        return embedding_sums / np.maximum(ngrams_per_text, 1) @ self.output, evidence

    def log_probabilities(self, logits: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Return the calibrated log probability of each language."""
        return _log_softmax(logits * self.sharpness * evidence**self.growth)

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language, its probability and a rejection flag."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and has_letters.any():
            log_probs = self.log_probabilities(*self.logits(texts.filter(has_letters)))
            predictions[has_letters] = np.array(self.languages, object)[
                log_probs.argmax(axis=1)
            ]
            scores[has_letters] = np.exp(log_probs.max(axis=1))
        rejected = (scores == 0) | (scores < self.reject_below)
        return {"lang_pred": predictions, "score": scores, "rejected": rejected}


def _apply_gradient_step(
    model: LanguageModel, terms: pa.Array, labels: np.ndarray, rate: float
) -> None:
    """Apply one in-place gradient step on the summed cross-entropy of a mini-batch of passages."""
    bucket_ids, offsets = _hash_subwords(terms, len(model.embeddings))
    passage_indices = np.broadcast_to(
        offsets_to_parent_indices(offsets), bucket_ids.shape
    )[bucket_ids > 0]
    buckets = pa.array(bucket_ids[bucket_ids > 0]).dictionary_encode()
    active_ids = buckets.dictionary.to_numpy()
    flat_indices = passage_indices * len(active_ids) + buckets.indices.to_numpy()
    features = np.bincount(
        flat_indices, minlength=len(terms) * len(active_ids)
    ).reshape(len(terms), len(active_ids))
    features = (features / np.maximum(features.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )
    hidden = features @ model.embeddings[active_ids]
    error = np.exp(_log_softmax(hidden @ model.output))
    error[np.arange(len(labels)), labels] -= 1
    model.embeddings[active_ids] -= rate * features.T @ (error @ model.output.T)
    # Average this gradient: every passage updates the whole output layer but only a few embeddings.
    model.output[:] -= rate / len(labels) * hidden.T @ error


def _calibrate(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Scale logits to minimise log loss, then pick the lowest threshold that meets ``precision``."""
    logits_and_evidence = model.logits(passages)

    def log_likelihood(candidate: LanguageModel) -> float:
        return candidate.log_probabilities(*logits_and_evidence)[
            np.arange(len(labels)), labels
        ].sum()

    grid = product(np.geomspace(1 / 16, 16, 17), np.linspace(0, 1, 5))
    model = max(
        (replace(model, sharpness=s, growth=g) for s, g in grid), key=log_likelihood
    )
    log_probs = model.log_probabilities(*logits_and_evidence)
    order = np.argsort(-log_probs.max(axis=1))
    cumulative_correct = np.cumsum(log_probs.argmax(axis=1)[order] == labels[order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    )
    if len(valid_cutoffs) and valid_cutoffs[-1] == len(order) - 1:
        return model
    threshold = (
        np.exp(log_probs[order[valid_cutoffs[-1]]].max()) if len(valid_cutoffs) else 1.0
    )
    return replace(model, reject_below=float(threshold))


def _sample_passages(
    documents: DataFrame, max_documents: int, max_passages: int
) -> pa.Table:
    """Sample documents and then their distinct passages, balancing both samples by language."""
    labelled = documents.select("lang", sanitise_text().alias("text")).where(
        "lang IS NOT NULL"
    )
    language_counts = (
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    documents_per_language = max_documents / max(len(language_counts), 1)
    passage_pattern = rf"(?s).{{1,{PASSAGE_CHARS}}}(?:\s|$)|.{{{PASSAGE_CHARS}}}"
    passages = materialise(
        labelled.join(
            F.broadcast(documents.sparkSession.createDataFrame(language_counts)), "lang"
        )
        .where(
            uniform_draw("language sample", 0, "text") * F.col("count")
            < documents_per_language
        )
        .select(
            "lang",
            (uniform_draw("language calibration", 0, "text") < CALIBRATION_SHARE).alias(
                "spare"
            ),
            F.regexp_extract_all("text", F.lit(passage_pattern), 0).alias("passages"),
        )
        .select("lang", "spare", F.explode("passages").alias("passage"))
        .where(F.col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    # Sorting by a passage's approximate rank within its language interleaves the languages.
    approx_rank = uniform_draw("language passages", 0, "passage") * F.col("count")
    return (
        passages.join(F.broadcast(passages.groupBy("lang").count()), "lang")
        .orderBy(approx_rank, "lang", "spare")
        .limit(max_passages)
        .toArrow()
    )


def _split_passages(passages: list[str], rng: np.random.Generator) -> pa.Array:
    """Randomly split each passage in two so that training and calibration cover all text lengths."""
    parts = []
    for passage in passages:
        words = passage.split()
        split_index = int(len(words) ** rng.random())
        parts += [" ".join(words[:split_index]), " ".join(words[split_index:] or words)]
    return text.normalize_terms(pa.array(parts, pa.string()))


def fit_language_model(
    documents: DataFrame,
    *,
    max_documents: int = 4000,
    max_passages: int = 12_000,
    buckets: int = 1 << 17,
    dimensions: int = 16,
    epochs: int = 2,
    learning_rate: float = 4.0,
    precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Train by stochastic gradient descent on a bounded sample of ``text`` and ``lang``.

    The sample contains at most ``max_passages`` short passages from about ``max_documents``
    documents. Sampling is hash-based and therefore independent of partitioning. The rejection
    threshold is set so that accepted predictions reach ``precision`` on held-out passages. Rows
    with a null language or no letters are ignored; a model with no languages predicts ``und`` for
    every text.
    """
    with ScratchScope(documents.sparkSession):
        sample = _sample_passages(documents, max_documents, max_passages)
    rng = np.random.default_rng(seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    passages = _split_passages(sample["passage"].to_pylist(), rng)
    is_holdout = sample["spare"].to_numpy()
    # If a language has only held-out passages, use them for training instead of calibration.
    labels, is_holdout = labels.repeat(2), (
        is_holdout & np.isin(labels, labels[~is_holdout])
    ).repeat(2)

    output_weights = rng.normal(
        0, dimensions**-0.5, (dimensions, len(languages))
    ).astype(np.float32)
    model = LanguageModel(
        tuple(languages), np.zeros((buckets, dimensions), np.float32), output_weights
    )
    order = np.concatenate(
        [rng.permutation(np.flatnonzero(~is_holdout)) for _ in range(epochs)]
    )
    for start in range(0, len(order), BATCH_PASSAGES):
        batch = order[start : start + BATCH_PASSAGES]
        _apply_gradient_step(
            model,
            passages.take(batch),
            labels[batch],
            learning_rate * (1 - start / len(order)),
        )
    if not is_holdout.any():
        return model
    return _calibrate(model, passages.filter(is_holdout), labels[is_holdout], precision)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Rejected rows still report their most likely language. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. Ties go to the language that sorts first. Each row
    is scored independently on its full ``text``, without a shuffle, so duplicate rows get the same
    result and empty input gives empty output. The new columns replace existing columns of the same
    names.
    """
    schema = "lang_pred string, score double, rejected boolean"
    predictions = map_to_struct(
        model.predict, schema, sanitise_text(), piece_bytes=SCORING_BYTES
    )
    return with_struct_fields(documents, predictions)
