"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

Every word in the labelled examples is a feature, so every text is searched. A few words can make a
long document toxic, but plain cosine similarity would mostly measure its topic. Term weights are
therefore boosted by an *emphasis* factor that grows with the term's association with the toxic
label. Prefix stems such as ``idio*`` are extra features that pool evidence across rare word forms.
Keeping ordinary words stops a long text with one toxic term from resembling a string of insults.

The nearest examples cast a distance-weighted vote, which is converted to a probability by Platt
scaling fitted on held-out examples.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.barriers import optimization_barrier
from cohortflow.functions.draws import uniform_draw
from cohortflow.llm import frames, near_copies, text
from cohortflow.llm.batches import (
    Columns,
    as_lists,
    flat_map_rows,
    release_unused_memory,
    lengths_to_offsets,
    offsets_to_parent_indices,
    map_to_struct,
)
from cohortflow.llm.block_max import NO_ROW, BlockMaxIndex, SparseVectors
from cohortflow.operators.joins import lookup_join
from cohortflow.workspace import ScratchScope

STEM_LETTERS = (4, 5, 6)
STEM_MARKER = "*"
# The whole model is sent to every task, so models that exceed these limits are rejected.
MAX_TERMS = 2_000_000
MAX_VOCABULARY_BYTES = 1 << 27
MAX_POSTINGS = 20_000_000
CALIBRATION_FRACTION = 0.2
INDICATIVE_TERM_THRESHOLD = 0.25
# Votes are smoothed with a base-rate prior, weighted like one example at this similarity.
PRIOR_SIMILARITY = 0.5
DISTANCE_FLOOR = 0.05
TERM_BATCH_BYTES = 1 << 20
SCORING_BATCH_BYTES = 1 << 19
SCORES_SCHEMA = (
    "score double, predicted int, terms array<string>, "
    "evidence array<struct<example_id: long, label: int, similarity: double>>"
)


def _with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length, null where a word is too short."""
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words]
    for stem_length in STEM_LETTERS:
        stems = text.add_affixes(
            pc.utf8_slice_codeunits(words, 0, stem_length), "", STEM_MARKER
        )
        terms.append(pc.if_else(lengths >= stem_length, stems, None))
    return pa.concat_arrays(terms)


def _reshape_by_word(term_ids: pa.Array) -> np.ndarray:
    """Reshape term ids in :func:`_with_stems` order to one row per word, with -1 for nulls."""
    return term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LETTERS), -1).T


def _count_pairs(
    text_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return term frequencies as (text index, term id, count) arrays, ignoring negative ids."""
    pairs = (text_indices[:, None] << 32 | term_ids)[term_ids >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class Vocabulary:
    """Term-to-id mapping. Word lookups binary-search sorted hashes to avoid per-task hash tables."""

    def __init__(self, terms: pa.Array):
        self.terms = terms
        hashes = text.Words.of(terms).hashes()
        self._by_hash = np.argsort(hashes)
        self._hashes = hashes[self._by_hash]
        self._stems = pc.indices_nonzero(pc.ends_with(terms, STEM_MARKER)).cast(
            pa.int64()
        )

    def __len__(self) -> int:
        return len(self.terms)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return one row per word with the term ids of the word and its stems, -1 if missing."""
        stem_indices = pc.index_in(
            _with_stems(words), value_set=self.terms.take(self._stems)
        )
        term_ids = _reshape_by_word(self._stems.take(stem_indices)).copy()
        if len(self):
            positions = np.searchsorted(self._hashes, text.Words.of(words).hashes())
            candidate_ids = self._by_hash[positions % len(self)]
            is_match = pc.equal(self.terms.take(candidate_ids), words).to_numpy(
                zero_copy_only=False
            )
            term_ids[is_match, 0] = candidate_ids[is_match]
        return term_ids


def _count_terms(texts: pa.Array, vocabulary: Vocabulary) -> SparseVectors:
    """Count the in-vocabulary words and stems of each text."""
    words, text_indices = text.split_words(text.normalize_terms(texts))
    words = words.dictionary_encode()
    ids_by_word = vocabulary.numbers(words.dictionary)
    text_indices, term_ids, counts = _count_pairs(
        text_indices, ids_by_word[words.indices.to_numpy()]
    )
    return SparseVectors(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        term_ids,
        counts,
    )


class _TfIdfWeighter:
    """Multiplies sublinear TF (``1 + ln count``) by the term weight and L2-normalises each row."""

    def __init__(self, counts: SparseVectors, term_weights: np.ndarray):
        self._term_weights = term_weights
        squared_norms = np.zeros(len(counts))
        for rows, chunk in counts.pieces():
            weights = self._unscaled(chunk.terms, chunk.weights)
            squared_norms[rows] = np.bincount(
                offsets_to_parent_indices(chunk.offsets), weights**2, len(chunk)
            )
        self._lengths = np.sqrt(np.where(squared_norms > 0, squared_norms, 1))

    def _unscaled(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (1 + np.log(counts, dtype=np.float64)) * self._term_weights[terms]

    def __call__(
        self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return self._unscaled(terms, counts) / self._lengths[rows]


def _apply_tf_idf(counts: SparseVectors, term_weights: np.ndarray) -> SparseVectors:
    weighter = _TfIdfWeighter(counts, term_weights)
    return replace(
        counts,
        weights=weighter(
            offsets_to_parent_indices(counts.offsets), counts.terms, counts.weights
        ),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, indexed examples and calibration parameters.

    A term's weight is its IDF times its emphasis. ``telling`` flags the terms indicative of
    toxicity, whose emphasis is well above 1.
    """

    vocabulary: Vocabulary
    term_weights: np.ndarray
    telling: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 1.0
    intercept: float = 0.0

    def vote(self, rows: np.ndarray, similarity: np.ndarray) -> np.ndarray:
        """Return the log odds of the distance-weighted vote of each query's neighbours."""

        def compute_weight(cosine):
            return cosine**2 / (1 - cosine + DISTANCE_FLOOR)

        base_rate = (self.labels.sum() + 0.5) / (len(self.labels) + 2)
        is_toxic = np.append(self.labels, 0)[rows]
        prior_weight = compute_weight(PRIOR_SIMILARITY)
        weights = compute_weight(similarity)
        toxic_votes = (weights * is_toxic).sum(axis=1) + prior_weight * base_rate
        clean_votes = (weights * (1 - is_toxic)).sum(axis=1) + prior_weight * (
            1 - base_rate
        )
        return np.log(toxic_votes / clean_votes)

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's score, prediction, indicative terms and nearest examples."""
        vectors = _apply_tf_idf(_count_terms(texts, self.vocabulary), self.term_weights)
        rows, similarity = self.index.search(vectors, self.neighbours)
        scores = _sigmoid(self.slope * self.vote(rows, similarity) + self.intercept)
        is_match = rows != NO_ROW
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[rows[is_match]],
                self.labels[rows[is_match]],
                similarity[is_match],
            ],
            ["example_id", "label", "similarity"],
        )
        is_indicative = self.telling[vectors.terms]
        terms = self.vocabulary.terms.take(vectors.terms[is_indicative])
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(int),
            "terms": as_lists(
                lengths_to_offsets(is_indicative)[vectors.offsets], terms
            ),
            "evidence": as_lists(lengths_to_offsets(is_match.sum(axis=1)), evidence),
        }


def _fit_platt_scaling(log_odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, regularised towards the identity mapping."""
    features = np.column_stack([log_odds, np.ones(len(log_odds))])
    identity = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian so that Newton steps never overshoot.
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(2))
    params = identity
    for _ in range(1000):
        gradient = (
            features.T @ (_sigmoid(features @ params) - labels) + params - identity
        )
        params = params - inverse_hessian @ gradient
    return float(params[0]), float(params[1])


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts by hash, keeping one example per near-duplicate group and label.

    Otherwise duplicates would dominate the sample and make their ordinary words look toxic.
    """
    texts = documents.select("doc_id", frames.sanitise_text().alias("text"))
    # The same id can appear with different texts, so the example key includes the digest.
    example_key = F.struct("doc_id", frames.text_digest(), "label")
    labelled = lookup_join(texts, frames.materialise(labels), "doc_id")
    sampled_keys = (
        near_copies.find_group_representatives(labelled, example_key, F.col("label"))
        .select("first.*")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "digest")
        .limit(max_examples)
    )
    return frames.materialise(
        texts.join(F.broadcast(sampled_keys), "doc_id")
        .withColumn("own", optimization_barrier(frames.text_digest()))
        .where("own = digest")
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "spare",
            uniform_draw("toxicity calibration", 0, "text") < CALIBRATION_FRACTION,
        )
    )


def _count_documents_by_term(texts: pa.Array, labels: pa.Array) -> Columns:
    words, text_indices = text.split_words(text.normalize_terms(texts))
    words = words.dictionary_encode()
    terms = _with_stems(words.dictionary).dictionary_encode()
    text_indices, term_ids, _ = _count_pairs(
        text_indices, _reshape_by_word(terms.indices)[words.indices.to_numpy()]
    )
    counts = np.bincount(
        2 * term_ids + labels.to_numpy()[text_indices], None, 2 * len(terms.dictionary)
    )
    return {"term": terms.dictionary, "clean": counts[::2], "toxic": counts[1::2]}


def _prune_redundant_stems(evidence: dict[str, float]) -> set[str]:
    """Return the terms to keep, dropping stems that score no higher than a longer term they match."""
    redundant_stems = {
        stem
        for term, score in evidence.items()
        for stem in (term[:stem_length] + STEM_MARKER for stem_length in STEM_LETTERS)
        if stem != term and evidence.get(stem, 0) <= score
    }
    return evidence.keys() - redundant_stems


def _g_statistic(
    toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return each term's G statistic, or 0 if it is not positively associated with toxicity."""

    def log_likelihood(positives, negatives):
        n_log_n = [
            n * np.log(np.maximum(n, 1))
            for n in (positives, negatives, positives + negatives)
        ]
        return n_log_n[0] + n_log_n[1] - n_log_n[2]

    alternative_ll = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    return (
        2
        * (alternative_ll - log_likelihood(n_toxic, n_clean))
        * (toxic * n_clean > clean * n_toxic)
    )


def _build_vocabulary(examples: DataFrame, min_stem_evidence: float) -> Vocabulary:
    """Build a vocabulary of every word in the examples, plus significant, non-redundant stems."""
    schema = "term string, clean long, toxic long"
    doc_freqs = frames.materialise(
        flat_map_rows(
            examples.select("text", "label"),
            _count_documents_by_term,
            schema,
            TERM_BATCH_BYTES,
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("is_word", ~F.col("term").endswith(STEM_MARKER))
        .where("is_word OR toxic > 1")
    )
    n_terms, n_bytes = doc_freqs.selectExpr(
        "count(*)", "sum(octet_length(term))"
    ).first()
    if n_terms > MAX_TERMS or (n_bytes or 0) > MAX_VOCABULARY_BYTES:
        raise ValueError("the vocabulary is too large to ship; lower max_examples")
    terms, toxic, clean, is_word = doc_freqs.toArrow().sort_by("term").columns
    class_counts = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    evidence = _g_statistic(toxic.to_numpy(), clean.to_numpy(), *class_counts)
    significant = np.flatnonzero(evidence >= min_stem_evidence)
    selected_terms = _prune_redundant_stems(
        dict(zip(terms.take(significant).to_pylist(), evidence[significant]))
    )
    keep_mask = pc.or_(is_word, pc.is_in(terms, pa.array(selected_terms, terms.type)))
    return Vocabulary(terms.filter(keep_mask).combine_chunks())


def _score_term_toxicity(
    counts: SparseVectors, labels: np.ndarray, n_terms: int, midpoint: float
) -> tuple[np.ndarray, np.ndarray]:
    """Score each term from 0 to 1 using its G statistic and its precision for the toxic label.

    Also return a mask of the terms that occur in these examples.
    """
    doc_freqs = counts.rows_by_term(n_terms)
    toxic_doc_freqs = counts.where(labels == 1).rows_by_term(n_terms)
    toxicity = np.zeros(n_terms)
    in_toxic = toxic_doc_freqs > 0
    toxic = toxic_doc_freqs[in_toxic]
    total = doc_freqs[in_toxic]
    evidence = _g_statistic(
        toxic, total - toxic, labels.sum(), len(labels) - labels.sum()
    )
    confidence = evidence**4 / (evidence**4 + midpoint**4)
    toxicity[in_toxic] = confidence * (toxic / total) ** 2
    return toxicity, doc_freqs > 0


def _compute_idf(documents: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return the smoothed IDF of each term over all documents, labelled or not."""

    def count_batch(texts: pa.Array) -> Columns:
        term_ids, counts = np.unique(
            _count_terms(texts, vocabulary).terms, return_counts=True
        )
        return {
            "term": np.append(term_ids, len(vocabulary)),
            "texts": np.append(counts, len(texts)),
        }

    texts = documents.select(frames.sanitise_text())
    partial_counts = flat_map_rows(
        texts, count_batch, "term int, texts long", TERM_BATCH_BYTES
    )
    term_ids, doc_freqs = partial_counts.groupBy("term").sum("texts").toArrow().columns
    totals = np.bincount(term_ids.to_numpy(), doc_freqs.to_numpy(), len(vocabulary) + 1)
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _term_counts_as_lists(texts: pa.Array, vocabulary: Vocabulary) -> Columns:
    counts = _count_terms(texts, vocabulary)
    to_lists = partial(as_lists, counts.offsets)
    return {"terms": to_lists(counts.terms), "counts": to_lists(counts.weights)}


def _collect_examples(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[pa.Table, SparseVectors]:
    count_batch = partial(_term_counts_as_lists, vocabulary=vocabulary)
    counts_col = map_to_struct(
        count_batch, "terms array<int>, counts array<int>", F.col("text")
    )
    vectorised = frames.materialise(
        frames.with_struct_fields(examples, counts_col).drop("text")
    )
    if (vectorised.agg(F.sum(F.size("terms"))).first()[0] or 0) > MAX_POSTINGS:
        raise ValueError("the index is too large to ship; lower max_examples")
    table = vectorised.toArrow().sort_by("doc_id")
    offsets = lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    term_ids, counts = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts")
    )
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return table.drop_columns(["terms", "counts"]), SparseVectors(
        offsets, term_ids, downcast_counts
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 8000,
    emphasis: float = 12.0,
    evidence_midpoint: float = 16.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    Before sampling, exact and near duplicates with the same label are deduplicated, keeping the
    lowest id. Search time per text is roughly linear in the number of examples.

    The vocabulary includes every word in the examples; ``ValueError`` is raised if the model is too
    large to send to tasks. A term found only in toxic examples is weighted up to ``1 + emphasis``
    times its IDF, and gets half of that boost at a G statistic of ``evidence_midpoint``. Document
    frequencies are computed over all ``documents``. Null ids, null labels and conflicting labels
    are ignored. A model with no examples scores every text 0.25.
    """
    with ScratchScope(documents.sparkSession):
        examples = _sample_examples(
            documents, frames.clean_labels(labels, label), max_examples
        )
        vocabulary = _build_vocabulary(examples, evidence_midpoint / 2)
        release_unused_memory()
        metadata, counts = _collect_examples(examples, vocabulary)
        release_unused_memory()
    idf = _compute_idf(documents, vocabulary)
    doc_ids, targets, is_holdout = (
        metadata[name].to_numpy() for name in ("doc_id", "label", "spare")
    )

    def build_model(
        train_counts: SparseVectors, rows: np.ndarray | slice
    ) -> ToxicityModel:
        toxicity, is_seen = _score_term_toxicity(
            train_counts, targets[rows], len(idf), evidence_midpoint
        )
        weights = is_seen * idf * (1 + emphasis * toxicity)
        is_indicative = toxicity >= INDICATIVE_TERM_THRESHOLD
        release_unused_memory()
        index = BlockMaxIndex(
            train_counts, len(idf), _TfIdfWeighter(train_counts, weights)
        )
        release_unused_memory()
        ids_and_labels = doc_ids[rows], targets[rows]
        return ToxicityModel(
            vocabulary, weights, is_indicative, index, *ids_and_labels, neighbours
        )

    def predict_holdout_log_odds() -> np.ndarray:
        model = build_model(counts.where(~is_holdout), ~is_holdout)
        holdout_vectors = _apply_tf_idf(counts.where(is_holdout), model.term_weights)
        return model.vote(*model.index.search(holdout_vectors, neighbours))

    slope, intercept = _fit_platt_scaling(
        predict_holdout_log_odds(), targets[is_holdout]
    )
    return replace(build_model(counts, slice(None)), slope=slope, intercept=intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted``, ``terms`` (those indicative of toxicity) and ``evidence``.

    ``evidence`` lists the nearest examples, with ties broken by id. It is empty only for a text
    that shares no term with any example, such as a null or empty one, which scores the calibrated
    base rate. Each row is scored independently on its full ``text``, with no truncation or shuffle,
    so duplicate rows get the same score and empty input gives empty output. Existing columns with
    the same names are overwritten.
    """
    scores = map_to_struct(
        model.score,
        SCORES_SCHEMA,
        frames.sanitise_text(),
        piece_bytes=SCORING_BATCH_BYTES,
    )
    release_unused_memory()
    return frames.with_struct_fields(documents, scores)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(
        frames.add_working_columns(documents, text=F.col("text")), model
    )
    return frames.restore_columns(scored.where(F.col("score") < threshold), documents)
