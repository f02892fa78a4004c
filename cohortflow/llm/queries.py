"""Queries that run each corpus operator with its production settings on a directory of tables.

Queries that train a model hold out some documents by a checksum of the id, so their output also
shows how the model performs on unseen text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    context_tree,
    decontamination,
    embeddings,
    language,
    neighbours,
    pieces,
    quality,
    simhash,
    substrings,
    toxicity,
    unigram,
    warc,
)
from cohortflow.llm.frames import normalise_whitespace, join_on_text_digest
from cohortflow.llm.tables import load_corpus_table, get_sentencepiece_model_path
from cohortflow.sources.tables import repartition_small_scan
from cohortflow.workspace import create_scratch_folder


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(load_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, holding out a third of the labels."""
    documents = _load_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = load_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = quality.score_quality(
        documents, quality.fit_quality_model(documents, labels)
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "log_odds"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence score, using a one-quarter holdout."""
    documents = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language.fit_language_model(documents.where(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return context-tree and unigram log10 probabilities per document, with a seventh held out."""
    documents = _load_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    unigram_model = unigram.fit_unigram_model(documents.where(~held_out))
    tree = context_tree.fit_context_tree(documents.where(~held_out))
    scores_by_digest = unigram.unigram_scores(documents, unigram_model).join(
        context_tree.code_lengths(documents, tree, unseen=documents.where(held_out)),
        "digest",
    )
    return join_on_text_digest(documents, scores_by_digest).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = pieces.load_piece_model(spark, model_path or get_sentencepiece_model_path())
    encoded = pieces.encode_pieces(_load_documents(spark, data_dir), model, verify=True)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and evidence, holding out a fifth of labels."""
    documents = _load_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    labels = load_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms", "evidence"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by SimHash of three-word shingles, within a Hamming distance of 3."""
    documents = _load_documents(spark, data_dir)
    return simhash.group_near_duplicates(documents, shingle_words=3, max_distance=3)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine >= 0.95, component id and representative flag."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    grouped = embeddings.group_similar_embeddings(vectors, threshold=0.95)
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, find documents containing at least 80% of its five-word shingles."""
    return decontamination.find_leaks(
        load_corpus_table(spark, data_dir, "documents"),
        load_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 35-word passages and hash the remaining text."""
    annotated = substrings.annotate_repeats(_load_documents(spark, data_dir), window=35)
    text_digest = F.sha2(normalise_whitespace(F.col("kept_text")), 256)
    return annotated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive and read back each page's record."""
    folder = create_scratch_folder(spark)
    warc.write_archive(load_corpus_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and find the ten nearest neighbours of those with ids divisible by 100."""
    vectors = load_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(index, vectors.where("vec_id % 100 = 0"), k=10)
