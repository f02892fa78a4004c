"""Pipeline that converts raw documents into token IDs for training.

Each stage takes the previous stage's output and a folder containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve the input columns, including extra
columns of any name; the last overwrites those that collide with its output columns. Nulls pass
through, null text is treated as empty, and empty input produces empty output. Every stage
processes whole documents, so task memory scales with the longest one.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import decontamination, pieces, simhash, substrings, toxicity
from cohortflow.llm.frames import materialise, use_small_batches
from cohortflow.llm.tables import load_corpus_table, get_sentencepiece_model_path
from cohortflow.sources.tables import repartition_small_scan
from cohortflow.workspace import ScratchScope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled examples in ``sf_dir``.

    As the first stage, it also reduces the session's Arrow batch size for all later stages.
    """
    use_small_batches(spark)
    examples = repartition_small_scan(load_corpus_table(spark, sf_dir, "documents"))
    model = toxicity.fit_toxicity_model(
        examples, load_corpus_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest ID."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def strip_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words and drop documents that this leaves empty."""
    return substrings.strip_repeats(docs, window=35)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item, even one partly removed by an earlier stage."""
    benchmark, original_docs = (
        load_corpus_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontamination.drop_contaminated(docs, benchmark, earlier=original_docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the decoding check ``round_trip``."""
    model = pieces.load_piece_model(spark, get_sentencepiece_model_path())
    return pieces.encode_pieces(docs, model, verify=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", strip_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor reruns
    at most part of one stage. A stage's scratch input is deleted as soon as its output is written.
    """
    docs = repartition_small_scan(load_corpus_table(spark, sf_dir, "documents"))
    with ScratchScope(spark) as scratch:
        for _, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir))
            scratch.free_all_but(docs)
        return scratch.keep(docs)
