"""Diagnosis root codes, code maps and encoded visit sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.codes import icd9_root
from cohortflow.functions.vectors import dense_multi_hot
from cohortflow.jobs import sequences
from cohortflow.operators import visits
from cohortflow.sources.tables import (
    load_stays,
    load_table,
    repartition_small_scan,
    write_folder,
)
from cohortflow.workspace import materialize, get_run_folder


def _load_stays_with_codemap(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *load_stays(spark, data_dir), load_table(spark, data_dir, "icd_code_map")


def _load_numbered_stays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        number_visits(spark, data_dir),
        *_load_stays_with_codemap(spark, data_dir)[1:],
    )


def icd9_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up diagnosis codes to their ICD-9 roots, with row counts per code and per root."""
    return visits.rollup_counts(load_table(spark, data_dir, "diagnoses_icd"))


def build_codemap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    roll_up: visits.RollUp = icd9_root,
) -> DataFrame:
    """Index the training split's root codes by first appearance, then save and reload the map."""
    output = output or get_run_folder(spark, "codemap")
    train_df = load_table(spark, data_dir, "diagnoses_icd").where(
        "data_split = 'train'"
    )
    codemap = visits.build_codemap(train_df, roll_up)
    sequences.save_codemap(codemap, output)
    return spark.read.schema(codemap.schema).parquet(output)


def number_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each subject's admissions in chronological order."""
    admissions = load_table(spark, data_dir, "admissions").drop("admission_type")
    return visits.add_visit_number(admissions).drop("admittime")


def encode_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's visit number and its diagnoses encoded with the code map."""
    return visits.encode_visits(*_load_numbered_stays(spark, data_dir)).select(
        "hadm_id", "subject_id", "data_split", "visit_no", "codes", "dropped"
    )


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subject's chronological visit sequence, encoded with the supplied code map."""
    return visits.visit_sequences(
        visits.encode_visits(*_load_numbered_stays(spark, data_dir))
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admitted subject's mortality label, or null if it is missing."""
    subjects = (
        load_table(spark, data_dir, "admissions").select(visits.SUBJECT_KEYS).distinct()
    )
    return visits.attach_labels(
        subjects, load_table(spark, data_dir, "subject_outcomes")
    )


def persist_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload labelled sequences encoded with a code map fitted on the training split."""
    return sequences.sequence_dataset(
        spark, data_dir, output or get_run_folder(spark, "sequences")
    )


def feature_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input dimension, with sequence lengths and unknown code counts per split."""
    admissions, diagnoses = load_stays(spark, data_dir)
    codemap = visits.build_codemap(diagnoses.where("data_split = 'train'"))
    return visits.feature_dimension(admissions, diagnoses, codemap)


def multi_hot_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each visit's nonzero multi-hot indices and write the dense vectors to Parquet."""
    admissions, diagnoses, codemap = _load_stays_with_codemap(spark, data_dir)
    width = visits.codemap_width(codemap)
    sparse_df = materialize(
        visits.multi_hot_visits(admissions, diagnoses, codemap).selectExpr(
            "hadm_id", "subject_id", f"{width} AS width", "hot_idxs"
        )
    )
    vector = dense_multi_hot(F.col("hot_idxs"), width).alias("vector")
    dense_df = repartition_small_scan(sparse_df).select("hadm_id", "subject_id", vector)
    write_folder(dense_df, output or get_run_folder(spark, "multi_hot_visits"))
    return sparse_df


def pad_visit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build batches of 32 visit sequences, each sorted longest first and padded to equal length."""
    encoded = visits.multi_hot_visits(*_load_numbered_stays(spark, data_dir))
    return visits.pad_visit_batches(encoded).selectExpr(
        *visits.SUBJECT_KEYS,
        "batch_id",
        "batch_pos",
        "int(visit_count) AS visit_count",
        "padded",
    )
