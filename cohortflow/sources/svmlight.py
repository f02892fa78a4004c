"""Read and write SVMLight text: ``[patient_id] label idx:value idx:value ...``.

Spark's ``libsvm`` source cannot read these files: it rejects index 0, shifts the other indices,
and fails on the first unsorted or malformed line.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.barriers import optimization_barrier
from cohortflow.functions.numbers import NUMBER_PATTERN
from cohortflow.functions.vectors import format_svmlight
from cohortflow.operators.ordering import add_file_order_row_number
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.screening import ValidationResult
from cohortflow.sources.tables import write_folder
from cohortflow.workspace import cached, materialize, run_concurrently

log = logging.getLogger(__name__)

# Possessive quantifiers keep Java's regex engine from recursing once per pair on long lines.
_LABEL = rf"\A\s*+({NUMBER_PATTERN})(?!\S)"
_PAIRS = rf"\A\s*+\S++(?:\s++0*\d{{1,18}}+:{NUMBER_PATTERN})*+\s*+\z"

_TOKENS = rf"""
    inline(array(struct(
        try_cast(regexp_extract(line_text, r'{_LABEL}') AS double) AS _label,
        line_text RLIKE r'{_PAIRS}' AS _paired,
        try_cast(regexp_extract_all(line_text, r'\s(\d++):') AS array<bigint>) AS _idxs,
        try_cast(regexp_extract_all(line_text, r':(\S++)') AS array<double>) AS _vals)))"""


def _canonicalize_features(tokens: DataFrame) -> DataFrame:
    """Add sorted, deduplicated ``idxs`` and summed ``vals``. Canonical rows skip aggregation."""
    sorted_pairs = "if(idxs = _idxs, NULL, sort_array(arrays_zip(_idxs, _vals)))"
    group_offsets = """
        filter(sequence(0, size(_pairs)),
               n -> NOT get(_pairs, n - 1)._idxs <=> get(_pairs, n)._idxs)"""
    group_sums = """
        transform(idxs, (idx, n) -> aggregate(
            slice(_pairs, _ends[n] + 1, _ends[n + 1] - _ends[n]),
            0D, (total, pair) -> total + pair._vals))"""
    return (
        tokens.withColumn(
            "idxs", optimization_barrier(F.expr("array_distinct(sort_array(_idxs))"))
        )
        .withColumn("_pairs", F.expr(sorted_pairs))
        .withColumn("_ends", F.expr(f"if(_pairs IS NULL, NULL, {group_offsets})"))
        .withColumn("vals", F.expr(f"if(_pairs IS NULL, _vals, {group_sums})"))
    )


def parse_svmlight(
    lines: DataFrame, num_features: int = FEATURE_WIDTH
) -> ValidationResult:
    """Parse ``line_text`` into ``label``, sorted distinct ``idxs`` and their ``vals``.

    Values for duplicate indices are summed, and a label-only line yields a sample with no features.
    Other columns are passed through. Supports both batch and streaming DataFrames.
    """
    reason = F.expr(f"""
        CASE WHEN (_label IN (0, 1)) IS NOT TRUE THEN 'bad_label'
             WHEN NOT _paired THEN 'bad_pair'
             WHEN array_max(_idxs) >= {num_features} THEN 'bad_index'
             WHEN greatest(array_max(_vals), -array_min(_vals)) = double('inf') THEN 'bad_value'
        END""")
    validated_df = lines.selectExpr("*", _TOKENS).withColumn("reason", reason)
    passthrough_cols = [column for column in lines.columns if column != "line_text"]
    return ValidationResult(
        accepted=_canonicalize_features(
            validated_df.where("reason IS NULL")
        ).selectExpr(*passthrough_cols, "int(_label) AS label", "idxs", "vals"),
        rejected=validated_df.where("reason IS NOT NULL").select(
            *lines.columns, "reason"
        ),
    )


def extract_patient_ids(text_df: DataFrame) -> DataFrame:
    """Split the ``value`` column of a text DataFrame into ``patient_id`` and ``line_text``.

    Lines without a leading ID are kept intact and prefixed with ``?``, so they fail validation
    instead of being parsed as samples without an ID.
    """
    return text_df.selectExpr(
        r"try_cast(regexp_extract(value, r'\A\s*+(-?\d++)(?!\S)') AS bigint) AS patient_id",
        "* EXCEPT (value)",
        r"""if(patient_id IS NULL, concat('? ', value),
               regexp_replace(value, r'\A\s*+\S++\s?', '')) AS line_text""",
    )


def extract_split_lines(text_df: DataFrame) -> DataFrame:
    """Extract ``patient_id, data_split, line_text`` from a batch or streaming text DataFrame.

    The split comes from the file's parent folder name, such as ``train`` or ``data_split=train``.
    """
    # Decode twice: file paths are URL-encoded, and Spark also escapes partition values.
    folder_sql = "regexp_extract(_metadata.file_path, '(?:data_split=)?([^/]*)/[^/]*$')"
    split_sql = (
        f"url_decode(url_decode(replace({folder_sql}, '+', '%252B'))) AS data_split"
    )
    return extract_patient_ids(text_df.selectExpr("value", split_sql))


def read_split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read unparsed lines with leading IDs from a folder with one subfolder per split."""
    return extract_split_lines(spark.read.text(folder, recursiveFileLookup=True))


def _read_lines(spark: SparkSession, path: str, with_ids: bool) -> DataFrame:
    text_df = spark.read.text(path)
    if with_ids:
        return extract_patient_ids(text_df)
    return add_file_order_row_number(text_df, "patient_id").withColumnRenamed(
        "value", "line_text"
    )


def read_svmlight(
    spark: SparkSession,
    path: str,
    *,
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> ValidationResult:
    """Read SVMLight files. Without leading IDs, ``patient_id`` is the row number in file order."""
    return parse_svmlight(_read_lines(spark, path, with_ids), num_features)


def load_samples(
    spark: SparkSession, path: str, with_ids: bool, num_features: int
) -> DataFrame:
    """Parse and materialize samples for reuse. Log the malformed line count from the same pass."""
    total = Observation()
    valid = Observation()
    count = F.expr("count(*) AS lines")
    parsed = parse_svmlight(
        _read_lines(spark, path, with_ids).observe(total, count), num_features
    )
    samples = materialize(parsed.accepted.observe(valid, count))
    skipped = total.get["lines"] - valid.get["lines"]
    log.log(
        logging.WARNING if skipped else logging.INFO,
        "skipped %d lines of %s",
        skipped,
        path,
    )
    return samples


def to_lines(samples: DataFrame) -> DataFrame:
    """Serialize each sample to its canonical ``line_text`` and drop ``idxs`` and ``vals``."""
    return samples.withColumn("line_text", format_svmlight()).drop("idxs", "vals")


def _write_lines(
    ordered: DataFrame, path: str, with_ids: bool, by: Sequence[str] = ()
) -> None:
    line_sql = "concat_ws(' ', patient_id, line_text)" if with_ids else "line_text"
    write_folder(ordered.selectExpr(*by, line_sql), path, "text", by=by)


def write_svmlight(
    lines: DataFrame, path: str, *, with_ids: bool = False, by: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with SVMLight files, partitioned by the ``by`` columns.

    Within each folder, rows are sorted by ``patient_id`` when files are read in name order.
    """
    _write_lines(lines.orderBy(*by, "patient_id"), path, with_ids, by)


class SampleFolder(NamedTuple):
    """An output folder for samples, optionally restricted to one ``data_split``."""

    path: str
    with_ids: bool = False
    data_split: str | None = None


def write_sample_folders(lines: DataFrame, folders: Sequence[SampleFolder]) -> None:
    """Sort the lines by ``patient_id`` once, then overwrite the output folders concurrently."""
    with cached(lines.orderBy("patient_id")) as sorted_df:

        def write_split(path: str, with_ids: bool, split: str | None) -> None:
            split_df = (
                sorted_df
                if split is None
                else sorted_df.where(F.col("data_split") == split)
            )
            _write_lines(split_df, path, with_ids)

        run_concurrently(
            lines.sparkSession, [partial(write_split, *folder) for folder in folders]
        )


def write_both_forms(lines: DataFrame, plain_path: str, path_with_ids: str) -> None:
    """Write the samples both with and without patient IDs, in the same row order."""
    folders = [SampleFolder(plain_path), SampleFolder(path_with_ids, with_ids=True)]
    write_sample_folders(lines, folders)
