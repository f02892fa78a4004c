"""Read CSV extracts and write delimited output.

Readers and writers share one dialect, in which text survives a round trip: quotes are doubled,
whitespace is preserved, an empty field is null and ``""`` is an empty string.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.operators.ordering import add_file_order_row_number, sort_rows
from cohortflow.sources import files
from cohortflow.sources.tables import write_folder
from cohortflow.workspace import materialize, run_concurrently

# Warehouse exports write null as \N. Setting nullValue also stops Spark reading "" as null.
CSV_READ_OPTIONS = {"escape": '"', "nullValue": r"\N"}
_CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Approximate row count at which text output becomes worth compressing.
GZIP_FROM_ROWS = 1_000_000
# Gzip is not splittable, so cap the rows per file. Higher levels are slower and save little space.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "250000",
}

# Lowercase markers that common tools write for a missing number.
_MISSING_VALUES = ("", "na", "n/a", "none", "null")

# The files of one split of visit data, and the columns read from each.
VISIT_FILES = {
    "ADMISSIONS.csv": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
    },
    "DIAGNOSES_ICD.csv": {
        "row_id": "bigint",
        "hadm_id": "bigint",
        "icd9_code": "string",
    },
    "MORTALITY.csv": {"row_id": "bigint", "subject_id": "bigint", "mortality": "int"},
}


class VisitTables(NamedTuple):
    """Admissions, diagnoses and subject outcomes, each with a ``data_split`` column."""

    admissions: DataFrame
    diagnoses: DataFrame
    outcomes: DataFrame


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    header: bool = False,
    sep: str = ",",
    strict: bool = True,
) -> DataFrame:
    """Read delimited files by column position. Malformed fields fail if strict, else are null."""
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.csv(
        path, schema, sep=sep, header=header, mode=mode, **CSV_READ_OPTIONS
    )


def read_events(
    spark: SparkSession, path: str, *, header: bool = False, strict: bool = True
) -> DataFrame:
    """Scan ``patient_id,event_id,event_description,timestamp,value`` files.

    The value is cast from text, because the CSV reader knows only one spelling each of NaN and
    infinity, and other tools write ``nan``, ``inf`` or ``NA``.
    """
    raw_schema = schemas.EVENTS.replace("event_value double", "event_value string")
    on_invalid = "raise_error('not a number: ' || event_value)" if strict else "NULL"
    value_expr = f"""coalesce(try_cast(event_value AS double),
                         if(lower(event_value) NOT IN {_MISSING_VALUES}, {on_invalid}, NULL))"""
    raw_df = read_delimited(spark, path, raw_schema, header=header, strict=strict)
    return raw_df.withColumn("event_value", F.expr(value_expr))


def read_mortality(
    spark: SparkSession, path: str, *, header: bool = False, strict: bool = True
) -> DataFrame:
    """Scan ``patient_id,timestamp,label`` files."""
    return read_delimited(spark, path, schemas.DEATHS, header=header, strict=strict)


def read_feature_map(spark: SparkSession, path: str) -> DataFrame:
    """Scan ``idx,event_id`` files with a header."""
    return read_delimited(spark, path, schemas.FEATURE_MAP, header=True)


def _build_cast_expr(column: str, kind: str) -> str:
    expr = (
        column if kind == "string" else f"CAST(nullif(string({column}), '') AS {kind})"
    )
    return f"{expr} AS {column}"


def _read_visit_file(
    spark: SparkSession, folder: str, split: str, name: str
) -> DataFrame:
    path = f"{folder}/{split}/{name}"
    columns = VISIT_FILES[name]
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, **CSV_READ_OPTIONS)
    if "row_id" in columns and "row_id" not in map(str.lower, raw_df.columns):
        raw_df = add_file_order_row_number(raw_df, "row_id")
    return raw_df.selectExpr(*starmap(_build_cast_expr, columns.items())).withColumn(
        "data_split", F.lit(split)
    )


def _read_visit_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[DataFrame]:
    splits = [
        split
        for split in files.list_names(spark, folder)
        if any(files.exists(spark, f"{folder}/{split}/{name}") for name in VISIT_FILES)
    ]
    if not splits:
        raise FileNotFoundError(
            f"no subfolder of {folder} holds {', '.join(VISIT_FILES)}"
        )

    def read_all_splits(name: str) -> DataFrame:
        split_dfs = [_read_visit_file(spark, folder, split, name) for split in splits]
        return reduce(DataFrame.unionByName, split_dfs)

    return run_concurrently(spark, [partial(read_all_splits, name) for name in names])


def read_visit_tables(spark: SparkSession, folder: str) -> VisitTables:
    """Read the three visit files from each split's subfolder, such as ``train``, by column name.

    Extra columns are ignored and codes remain strings. If a file has no ``ROW_ID``, its rows are
    numbered in file order.
    """
    return VisitTables(*_read_visit_files(spark, folder, list(VISIT_FILES)))


def read_stays(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read only admissions and diagnoses from a visit folder; outcome files are not required."""
    return _read_visit_files(spark, folder, list(VISIT_FILES)[:2])


def read_signals(
    spark: SparkSession,
    path: str,
    *,
    with_ids: bool = False,
    length: int = schemas.SIGNAL_LENGTH,
) -> DataFrame:
    """Read ``[segment_id,]X1,...,X178,y`` files with a header as ``segment_id, readings, y``.

    Without ids, segments are numbered in file order. Rows with the wrong field count or a
    non-numeric value get null ``readings`` and ``y``. ``y`` may be omitted if all files omit it.
    """
    reading_cols = [f"X{n}" for n in range(1, length + 1)]
    header = spark.read.text(path).first()
    label_fields = (
        ["y int"]
        if not header or header.value.lower().rstrip('"').endswith("y")
        else []
    )
    fields = [
        *(f"{name} float" for name in reading_cols),
        *label_fields,
        "_corrupt_record string",
    ]
    id_cols = ["segment_id"] if with_ids else []
    schema = ", ".join([*(f"{name} bigint" for name in id_cols), *fields])
    segments = spark.read.csv(
        path, schema, header=True, enforceSchema=False
    ).selectExpr(
        *id_cols,
        f"if(_corrupt_record IS NULL, array({', '.join(reading_cols)}), NULL) AS readings",
        (
            "if(_corrupt_record IS NULL, y, NULL) AS y"
            if label_fields
            else "int(NULL) AS y"
        ),
    )
    # Materialize to prevent column pruning: Spark checks field counts only when parsing all fields.
    if with_ids:
        return materialize(segments)
    return add_file_order_row_number(segments, "segment_id").select(
        "segment_id", "readings", "y"
    )


def read_signal_splits(
    spark: SparkSession, paths: Mapping[str, str], *, with_ids: bool = False
) -> DataFrame:
    """Read the signal files of several named splits into one table with ``data_split``."""

    def read_split(split: str) -> DataFrame:
        segments = read_signals(spark, paths[split], with_ids=with_ids)
        return segments.withColumn("data_split", F.lit(split))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(read_split, s) for s in paths]),
    )


def should_gzip(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to compress. It should be cheap to count."""
    return df.count() >= GZIP_FROM_ROWS


def write_delimited(
    rows: DataFrame,
    path: str,
    *,
    header: bool = False,
    sep: str = ",",
    order_by: Sequence[Column | str] = (),
    by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Overwrite a folder with delimited files, partitioned by the ``by`` columns.

    With ``order_by``, rows are sorted across each folder's files when read in file name order.
    """
    ordered = sort_rows(rows, *by, *order_by) if order_by else rows
    options = _CSV_WRITE_OPTIONS | (_GZIP_OPTIONS if gzip else {})
    write_folder(ordered, path, "csv", by=by, sep=sep, header=header, **options)


def append_delimited(rows: DataFrame, path: str, *, header: bool = False) -> None:
    """Append CSV files to a folder, leaving existing files unchanged."""
    rows.write.csv(path, mode="append", header=header, **_CSV_WRITE_OPTIONS)
