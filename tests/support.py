"""Shared test helpers for comparing results and reading output directories."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa

from cohortflow.operators.joins import BROADCAST_ROWS_CONF_KEY
from cohortflow.sources import files
from cohortflow.sources.stored import BatchLog

# Force every join onto the code path used when the lookup table is too large to broadcast.
NO_BROADCASTS = {
    BROADCAST_ROWS_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    """Set Spark session config values within the context and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (2, value)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert equal rows in any order, tolerating only floating-point summation error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert [pair for pair in zip(actual_rows, expected_rows) if not _is_close(*pair)][
        :3
    ] == []
    assert len(actual_rows) == len(expected_rows)


def read_folder_lines(folder, header=None):
    """Read lines from part files in name order, checking and dropping the header if given."""
    lines = []
    for file in sorted(Path(folder).glob("part-*")):
        file_lines = file.read_text().splitlines()
        if header and file_lines:
            assert file_lines.pop(0) == header
        lines += file_lines
    return lines


def write_lines(path, lines):
    """Write a text file, creating parent directories as needed, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def write_visit_folder(folder, codes, *, labelled=True):
    """Write synthetic subjects with two admissions each; the first diagnosis predicts the label."""
    for split in ("train", "validation", "test"):
        admissions = [f"{n // 2},{n},2020-01-0{1 + n % 2} 00:00:00" for n in range(16)]
        diagnoses = [f"{n},{n},{codes[n // 2 % len(codes)]}" for n in range(0, 16, 2)]
        diagnoses += ["99,1,999"] * (split == "test")
        write_lines(
            folder / split / "ADMISSIONS.csv",
            ["SUBJECT_ID,HADM_ID,ADMITTIME", *admissions],
        )
        write_lines(
            folder / split / "DIAGNOSES_ICD.csv",
            ["ROW_ID,HADM_ID,ICD9_CODE", *diagnoses],
        )
        if labelled:
            labels = [
                "ROW_ID,SUBJECT_ID,MORTALITY",
                *(f"{n},{n},{n % 2}" for n in range(8)),
            ]
            write_lines(folder / split / "MORTALITY.csv", labels)
    return str(folder)


@contextmanager
def recorded_lookups():
    """Yield a list that records the store directories scanned by each BatchLog.lookup call."""
    scanned_dirs = []
    original_lookup = BatchLog.lookup

    def record_lookup(log, *args):
        df = original_lookup(log, *args)
        scanned_dirs.append(
            {path.rpartition("/")[0] for path in df.inputFiles() if log.path in path}
        )
        return df

    with patch.object(BatchLog, "lookup", record_lookup):
        yield scanned_dirs


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_before_publish(suffix):
    """Simulate a crash just before publishing the control file whose path ends with `suffix`."""
    original_publish = files.publish_bytes

    def publish_or_crash(spark, path, content):
        if path.endswith(suffix):
            raise SimulatedCrash(path)
        original_publish(spark, path, content)

    return patch.object(files, "publish_bytes", publish_or_crash)
