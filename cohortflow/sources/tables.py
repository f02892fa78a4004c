"""Readers for the clinical Parquet tables, and helpers for creating and writing DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow import schemas
from cohortflow.sources import files

# Glob matching Spark output: part files, partitions, markers, checksums and staging folders.
_SPARK_OUTPUT = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_event_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the patient events and mortality records."""
    return (
        load_table(spark, data_dir, "patient_events"),
        load_table(spark, data_dir, "mortality_events"),
    )


def load_stays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the admissions and their diagnoses."""
    return load_table(spark, data_dir, "admissions"), load_table(
        spark, data_dir, "diagnoses_icd"
    )


def write_folder(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Overwrite ``path`` with ``rows``, partitioned by the ``by`` columns.

    Raises ``FileExistsError`` if the path contains anything other than previous Spark output,
    so that a mistyped argument cannot delete unrelated files.
    """
    spark = rows.sparkSession
    if files.is_file(spark, path) or (
        files.count_entries(spark, path, "*")
        > files.count_entries(spark, path, _SPARK_OUTPUT)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    rows.write.save(
        path, file_format, "overwrite", by, partitionOverwriteMode="static", **options
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Large scans are returned unchanged.

    A scan with at most one partition per core may have all its rows in a few Parquet row groups.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def from_arrays(spark: SparkSession, **columns: ArrayLike) -> DataFrame:
    """Create a DataFrame from small in-memory arrays, such as model weights."""
    return spark.createDataFrame(pa.table(columns))


def from_records(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [dict(zip(arrow_schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))
