"""Streaming file sources with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cohortflow import schemas
from cohortflow.sources.deliveries import add_file_metadata
from cohortflow.sources.svmlight import extract_split_lines

FILES_PER_BATCH = 1000


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files using the schema of the given clinical table."""
    return _build_stream_reader(
        spark, schemas.TABLES[table_name], files_per_batch
    ).parquet(folder)


def stream_delivered_lines(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the raw lines of the CSV files that sites deliver for one feed."""
    return add_file_metadata(
        _build_stream_reader(spark, "value string", files_per_batch).text(folder), feed
    )


def stream_sample_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ID-prefixed lines from SVMLight files stored in one subfolder per split."""
    reader = _build_stream_reader(spark, "value string", files_per_batch).option(
        "recursiveFileLookup", True
    )
    return extract_split_lines(reader.text(folder))
