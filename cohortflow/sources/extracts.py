"""Readers for input folders containing either CSV extracts with headers or Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources import delimited, files, tables

# File names in a CSV extract of the event log.
EVENTS_FILE = "events.csv"
DEATHS_FILE = "mortality_events.csv"
FEATURE_MAP_FILE = "event_feature_map.csv"


def read_event_log(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the patient events and mortality records."""
    if not files.exists(spark, f"{folder}/{EVENTS_FILE}"):
        return tables.load_event_log(spark, folder)
    return (
        delimited.read_events(spark, f"{folder}/{EVENTS_FILE}", header=True),
        delimited.read_mortality(spark, f"{folder}/{DEATHS_FILE}", header=True),
    )


def read_feature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Read the supplied mapping from event codes to feature indices."""
    if not files.exists(spark, f"{folder}/{FEATURE_MAP_FILE}"):
        return tables.load_table(spark, folder, "event_feature_map")
    return delimited.read_feature_map(spark, f"{folder}/{FEATURE_MAP_FILE}")


def read_visit_tables(spark: SparkSession, folder: str) -> delimited.VisitTables:
    """Read the admissions, diagnoses and outcomes for all splits."""
    if not files.exists(spark, f"{folder}/admissions.parquet"):
        return delimited.read_visit_tables(spark, folder)
    outcomes = tables.load_table(spark, folder, "subject_outcomes")
    return delimited.VisitTables(*tables.load_stays(spark, folder), outcomes)
