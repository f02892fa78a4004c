"""Event log filters and summary statistics for the dead and alive cohorts."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.codes import CATEGORIES
from cohortflow.operators import cohorts, events, sketches, timeline
from cohortflow.sources import delimited
from cohortflow.sources.tables import load_event_log, load_table
from cohortflow.workspace import get_run_folder

TIMELINE_COLUMNS = ["patient_id", "event_id", "event_date"]


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log without descriptions or load times, with missing values set to null."""
    return events.project_events(load_table(spark, data_dir, "patient_events"))


def filter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis, drug and lab events."""
    return events.filter_category(project_events(spark, data_dir), *CATEGORIES)


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have a finite value."""
    valid_events = events.drop_missing_values(
        load_table(spark, data_dir, "patient_events")
    )
    return valid_events.select(*TIMELINE_COLUMNS, "event_value")


def dead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for patients with a death record."""
    return cohorts.dead_events(*load_event_log(spark, data_dir)).select(
        TIMELINE_COLUMNS
    )


def alive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for patients without a death record."""
    return cohorts.alive_events(*load_event_log(spark, data_dir)).select(
        TIMELINE_COLUMNS
    )


def filter_cohort(
    spark: SparkSession, data_dir: str, cohort: str = "dead"
) -> DataFrame:
    """Return one cohort's events with their label and number of days before the index date."""
    return cohorts.filter_cohort(
        timeline.label_events(*load_event_log(spark, data_dir)), cohort
    )


def union_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the events of both cohorts, adding a ``cohort`` column."""
    return cohorts.union_cohorts(
        alive_events(spark, data_dir).selectExpr("*", "'alive' AS cohort"),
        dead_events(spark, data_dir).selectExpr("*", "'dead' AS cohort"),
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's cohort, event count, encounter count and record length."""
    return cohorts.patient_summary(*load_event_log(spark, data_dir))


def write_delimited(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the patient summary as CSV with a header, sorted by patient ID, and read it back."""
    output = output or get_run_folder(spark, "patient_summary")
    summary = patient_summary(spark, data_dir)
    delimited.write_delimited(summary, output, header=True, order_by=["patient_id"])
    return delimited.read_delimited(spark, output, summary.schema.toDDL(), header=True)


def _metric_statistics(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return cohorts.cohort_statistics(patient_summary(spark, data_dir), [metric]).drop(
        "metric"
    )


def event_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort statistics for the number of coded events per patient."""
    return _metric_statistics(spark, data_dir, "event_count")


def encounter_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort statistics for the number of distinct event dates per patient."""
    return _metric_statistics(spark, data_dir, "encounter_count")


def record_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort statistics for the days between each patient's first and last event."""
    return _metric_statistics(spark, data_dir, "record_length")


def top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent codes per cohort and category (diagnosis, drug, lab)."""
    return cohorts.top_codes(cohorts.code_counts(*load_event_log(spark, data_dir)))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every diagnosis, drug and lab code within each cohort, with its share of patients."""
    return cohorts.code_frequencies(*load_event_log(spark, data_dir))


def approx_cohort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of each patient metric per cohort."""
    return sketches.approx_cohort_quantiles(patient_summary(spark, data_dir))


def approx_encounter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient, encounter and code counts per cohort and year."""
    return sketches.approx_encounter_counts(
        cohorts.with_cohort(*load_event_log(spark, data_dir))
    )


def approx_top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five most frequent codes per cohort and category using a fixed-size sketch."""
    return sketches.approx_top_events(
        cohorts.with_cohort(*load_event_log(spark, data_dir))
    )
