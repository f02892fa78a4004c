"""Patient timeline lookups that avoid a full scan of the event log."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.operators import timeline
from cohortflow.operators.events import project_events
from cohortflow.sources.delimited import read_delimited, write_delimited
from cohortflow.sources.extracts import read_event_log
from cohortflow.sources.patients import PatientStore
from cohortflow.workspace import frees_scratch, materialize


def store_patients(
    spark: SparkSession, input_folder: str, store: str, *, batch: int = 0
) -> DataFrame:
    """Append a folder's events and deaths to a store bucketed by patient, and return row counts.

    Use ``batch`` 1, 2 and so on for later extracts. Rerunning a committed batch is a no-op.
    """
    patient_store = PatientStore(spark, store)
    patient_store.append(batch, *read_event_log(spark, input_folder))
    return patient_store.describe()


def build_patient_timelines(
    store: PatientStore, patients: DataFrame, gap_days: int = timeline.GAP_DAYS
) -> DataFrame:
    """Return the given patients' events with their label, index date and days before that date."""
    events, deaths = store.records_of(
        materialize(patients.select("patient_id").distinct())
    )
    index_dates = materialize(timeline.index_dates(events, deaths, gap_days))
    return timeline.attach_index_date(project_events(events), index_dates, reused=True)


@frees_scratch
def patient_timelines(
    spark: SparkSession,
    store: str,
    patients: str,
    output: str,
    *,
    gap_days: int = timeline.GAP_DAYS,
) -> DataFrame:
    """Write labelled events for a file of patient ids as CSV, sorted by patient and date.

    Only the ``store`` buckets containing those patients are read. Unknown patients yield no rows.
    """
    patient_ids = read_delimited(spark, patients, "patient_id bigint")
    timelines = build_patient_timelines(
        PatientStore(spark, store), patient_ids, gap_days
    )
    write_delimited(
        timelines,
        output,
        header=True,
        order_by=["patient_id", "event_date", "event_id"],
    )
    return timelines
