"""Each patient's prediction date, and the stretch of history that a model may look at."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators.events import project_events, filter_usable_events
from cohortflow.operators.joins import lookup_join
from cohortflow.workspace import materialize

# Death is predicted this many days ahead, from this many days of history.
GAP_DAYS = 30
WINDOW_DAYS = 2000


def index_dates(
    events: DataFrame, deaths: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Give ``patient_id, label, index_date`` for every patient in either input.

    The index date is ``gap_days`` before the earliest death date for the dead (label 1) and the
    latest event date for the others, null where that date is missing. This is one aggregation
    without a join, so the inputs may also be streams.
    """
    sightings = events.selectExpr("patient_id", "0 AS dead", "event_date").unionByName(
        deaths.selectExpr("patient_id", "1 AS dead", "death_date"),
        allowMissingColumns=True,
    )
    index_date = (
        f"if(max(dead) = 1, date_sub(min(death_date), {gap_days}), max(event_date))"
    )
    return (
        sightings.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.expr("max(dead) AS label"), F.expr(f"{index_date} AS index_date"))
    )


def add_window_start(index: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Add ``window_start``, the first calendar day of each patient's observation window."""
    return index.withColumn("window_start", F.date_sub("index_date", window_days))


def attach_index_date(
    events: DataFrame, index: DataFrame, *, reused: bool = False
) -> DataFrame:
    """Add ``label``, ``index_date`` and ``time_difference``, the days before the index date."""
    return lookup_join(events, index, "patient_id", reused=reused).withColumn(
        "time_difference", F.expr("datediff(index_date, event_date)")
    )


def label_events(
    events: DataFrame,
    deaths: DataFrame,
    gap_days: int = GAP_DAYS,
    *,
    reused: bool = False,
) -> DataFrame:
    """Give ``patient_id, event_id, event_value, label, time_difference`` for each event.

    Say that the result is ``reused`` if it will feed several actions.
    """
    index = materialize(index_dates(events, deaths, gap_days))
    attached = attach_index_date(project_events(events), index, reused=reused)
    return attached.drop("event_date", "index_date")


def filter_observation_window(
    labelled: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Keep the events from ``window_days`` before the index date up to it, both included."""
    return labelled.where(f"time_difference BETWEEN 0 AND {window_days}")


def observed_events(
    events: DataFrame,
    deaths: DataFrame,
    gap_days: int = GAP_DAYS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Keep and label the events that features are built from.

    Index dates come from all events: one without a code or value still shows the patient alive.
    """
    index = materialize(index_dates(events, deaths, gap_days))
    return filter_observation_window(
        attach_index_date(filter_usable_events(events), index), window_days
    )
