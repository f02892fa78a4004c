"""Publish the event log as catalog tables and cohort views that reflect later deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources import catalog
from cohortflow.sources.delimited import append_delimited
from cohortflow.sources.deliveries import FEEDS, parse_feed
from cohortflow.workspace import materialize, run_concurrently


def publish_cohort_catalog(
    spark: SparkSession,
    events: str,
    deaths: str,
    namespace: str,
    *,
    header: bool = False,
) -> DataFrame:
    """Register event and death folders as tables in a namespace, with an event view per cohort.

    Other sessions can query ``all_events``, ``deaths``, ``dead_events`` and ``alive_events`` by
    name. Republishing replaces the definitions and leaves the files untouched. Returns each
    patient's cohort, event count, distinct code count and latest date, read from the views.
    """
    catalog.register_tables(spark, events, deaths, header=header, namespace=namespace)
    return catalog.describe_patients(spark, namespace)


def deliver_lines(
    lines: DataFrame, events: str, deaths: str, *, header: bool = False
) -> None:
    """Append the valid lines of both feeds to their folders as new CSV files."""

    def append_feed(feed: str, folder: str) -> None:
        valid_df = parse_feed(lines, feed).accepted
        append_delimited(valid_df.select(*FEEDS[feed]), folder, header=header)

    feeds = zip(FEEDS, (events, deaths))
    run_concurrently(
        lines.sparkSession, [partial(append_feed, *feed) for feed in feeds]
    )


def delivery_impact(
    lines: DataFrame, events: str, deaths: str, namespace: str, *, header: bool = False
) -> DataFrame:
    """Append lines to the published folders, and compare each patient before and after.

    The ``old_`` and ``new_`` columns are each read in a new session with no temp views, as an
    analyst would query them. The ``old_`` columns are null for patients with no prior events.
    """
    spark = lines.sparkSession

    def take_snapshot(prefix: str) -> DataFrame:
        new_session = spark.newSession()
        summary = materialize(
            catalog.describe_patients(new_session, namespace), reader=spark
        )
        return summary.toDF(
            "patient_id", *(f"{prefix}_{name}" for name in summary.columns[1:])
        )

    before = take_snapshot("old")
    deliver_lines(lines, events, deaths, header=header)
    return before.join(take_snapshot("new"), "patient_id", "right")
