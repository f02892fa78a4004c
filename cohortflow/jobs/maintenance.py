"""Incremental maintenance of stored tables as deliveries arrive.

Each function initializes its table on first use and is idempotent: committed work is skipped, and
an interrupted run leaves the last complete state readable. ``lines`` are raw delivered lines, as
returned by :func:`cohortflow.sources.deliveries.read_delivered_lines`.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.fingerprints import content_fingerprint
from cohortflow.operators.cohorts import deduplicate_deaths
from cohortflow.operators.features import count_events
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.timeline import observed_events
from cohortflow.operators.visits import unmapped_roots
from cohortflow.sources.deliveries import FEEDS, parse_feed
from cohortflow.sources.stored import BatchLog, KeyedTable
from cohortflow.sources.tables import from_records, write_folder
from cohortflow.workspace import ScratchScope, materialize, run_concurrently

DELIVERY_KEY = ["file_name", "arrived_at"]
# Files are deduplicated by name and content, regardless of arrival time.
FILE_KEY = ["file_name", "fingerprint"]
LINE_KEY = [*DELIVERY_KEY, "line_id"]
FEATURE_KEY = ["patient_id", "event_id"]


def _partition_by_arrival_day(rows: DataFrame) -> DataFrame:
    """Materialize rows partitioned by arrival ``day``, so each day can be read separately."""
    return materialize(rows.withColumn("day", F.to_date("arrived_at")), by=["day"])


def _collect_distinct_days(rows: DataFrame) -> list[datetime.date]:
    return sorted(day for (day,) in rows.select("day").distinct().collect())


def _filter_by_day(day: datetime.date, rows: DataFrame) -> DataFrame:
    return rows.where(F.col("day") == day).drop("day")


def append_events(events: DataFrame, lines: DataFrame, path: str) -> BatchLog:
    """Initialize a store with ``events``, then append new event files in daily batches.

    The store has the tables ``events`` (with each appended row's ``source_file``), ``quarantine``
    and ``files``. Each day's rows are committed to all three atomically.
    """
    spark = events.sparkSession
    columns = list(FEEDS["events"])
    store = BatchLog(spark, path)
    event_lines = lines.where("feed = 'events'")
    incoming_files = (
        event_lines.groupBy(DELIVERY_KEY)
        .agg(F.expr("count(*) AS line_count"), content_fingerprint("line_text"))
        .groupBy(*FILE_KEY, "line_count")
        .agg(F.expr("min(arrived_at) AS arrived_at"))
    )
    store.commit(
        0,
        events=events.selectExpr(*columns, "string(NULL) AS source_file"),
        quarantine=event_lines.selectExpr("*", "string(NULL) AS reason").limit(0),
        files=incoming_files.limit(0),
    )

    with ScratchScope(spark):
        new_files = _partition_by_arrival_day(
            incoming_files.join(store.read("files"), FILE_KEY, "left_anti")
        )
        new_lines = lookup_join(
            event_lines,
            new_files.select(DELIVERY_KEY),
            DELIVERY_KEY,
            "semi",
            reused=True,
        )
        accepted, rejected = map(
            _partition_by_arrival_day, parse_feed(new_lines, "events")
        )
        for day in _collect_distinct_days(new_files):
            store.commit(
                store.next_batch(),
                events=_filter_by_day(day, accepted).selectExpr(
                    *columns, "file_name AS source_file"
                ),
                quarantine=_filter_by_day(day, rejected),
                files=_filter_by_day(day, new_files),
            )
    return store


def compact_store(spark: SparkSession, path: str) -> DataFrame:
    """Compact the batches of an append-only store, such as a stream's output, keeping every row.

    Appends and streams can continue afterwards. Superseded folders written by this run are deleted.
    Those from earlier runs are never deleted; each is returned as a ``folder`` safe to expire.
    """
    store = BatchLog(spark, path)
    if store.next_batch() == 0:
        raise FileNotFoundError(f"nothing has been stored in {path}")
    return from_records(spark, zip(store.compact()), "folder string")


def compact_event_store(spark: SparkSession, path: str) -> DataFrame:
    """Compact the batches of an event store, keeping every row and the manifest of loaded files.

    Superseded folders from earlier runs are not deleted but listed in ``<path>/expirable``, one
    per line, for cleanup with the storage system's own tools. Returns the stored events.
    """
    write_folder(compact_store(spark, path).coalesce(1), f"{path}/expirable", "text")
    return BatchLog(spark, path).read("events").drop("batch")


def upsert_mortality(deaths: DataFrame, lines: DataFrame, path: str) -> KeyedTable:
    """Initialize a registry of earliest death dates from ``deaths``, then upsert notices by day.

    Each version contains only the patients who were added or given an earlier death date that day.
    Malformed lines are upserted into the keyed table ``<path>/quarantine``.
    """
    spark = deaths.sparkSession
    registry = KeyedTable(spark, f"{path}/registry", ["patient_id"])
    if registry.next_version() == 0:
        registry.upsert(deduplicate_deaths(deaths))
    accepted, rejected = parse_feed(lines, "mortality")
    KeyedTable(spark, f"{path}/quarantine", LINE_KEY).upsert(rejected)
    is_new_or_earlier = (
        "known IS NULL OR NOT least(death_date, known.death_date) <=> known.death_date"
    )
    with ScratchScope(spark):
        notices = _partition_by_arrival_day(accepted)
        for day in _collect_distinct_days(notices):
            incoming = deduplicate_deaths(_filter_by_day(day, notices))
            matched = lookup_join(
                registry.read(), incoming.select("patient_id"), "patient_id", "semi"
            )
            existing = matched.selectExpr("patient_id", "struct(death_date) AS known")
            registry.upsert(
                incoming.join(existing, "patient_id", "left")
                .where(is_new_or_earlier)
                .drop("known")
            )
    return registry


def _count_observed_events(events: DataFrame, deaths: DataFrame) -> DataFrame:
    return count_events(observed_events(events, deaths)).drop("label")


def refresh_count_features(
    events: DataFrame, deaths: DataFrame, lines: DataFrame, path: str
) -> DataFrame:
    """Initialize code counts from ``events`` and ``deaths``, then apply ``lines`` incrementally.

    Counts are independent across patients, so only patients that appear in the deliveries are
    recomputed. Returns the changes since the initial version, as ``old_count``, ``new_count`` and
    ``change_kind``, even if an earlier run has already applied them.
    """
    spark = events.sparkSession
    table = KeyedTable(spark, path, FEATURE_KEY)

    def initialize_table() -> None:
        if table.next_version() == 0:
            table.upsert(_count_observed_events(events, deaths))

    def load_feed(feed: str) -> DataFrame:
        records = parse_feed(lines, feed).accepted.select(*FEEDS[feed])
        return materialize(records.drop("event_description"))

    new_events, new_deaths, _ = run_concurrently(
        spark,
        [
            partial(load_feed, "events"),
            partial(load_feed, "mortality"),
            initialize_table,
        ],
    )
    affected_patients = materialize(
        new_events.select("patient_id")
        .union(new_deaths.select("patient_id"))
        .distinct()
    )

    def filter_affected(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, affected_patients, "patient_id", "semi", reused=True)

    recomputed_counts = _count_observed_events(
        filter_affected(events.select(new_events.columns)).union(new_events),
        filter_affected(deaths.select(new_deaths.columns)).union(new_deaths),
    )
    after = materialize(recomputed_counts.withColumnRenamed("event_count", "new_count"))

    def get_changes_since(version: int | None) -> DataFrame:
        before = filter_affected(table.read(version)).withColumnRenamed(
            "event_count", "old_count"
        )
        joined = before.join(after, FEATURE_KEY, "full").fillna(
            {"old_count": 0, "new_count": 0}
        )
        return joined.where("old_count <> new_count")

    pending_changes = get_changes_since(None).selectExpr(
        *FEATURE_KEY, "new_count AS event_count"
    )
    table.upsert(pending_changes, delete_where="event_count = 0")
    return get_changes_since(0).selectExpr(
        "*",
        """CASE WHEN old_count = 0 THEN 'inserted' WHEN new_count = 0 THEN 'deleted'
                ELSE 'updated' END AS change_kind""",
    )


def extend_codemap(codemap: DataFrame, diagnoses: DataFrame, path: str) -> KeyedTable:
    """Store ``codemap``, then add unmapped ICD roots from ``diagnoses``, flagged ``is_new``.

    Existing roots always keep their indices, so networks trained on an earlier map stay valid.
    """
    table = KeyedTable(codemap.sparkSession, path, ["icd_root"])
    if table.next_version() == 0:
        table.upsert(codemap.selectExpr("icd_root", "idx", "false AS is_new"))
    new_roots = unmapped_roots(diagnoses, table.read())
    if not new_roots.isEmpty():
        table.upsert(new_roots.selectExpr("*", "true AS is_new"))
    return table
