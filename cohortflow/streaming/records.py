"""Streaming jobs that incrementally update patient records.

No watermark is set because clinical rows can arrive years late and must still be included. State
is at most one row per patient, and each micro-batch is pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators import sequences, timeline, visits
from cohortflow.sources.deliveries import parse_feed
from cohortflow.sources.stored import BatchLog, KeyedTable
from cohortflow.streaming.sinks import (
    append_batches,
    start_foreach_batch,
    upsert_changes,
)
from cohortflow.workspace import ScratchScope, materialize


def ingest_events(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append valid event lines to the ``events`` table and malformed ones to ``quarantine``."""

    def route_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
        accepted, rejected = parse_feed(batch_df, "events")
        return {"events": accepted, "quarantine": rejected}

    return append_batches(lines, output_dir, route_batch, every)


def ingestion_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Summarise the output of :func:`ingest_events` by arrival date."""
    batch_log = BatchLog(spark, output_dir)
    ingested = batch_log.read("events").unionByName(
        batch_log.read("quarantine"), allowMissingColumns=True
    )
    return ingested.groupBy(F.expr("date(arrived_at) AS arrival_date")).agg(
        F.expr("count(patient_id) AS accepted"),
        F.expr("count(reason) AS rejected"),
        F.expr("count(DISTINCT patient_id) AS patients"),
        F.expr("min(event_date) AS oldest_event"),
        F.expr("max(event_date) AS newest_event"),
    )


def track_patient_summary(
    events: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of event count, encounter count and record length, keyed by patient.

    Per-patient state holds the distinct event dates, so it grows by at most one entry per date.
    """
    summary = (
        events.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.expr("count(event_id) AS event_count"),
            F.expr("collect_set(event_date) AS days"),
        )
        .selectExpr(
            "patient_id",
            "event_count",
            "bigint(size(days)) AS encounter_count",
            "array_min(days) AS first_date",
            "array_max(days) AS last_date",
            "datediff(last_date, first_date) AS record_length",
        )
    )
    return upsert_changes(summary, output_dir, ["patient_id"], every)


def track_index_dates(
    events: DataFrame,
    deaths: DataFrame,
    output_dir: str,
    every: str | None = None,
    gap_days: int = timeline.GAP_DAYS,
) -> StreamingQuery:
    """Upsert each patient's label and index date from the event and death streams."""
    index_dates = timeline.index_dates(events, deaths, gap_days)
    return upsert_changes(index_dates, output_dir, ["patient_id"], every)


def open_sequence_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of size-bounded sequence pieces written by :func:`track_visit_sequences`."""
    return KeyedTable(
        spark, f"{output_dir}/sequences", sequences.PIECE_KEYS, bucket_by="subject_id"
    )


def track_visit_sequences(
    admissions: DataFrame,
    diagnoses: DataFrame,
    code_map: DataFrame,
    output_dir: str,
    every: str | None = None,
    max_piece_cells: int = sequences.MAX_PIECE_CELLS,
) -> StreamingQuery:
    """Merge new admissions into each subject's visit sequence and upsert the changed pieces.

    Diagnoses are encoded once, on the first run, and stored bucketed by stay. Each micro-batch
    reads only the buckets for its own stays and subjects. The stream has no other state.
    """

    def open_diagnoses_log(spark: SparkSession) -> BatchLog:
        return BatchLog(spark, f"{output_dir}/diagnoses", bucket_by="hadm_id")

    if not open_diagnoses_log(admissions.sparkSession).has(0):
        with ScratchScope(admissions.sparkSession):
            encoded_diagnoses = visits.coded_diagnoses(diagnoses, code_map)
            open_diagnoses_log(admissions.sparkSession).commit(
                0, rows=encoded_diagnoses
            )

    def merge_admissions(batch_df: DataFrame, batch_id: int) -> None:
        table = open_sequence_table(batch_df.sparkSession, output_dir)
        if table.next_version() > batch_id:
            return
        batch_diagnoses = open_diagnoses_log(batch_df.sparkSession).lookup(
            "rows", batch_df.select(visits.STAY_KEYS)
        )
        cells = sequences.build_sequence_cells(batch_df, batch_diagnoses)
        if batch_id == 0:
            table.upsert(sequences.split_sequences(materialize(cells), max_piece_cells))
            return
        existing_pieces = materialize(
            table.lookup(batch_df.select(visits.SUBJECT_KEYS).distinct())
        )
        cells = materialize(
            cells.unionByName(sequences.explode_pieces(existing_pieces))
        )
        merged_pieces = sequences.split_sequences(cells, max_piece_cells)
        table.upsert(merged_pieces.join(existing_pieces, merged_pieces.columns, "anti"))

    return start_foreach_batch(admissions, output_dir, merge_admissions, every)


def read_visit_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each subject's visits stored by :func:`track_visit_sequences`, in time order."""
    return sequences.assemble_sequences(open_sequence_table(spark, output_dir).read())
