"""Streaming jobs that read new files from an input folder and write to an output folder.

Each job processes any unprocessed files and returns the current stored result, so it can be run
on a schedule. Set ``every`` to a trigger interval (such as ``"1 minute"``) to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.neural.checkpoints import load_checkpoint
from cohortflow.neural.networks import build_signal_network
from cohortflow.sources.deliveries import FEEDS
from cohortflow.sources.extracts import read_event_log, read_feature_map
from cohortflow.sources.models import load_model, load_models
from cohortflow.sources.stored import BatchLog, KeyedTable
from cohortflow.sources.tables import load_table
from cohortflow.streaming import models, records, risk, sources
from cohortflow.streaming.sources import FILES_PER_BATCH


def stream_ingest_events(
    spark: SparkSession,
    deliveries: str,
    output: str,
    *,
    landing_table: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest new event files, quarantine invalid rows, and return a report per arrival day.

    The files are raw CSV or, with ``landing_table``, Parquet files of raw lines.
    """
    if landing_table:
        lines = sources.stream_table(
            spark, deliveries, "landing_lines", files_per_batch
        )
    else:
        lines = sources.stream_delivered_lines(
            spark, deliveries, "events", files_per_batch
        )
    records.ingest_events(lines, output, every).awaitTermination()
    return records.ingestion_report(spark, output)


def stream_patient_summary(
    spark: SparkSession,
    events: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each patient's event count, encounter count and record length."""
    stream = sources.stream_table(spark, events, "patient_events", files_per_batch)
    records.track_patient_summary(stream, output, every).awaitTermination()
    return KeyedTable(spark, output, ["patient_id"]).read()


def stream_index_dates(
    spark: SparkSession,
    events: str,
    deaths: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update labels and index dates as events and death records arrive."""
    new_events = sources.stream_table(spark, events, "patient_events", files_per_batch)
    new_deaths = sources.stream_table(
        spark, deaths, "mortality_events", files_per_batch
    )
    records.track_index_dates(new_events, new_deaths, output, every).awaitTermination()
    return KeyedTable(spark, output, ["patient_id"]).read()


def stream_visit_sequences(
    spark: SparkSession,
    admissions: str,
    data_dir: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update visit sequences, using the diagnoses and code map in ``data_dir``."""
    stream = sources.stream_table(spark, admissions, "admissions", files_per_batch)
    static_dfs = [
        load_table(spark, data_dir, table)
        for table in ("diagnoses_icd", "icd_code_map")
    ]
    records.track_visit_sequences(stream, *static_dfs, output, every).awaitTermination()
    return records.read_visit_sequences(spark, output)


def deliveries_to_risk(
    spark: SparkSession,
    history: str,
    deliveries: str,
    model: str,
    output: str,
    *,
    landing_table: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Rescore living patients with a saved model; return their risk before and after deliveries.

    ``history`` holds the events, deaths and feature map. ``deliveries`` has raw CSV in the folders
    ``events`` and ``mortality`` or, with ``landing_table``, Parquet files of raw lines.
    """
    if landing_table:
        lines = sources.stream_table(
            spark, deliveries, "landing_lines", files_per_batch
        )
    else:
        feed_streams = (
            sources.stream_delivered_lines(
                spark, f"{deliveries}/{feed}", feed, files_per_batch
            )
            for feed in FEEDS
        )
        lines = DataFrame.union(*feed_streams)
    static_dfs = *read_event_log(spark, history), read_feature_map(spark, history)
    risk.track_risks(
        lines, *static_dfs, load_model(spark, model), output, every
    ).awaitTermination()
    return risk.read_risk_changes(spark, output)


def stream_score(
    spark: SparkSession,
    samples: str,
    model: str,
    ensemble: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score incoming SVMLight samples with a saved model and a saved ensemble."""
    lines = sources.stream_sample_lines(spark, samples, files_per_batch)
    saved_models = load_model(spark, model), load_models(spark, ensemble)
    models.score_samples(lines, *saved_models, output, every).awaitTermination()
    return BatchLog(spark, output).read("scores").drop("batch")


def stream_score_signals(
    spark: SparkSession,
    segments: str,
    weights: str,
    output: str,
    *,
    network_type: str = "mlp",
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Classify incoming EEG recordings with a saved network, and flag seizures."""
    stream = sources.stream_table(spark, segments, "eeg_segments", files_per_batch)
    checkpoint = load_checkpoint(spark, weights, build_signal_network(network_type))
    models.flag_seizures(stream, checkpoint, output, every).awaitTermination()
    return BatchLog(spark, output).read("predictions").drop("batch")


def stream_model_metrics(
    spark: SparkSession,
    samples: str,
    model: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Publish a saved model's running evaluation metrics as labelled samples arrive."""
    lines = sources.stream_sample_lines(spark, samples, files_per_batch)
    models.monitor_model(
        lines, load_model(spark, model), output, every
    ).awaitTermination()
    return BatchLog(spark, output).read_latest("metrics")


def stream_train(
    spark: SparkSession,
    samples: str,
    output: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Train a logistic model online, saving a version after each micro-batch."""
    lines = sources.stream_sample_lines(spark, samples, files_per_batch)
    models.train_online(lines, output, every).awaitTermination()
    return BatchLog(spark, output).read_latest("state")
