"""Incremental mortality risk scoring for living patients as event and death files arrive.

A patient's risk depends on their own rows and on feature maxima fixed on the first run, so each
micro-batch rescores only the patients it contains and reads only their history buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortflow.learning.linear import score_models
from cohortflow.operators import features
from cohortflow.operators.timeline import observed_events
from cohortflow.sources.deliveries import FEEDS, parse_feed
from cohortflow.sources.models import LinearModels
from cohortflow.sources.patients import PatientStore
from cohortflow.sources.stored import BatchLog, KeyedTable
from cohortflow.sources.tables import write_folder
from cohortflow.streaming.sinks import start_foreach_batch
from cohortflow.workspace import ScratchScope, materialize


def open_risk_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the ``patient_id, risk`` table. Version 0 is the baseline before any deliveries."""
    return KeyedTable(spark, f"{output_dir}/risks", ["patient_id"])


def _score_risks(
    feature_values: DataFrame, model: LinearModels, output_dir: str
) -> DataFrame:
    maxima = feature_values.sparkSession.read.parquet(f"{output_dir}/feature_maxima")
    samples = features.build_sparse_vectors(
        features.max_normalize(feature_values.where("label = 0"), maxima)
    )
    return score_models(samples, model).selectExpr("patient_id", "probability AS risk")


def track_risks(
    lines: DataFrame,
    events: DataFrame,
    deaths: DataFrame,
    feature_map: DataFrame,
    model: LinearModels,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score the historical ``events`` and ``deaths``, then rescore as either feed delivers lines.

    Writes ``feature_maxima``, ``risks``, ``patients`` (the history plus all accepted rows, by
    patient) and ``deliveries`` (each feed's accepted lines plus a ``quarantine``) under
    ``output_dir``. Patients who die or have no features left are deleted from the risk table.
    """
    if open_risk_table(lines.sparkSession, output_dir).next_version() == 0:
        with ScratchScope(lines.sparkSession):
            PatientStore(lines.sparkSession, f"{output_dir}/patients").append(
                0, events, deaths
            )
            observed = observed_events(events, deaths)
            feature_values = materialize(features.typed_values(observed, feature_map))
            write_folder(
                features.feature_maxima(feature_values), f"{output_dir}/feature_maxima"
            )
            open_risk_table(lines.sparkSession, output_dir).upsert(
                _score_risks(feature_values, model, output_dir)
            )

    def rescore_batch(batch_df: DataFrame, batch_id: int) -> None:
        risk_table = open_risk_table(batch_df.sparkSession, output_dir)
        if risk_table.next_version() > batch_id + 1:
            return
        delivery_log = BatchLog(batch_df.sparkSession, f"{output_dir}/deliveries")
        (new_events, rejected_events), (new_deaths, rejected_deaths) = (
            parse_feed(batch_df, feed) for feed in FEEDS
        )
        quarantine = rejected_events.unionByName(rejected_deaths)
        delivery_log.commit(
            batch_id, events=new_events, mortality=new_deaths, quarantine=quarantine
        )
        delivery_log.merge_recent()
        feed_dfs = [delivery_log.read(feed, [batch_id]) for feed in FEEDS]
        patient_store = PatientStore(batch_df.sparkSession, f"{output_dir}/patients")
        patient_store.append(batch_id + 1, *feed_dfs)
        patient_id_dfs = (df.select("patient_id") for df in feed_dfs)
        affected_ids = materialize(DataFrame.union(*patient_id_dfs).distinct())
        feature_values = features.typed_values(
            observed_events(*patient_store.records_of(affected_ids)), feature_map
        )
        rescored = affected_ids.join(
            _score_risks(feature_values, model, output_dir), "patient_id", "left"
        )
        risk_table.upsert(rescored, delete_where="risk IS NULL")

    return start_foreach_batch(lines, output_dir, rescore_batch, every)


def read_risk_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each patient's baseline ``old_risk`` and current ``new_risk``, null if missing."""
    risk_table = open_risk_table(spark, output_dir)
    baseline = risk_table.read(0).withColumnRenamed("risk", "old_risk")
    return baseline.join(
        risk_table.read().withColumnRenamed("risk", "new_risk"), "patient_id", "full"
    )
