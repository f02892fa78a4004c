"""Test that streaming results match batch results across failures and restarts."""

from urllib.parse import quote

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow.jobs import streams
from cohortflow.learning.linear import ensemble_members, single_model
from cohortflow.neural.checkpoints import latest_checkpoint
from cohortflow.plans import (
    cohorts_sql,
    features_sql,
    intake_sql,
    scoring_sql,
    visits_sql,
)
from cohortflow.sources.models import load_models
from cohortflow.sources.stored import BatchLog, KeyedTable
from cohortflow.sources.tables import load_table
from cohortflow.streaming import models, records, risk, sources
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    crash_before_publish,
    write_lines,
)


@pytest.fixture
def arriving(spark, awkward_dir, tmp_path):
    def create_stream(table_name):
        path = f"{tmp_path}/{table_name}"
        load_table(spark, awkward_dir, table_name).repartition(3).write.parquet(path)
        return sources.stream_table(spark, path, table_name, files_per_batch=1)

    return create_stream


@pytest.fixture
def sample_lines(spark, awkward_dir, tmp_path):
    lines = collect_sorted_rows(load_table(spark, awkward_dir, "svmlight_lines"))
    for split, parity in {(split, patient_id % 2) for patient_id, split, _ in lines}:
        file_lines = (
            f"{p} {text}".strip()
            for p, s, text in lines
            if (s, p % 2) == (split, parity)
        )
        write_lines(
            tmp_path / f"samples/data_split={quote(split, safe=' +')}/{parity}.txt",
            file_lines,
        )
    return sources.stream_sample_lines(spark, f"{tmp_path}/samples", files_per_batch=3)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def run_with_injected_failures(start_query, output_path):
    """Simulate one crash before a store commit and one between the store and checkpoint commits."""
    with crash_before_publish("_commits/1"), pytest.raises(StreamingQueryException):
        start_query(str(output_path)).awaitTermination()
    start_query(str(output_path)).awaitTermination()
    for commit_file in ("2", ".2.crc"):
        (output_path / "_checkpoint/commits" / commit_file).unlink()
    start_query(str(output_path)).awaitTermination()


def test_ingestion_processes_late_arriving_files(spark, tmp_path, out):
    # The files are synthetic, and the second line of each is intentionally malformed.
    for n in range(3):
        file_lines = [f"{n % 2},LAB1,,200{n}-01-01,1", "oops", "patient_id,"]
        write_lines(tmp_path / f"in/{n}.csv", file_lines)
    lines_df = sources.stream_delivered_lines(
        spark, f"{tmp_path}/in", "events", files_per_batch=1
    )
    run_with_injected_failures(lambda path: records.ingest_events(lines_df, path), out)
    write_lines(tmp_path / "in/late.csv", ["7,LAB1,,1990-01-01,1"])
    query = records.ingest_events(lines_df, str(out), every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    stored_df = BatchLog(spark, str(out)).read("events")
    assert collect_sorted_rows(stored_df.select("patient_id")) == [
        (0,),
        (0,),
        (1,),
        (7,),
    ]
    report_df = records.ingestion_report(spark, str(out))
    totals_df = report_df.selectExpr(
        "sum(accepted)", "sum(rejected)", "year(min(oldest_event))"
    )
    assert totals_df.first() == (4, 3, 1990)


def test_summary_counts_accumulate_after_replay(
    spark, awkward_dir, arriving, tmp_path, out
):
    events_df = arriving("patient_events")
    run_with_injected_failures(
        lambda path: records.track_patient_summary(events_df, path), out
    )
    duplicate_events_df = load_table(spark, awkward_dir, "patient_events")
    duplicate_events_df.write.parquet(f"{tmp_path}/patient_events", mode="append")
    records.track_patient_summary(events_df, str(out)).awaitTermination()
    expected_sql = f"""SELECT * EXCLUDE (cohort) REPLACE (2 * event_count AS event_count)
                FROM ({cohorts_sql.PATIENT_SUMMARY})"""
    stored_df = KeyedTable(spark, str(out), ["patient_id"]).read()
    assert_same_rows(stored_df, run_sql(awkward_dir, expected_sql))


def test_scheduled_job_ingests_only_new_files(spark, tmp_path, out):
    for run in (1, 2):
        write_lines(tmp_path / f"in/{run}.csv", [f"{run},LAB1,made up,2020-01-01,1"])
        report_df = streams.stream_ingest_events(spark, f"{tmp_path}/in", str(out))
        assert report_df.selectExpr("sum(accepted)", "sum(rejected)").first() == (
            run,
            0,
        )


def test_index_dates(spark, awkward_dir, arriving, out):
    events_df = arriving("patient_events")
    deaths_df = arriving("mortality_events")
    run_with_injected_failures(
        lambda path: records.track_index_dates(events_df, deaths_df, path), out
    )
    stored_df = KeyedTable(spark, str(out), ["patient_id"]).read()
    assert_same_rows(stored_df, run_sql(awkward_dir, features_sql.INDEX_DATES))


def test_visit_sequences(spark, awkward_dir, arriving, out):
    static_inputs = [
        load_table(spark, awkward_dir, name)
        for name in ("diagnoses_icd", "icd_code_map")
    ]
    admissions_df = arriving("admissions")
    run_with_injected_failures(
        lambda path: records.track_visit_sequences(admissions_df, *static_inputs, path),
        out,
    )
    stored_df = records.read_visit_sequences(spark, str(out))
    assert_same_rows(stored_df, run_sql(awkward_dir, visits_sql.VISIT_SEQUENCES))


def test_deliveries_update_risk_scores(spark, awkward_dir, arriving, out):
    table_names = (
        "patient_events",
        "mortality_events",
        "event_feature_map",
        "linear_weights",
    )
    *static_inputs, weights_df = (
        load_table(spark, awkward_dir, name) for name in table_names
    )
    lines_df = arriving("landing_lines")
    model = single_model(weights_df)
    run_with_injected_failures(
        lambda path: risk.track_risks(lines_df, *static_inputs, model, path), out
    )
    expected = run_sql(awkward_dir, intake_sql.RISKS_AROUND_DELIVERIES)
    assert_same_rows(risk.read_risk_changes(spark, str(out)), expected)


def test_sample_scores(spark, awkward_dir, sample_lines, out):
    weights_df = load_table(spark, awkward_dir, "linear_weights")
    saved_models = single_model(weights_df), ensemble_members(weights_df)
    run_with_injected_failures(
        lambda path: models.score_samples(sample_lines, *saved_models, path), out
    )
    expected_sql = f"""
        SELECT patient_id, one.probability, one.prediction, many.probability AS ensemble_probability
        FROM ({scoring_sql.SCORE_LINEAR}) one JOIN ({scoring_sql.SCORE_ENSEMBLE}) many
        USING (patient_id)"""
    store = BatchLog(spark, str(out))
    assert_same_rows(
        store.read("scores").drop("batch"), run_sql(awkward_dir, expected_sql)
    )
    num_lines = load_table(spark, awkward_dir, "svmlight_lines").count()
    assert store.read("scores").count() + store.read("quarantine").count() == num_lines


def test_sample_scores_without_ensemble(spark, awkward_dir, sample_lines, out):
    weights_df = load_table(spark, awkward_dir, "linear_weights").where("model_id = 0")
    saved_models = single_model(weights_df), ensemble_members(weights_df)
    models.score_samples(sample_lines, *saved_models, str(out)).awaitTermination()
    scores_df = BatchLog(spark, str(out)).read("scores")
    assert collect_sorted_rows(scores_df.select("ensemble_probability").distinct()) == [
        (None,)
    ]


def test_running_metrics(spark, awkward_dir, sample_lines, out):
    model = single_model(load_table(spark, awkward_dir, "linear_weights"))
    run_with_injected_failures(
        lambda path: models.monitor_model(sample_lines, model, path), out
    )
    report_df = BatchLog(spark, str(out)).read_latest("metrics")
    expected_sql = f"""
        SELECT * EXCLUDE (model_id) FROM ({scoring_sql.CLASSIFICATION_METRICS})
        WHERE model_id = 0"""
    assert_same_rows(report_df.drop("skipped"), run_sql(awkward_dir, expected_sql))
    assert [row[1] for row in collect_sorted_rows(report_df)] == [17, 17, 1, 0]


def test_online_training_applies_each_sample_once(spark, tmp_path, out):
    samples = brute_force.generate_samples(900, 12)
    for n, split in enumerate(["train", "test", "train"]):
        write_lines(
            tmp_path / f"samples/{split}/{n}.txt",
            brute_force.to_svmlight_lines(samples[n::3]),
        )
    lines_df = sources.stream_sample_lines(
        spark, f"{tmp_path}/samples", files_per_batch=1
    )
    run_with_injected_failures(
        lambda path: models.train_online(lines_df, path, width=12), out
    )

    state_df = BatchLog(spark, str(out)).read_latest("state")
    _, feature_counts, positive_counts, weights = np.transpose(
        collect_sorted_rows(state_df)
    )
    train_samples = samples[0::3] + samples[2::3]
    assert feature_counts.tolist() == [
        sum(idx in s[2] for s in train_samples) for idx in range(12)
    ]
    assert positive_counts.tolist() == [
        sum(s[1] for s in train_samples if idx in s[2]) for idx in range(12)
    ]
    matrix, labels = brute_force.dense(samples[1::3], 12)
    assert brute_force.pairwise_auc(labels, matrix @ weights) > 0.75
    assert np.logaddexp(0, (1 - 2 * labels) * (matrix @ weights)).mean() < np.log(2)
    saved_models = load_models(spark, f"{out}/models/2")
    assert [
        row[-1] for row in collect_sorted_rows(saved_models.weights)
    ] == weights.tolist()
