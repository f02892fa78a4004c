"""Test bucket pruning in store lookups and preservation of rows and batch IDs across merges."""

import math
from pathlib import Path

import pytest

from cohortflow.jobs import maintenance, patients
from cohortflow.learning.linear import models_from_matrix, single_model
from cohortflow.plans import features_sql
from cohortflow.sources import files, stored
from cohortflow.sources.patients import PatientStore
from cohortflow.sources.stored import BUCKET_ROWS_SETTING, BatchLog, KeyedTable
from cohortflow.sources.tables import load_event_log, load_table
from cohortflow.streaming import models, risk, sources
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_folder_lines,
    recorded_lookups,
    collect_sorted_rows,
    run_sql,
    settings,
    crash_before_publish,
    write_lines,
)


def get_input_directories(df):
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def test_patient_timelines_read_only_matching_buckets(spark, data_dir, tmp_path):
    patients_sql = "SELECT patient_id FROM patient_events WHERE patient_id IS NOT NULL GROUP BY ALL"
    patient_ids = [
        row[0]
        for row in collect_sorted_rows(
            run_sql(data_dir, f"{patients_sql} ORDER BY -count(*) LIMIT 3")
        )
    ]
    store_path = f"{tmp_path}/store"
    ids_path = write_lines(tmp_path / "ids.csv", [*patient_ids, patient_ids[0], -5])
    with settings(spark, {BUCKET_ROWS_SETTING: "2000"}):
        sizes = [
            collect_sorted_rows(patients.store_patients(spark, data_dir, store_path))
            for _ in range(2)
        ]
    assert (
        sizes[0] == sizes[1]
        and len(list(tmp_path.glob("store/events/*/bucket=*"))) == 64
    )
    with recorded_lookups() as lookups:
        timelines_df = patients.patient_timelines(
            spark, store_path, ids_path, f"{tmp_path}/out"
        )
    assert len(lookups) == 2 and max(map(len, lookups)) <= 4
    sql = f"FROM ({features_sql.ATTACH_INDEX_DATE}) WHERE patient_id IN {tuple(patient_ids)}"
    expected = run_sql(data_dir, sql)
    assert_same_rows(timelines_df.select(expected.schema.names), expected)
    assert len(
        read_folder_lines(tmp_path / "out", ",".join(timelines_df.columns))
    ) == len(expected)
    with pytest.raises(ValueError, match="batch 1 must be stored"):
        PatientStore(spark, store_path).append(2, *load_event_log(spark, data_dir))


def test_lookup_spans_batches_with_different_bucket_counts(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), bucket_by="id")
    keys_df = spark.createDataFrame([(3,), (70,), (None,), (999,)], "id int")
    expected = [(3, 0), (3, 1), (3, 2), (70, 0)]
    with settings(spark, {BUCKET_ROWS_SETTING: "10"}):
        for batch_id, num_rows in enumerate([150, 30, 5, 0]):
            log.commit(
                batch_id, rows=spark.range(num_rows), notes=spark.range(1).toDF("other")
            )
        assert collect_sorted_rows(log.lookup("rows", keys_df)) == expected
        assert log.lookup("rows", keys_df.limit(0), [0]).isEmpty()
        BatchLog(spark, str(tmp_path)).compact()
    assert (
        len(get_input_directories(log.lookup("rows", keys_df)))
        <= 4
        < 30
        <= len(get_input_directories(log.read("rows")))
    )
    assert collect_sorted_rows(log.lookup("rows", keys_df)) == expected
    with pytest.raises(ValueError, match="not bucketed"):
        log.lookup("notes", keys_df)


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    small_partition_conf = {
        BUCKET_ROWS_SETTING: "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    log = BatchLog(spark, str(tmp_path), bucket_by="key")
    with settings(spark, small_partition_conf):
        log.commit(0, rows=skewed_df)
    hot_key_df = log.lookup("rows", spark.range(1).toDF("key"))
    assert len(hot_key_df.inputFiles()) > 2 and hot_key_df.count() == 30_000


def test_keyed_lookup_returns_latest_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], bucket_by="id")
    with settings(spark, {BUCKET_ROWS_SETTING: "10"}):
        table.upsert(spark.range(40).selectExpr("id", "1 AS amount"))
        table.upsert(
            spark.range(2).selectExpr("id", "2 AS amount"), delete_where="id = 0"
        )
    assert collect_sorted_rows(table.lookup(spark.range(3))) == [(1, 2), (2, 1)]


def test_single_patient_delivery_reads_one_history_bucket(spark, data_root, tmp_path):
    tables_dir = str(data_root / "sf0.001")
    model = single_model(load_table(spark, tables_dir, "linear_weights"))
    static_inputs = (
        *load_event_log(spark, tables_dir),
        load_table(spark, tables_dir, "event_feature_map"),
        model,
    )
    alive_patient_sql = (
        f"SELECT min(patient_id) FROM ({features_sql.SPARSE_VECTORS}) WHERE label = 0"
    )
    [(patient_id,)] = collect_sorted_rows(run_sql(tables_dir, alive_patient_sql))
    # The mortality record is synthetic.
    write_lines(tmp_path / "in/notice.csv", [f"{patient_id},2025-01-01,1"])
    lines_df = sources.stream_delivered_lines(spark, f"{tmp_path}/in", "mortality")
    with settings(spark, {BUCKET_ROWS_SETTING: "500"}), recorded_lookups() as lookups:
        risk.track_risks(lines_df, *static_inputs, f"{tmp_path}/out").awaitTermination()
    assert len(list(tmp_path.glob("out/patients/events/batch=0/bucket=*"))) >= 16
    assert sum("events/batch=0" in path for paths in lookups for path in paths) == 1
    changed_df = risk.read_risk_changes(spark, f"{tmp_path}/out").where(
        "NOT old_risk <=> new_risk"
    )
    assert collect_sorted_rows(changed_df.select("patient_id", "new_risk")) == [
        (patient_id, None)
    ]


def test_scoring_stream_bounds_file_count_and_resumes_after_compaction(spark, tmp_path):
    output_path = f"{tmp_path}/out"
    model = models_from_matrix(spark, [[0.01]])
    store = BatchLog(spark, output_path)

    def write_and_score_samples(patient_ids):
        for n in patient_ids:
            write_lines(tmp_path / f"in/test/{n}.txt", [f"{n} 1 0:{n}"])
        lines_df = sources.stream_sample_lines(
            spark, f"{tmp_path}/in", files_per_batch=1
        )
        models.score_samples(lines_df, model, model, output_path).awaitTermination()

    write_and_score_samples(range(100))
    assert store.next_batch() == 100
    assert len(store.read("scores").inputFiles()) <= stored.MAX_SEGMENTS
    assert maintenance.compact_store(spark, output_path).isEmpty()
    assert (
        len(store.read("scores").inputFiles())
        == len(list(tmp_path.glob("out/scores/*")))
        == 1
    )
    write_and_score_samples(range(100, 103))
    assert store.next_batch() == 103 and store.read("scores", [41]).count() == 1
    expected = [(n, pytest.approx(1 / (1 + math.exp(-n / 100)))) for n in range(103)]
    assert (
        collect_sorted_rows(store.read("scores").select("patient_id", "probability"))
        == expected
    )


def test_merge_recent_skips_large_old_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_SEGMENTS", 3)
    log = BatchLog(spark, str(tmp_path))
    for batch_id, num_rows in enumerate([50_000, 1, 1, 1, 1, 1]):
        log.commit(batch_id, rows=spark.range(0, num_rows, 1, 1))
        log.merge_recent()
    dir_names = {Path(path).name for path in get_input_directories(log.read("rows"))}
    assert (
        "batch=0" in dir_names
        and len(dir_names) <= 3
        and log.read("rows").count() == 50_005
    )


@pytest.mark.parametrize("step", ["_merges/0-2", "_segments/0"])
def test_compaction_from_another_process_is_crash_safe_and_idempotent(
    spark, tmp_path, monkeypatch, step
):
    log = BatchLog(spark, str(tmp_path))
    path = str(tmp_path)
    for batch_id in range(3):
        log.commit(batch_id, events=spark.range(batch_id, batch_id + 1))
    monkeypatch.setattr(files, "_own_folders", set())
    with crash_before_publish(step), pytest.raises(SimulatedCrash):
        maintenance.compact_event_store(spark, path)
    assert collect_sorted_rows(log.read("events")) == [(0, 0), (1, 1), (2, 2)]
    for _ in range(2):
        compacted_df = maintenance.compact_event_store(spark, path)
        assert (
            collect_sorted_rows(compacted_df) == [(0,), (1,), (2,)]
            and len(compacted_df.inputFiles()) == 1
        )
        assert read_folder_lines(tmp_path / "expirable") == [
            f"{path}/events/batch={n}" for n in range(3)
        ]
    assert len(list(tmp_path.glob("events/*"))) == 4
    with pytest.raises(FileNotFoundError):
        maintenance.compact_store(spark, f"{path}/nowhere")
