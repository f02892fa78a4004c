"""Test that updates to stored tables are idempotent and recover from crashes."""

import os

import pytest

from cohortflow import schemas
from cohortflow.jobs import maintenance
from cohortflow.jobs.maintenance import FEATURE_KEY, LINE_KEY
from cohortflow.plans import features_sql, intake, intake_sql
from cohortflow.sources.deliveries import read_delivered_lines
from cohortflow.sources.stored import BatchLog, KeyedTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    crash_before_publish,
    write_lines,
)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        pytest.param(intake.append_events, intake_sql.APPEND_EVENTS, id="events"),
        pytest.param(intake.upsert_mortality, intake_sql.UPSERT_MORTALITY, id="deaths"),
        pytest.param(intake.extend_codemap, intake_sql.EXTEND_CODEMAP, id="code map"),
    ],
)
def test_reruns_after_crash_match_clean_run(spark, awkward_dir, tmp_path, plan, sql):
    with crash_before_publish("_commits/1"), pytest.raises(SimulatedCrash):
        plan(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            plan(spark, awkward_dir, str(tmp_path)), run_sql(awkward_dir, sql)
        )


def test_each_file_is_recorded_and_each_bad_line_quarantined_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        intake.append_events(spark, awkward_dir, str(tmp_path))
    store = BatchLog(spark, str(tmp_path))
    assert store.read("files").count() == 4
    rejected_sql = f"""
        SELECT line_id, verdict AS reason FROM ({intake_sql.VALIDATED_LINES})
        WHERE feed = 'events' AND verdict LIKE 'bad%'"""
    quarantine_df = store.read("quarantine").select("line_id", "reason")
    assert_same_rows(quarantine_df, run_sql(awkward_dir, rejected_sql))


def test_interrupted_upsert_preserves_previous_registry(spark, awkward_dir, tmp_path):
    with crash_before_publish("_commits/1"), pytest.raises(SimulatedCrash):
        intake.upsert_mortality(spark, awkward_dir, str(tmp_path))
    registry = KeyedTable(spark, f"{tmp_path}/registry", ["patient_id"])
    assert_same_rows(registry.read(), run_sql(awkward_dir, intake_sql.DEATH_REGISTRY))
    intake.upsert_mortality(spark, awkward_dir, str(tmp_path))
    assert KeyedTable(spark, f"{tmp_path}/quarantine", LINE_KEY).read().count() == 4


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    with crash_before_publish("_commits/1"), pytest.raises(SimulatedCrash):
        intake.refresh_count_features(spark, awkward_dir, str(tmp_path))
    changes_df = intake.refresh_count_features(spark, awkward_dir, str(tmp_path))
    assert {row[-1] for row in collect_sorted_rows(changes_df)} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert_same_rows(
        intake.refresh_count_features(spark, awkward_dir, str(tmp_path)), changes_df
    )
    rebuild_sql = f"""
        WITH e AS (FROM patient_events UNION ALL BY NAME FROM ({intake_sql.READ_EVENTS})),
             d AS (FROM mortality_events UNION ALL BY NAME FROM ({intake_sql.READ_MORTALITY}))
        SELECT patient_id, event_id, count(*) AS event_count
        FROM ({features_sql.build_observed_events_sql("e", "d")}) GROUP BY ALL"""
    stored_df = KeyedTable(spark, str(tmp_path), FEATURE_KEY).read()
    assert_same_rows(stored_df, run_sql(awkward_dir, rebuild_sql))


def test_files_are_deduplicated_by_name_and_content_after_compaction(spark, tmp_path):
    def ingest_events():
        lines_df = read_delivered_lines(spark, f"{tmp_path}/in", "events")
        return maintenance.append_events(
            spark.createDataFrame([], schemas.EVENTS), lines_df, store_path
        )

    store_path = f"{tmp_path}/store"
    synthetic_lines = ["1,LAB1,,2020-01-01,1", "2,LAB1,,2020-01-02,1"]
    input_file = write_lines(tmp_path / "in/a.csv", synthetic_lines)
    store = ingest_events()
    with crash_before_publish("_segments/0"), pytest.raises(SimulatedCrash):
        maintenance.compact_event_store(spark, store_path)
    assert store.read("events").count() == 2
    assert len(maintenance.compact_event_store(spark, store_path).inputFiles()) == 1
    assert [folder.name for folder in tmp_path.glob("store/events/*")] == ["batch=0-1"]

    os.utime(input_file, (10**9, 10**9))
    write_lines(tmp_path / "in/resent.csv", synthetic_lines)
    assert collect_sorted_rows(ingest_events().read("events").select("patient_id")) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]
