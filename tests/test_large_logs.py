"""Test that disk and memory optimizations for large event logs apply without changing results."""

import datetime
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cohortflow.jobs import samples
from cohortflow.operators.backtest import values_as_of
from cohortflow.operators.quality import event_quality_report
from cohortflow.operators.sums import TASK_ROWS_CONF_KEY, bounded_sums
from cohortflow.sources import delimited, extracts, stored
from cohortflow.sources.tables import load_event_log, load_table
from tests.support import (
    assert_same_rows,
    read_folder_lines,
    collect_sorted_rows,
    settings,
    write_lines,
)

# Synthetic patient data.
EVENTS = [
    "1,DIAG1,cough,2020-01-01,1.0",
    "2,DIAG1,cough,2020-01-01,1.0",
    "2,DIAG1,,2020-02-01,3.0",
]
DEATHS = ["1,2020-03-01,1"]


@pytest.fixture
def three_events_are_many(monkeypatch):
    monkeypatch.setattr(delimited, "GZIP_FROM_ROWS", len(EVENTS))


def read_gzipped_lines(spark, folder):
    assert {file.suffix for file in folder.glob("part-*")} == {".gz"}
    return [
        line
        for (line,) in collect_sorted_rows(spark.read.text(str(folder)))
        if line[0].isdigit()
    ]


def test_count_samples_gzips_large_intermediate_outputs(
    spark, three_events_are_many, tmp_path
):
    paths = write_lines(tmp_path / "events", EVENTS), write_lines(
        tmp_path / "deaths", DEATHS
    )
    output_dir = tmp_path / "out"
    samples.count_samples(spark, *paths, str(output_dir))
    assert read_gzipped_lines(spark, output_dir / "labelled_events/cohort=dead") == [
        "1,DIAG1,1.0,1,30"
    ]
    assert len(read_gzipped_lines(spark, output_dir / "filtered_events")) == 3
    assert read_gzipped_lines(spark, output_dir / "counted_features") == [
        "1,DIAG1,1",
        "2,DIAG1,2",
    ]
    assert read_gzipped_lines(spark, output_dir / "indexed_features") == [
        "1,0,1",
        "2,0,2",
    ]
    assert read_gzipped_lines(spark, output_dir / "scaled_features") == [
        "1,0,0.5",
        "2,0,1.0",
    ]
    assert read_folder_lines(output_dir / "samples") == ["1 0:0.500000", "0 0:1.000000"]


def test_typed_samples_gzips_large_intermediate_outputs(
    spark, three_events_are_many, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    header = "patient_id,event_id,event_description,timestamp,value"
    write_lines(input_dir / extracts.EVENTS_FILE, [header, *EVENTS])
    write_lines(
        input_dir / extracts.DEATHS_FILE, ["patient_id,timestamp,label", *DEATHS]
    )
    write_lines(input_dir / extracts.FEATURE_MAP_FILE, ["idx,event_id", "1,DIAG1"])
    samples.typed_samples(spark, str(input_dir), str(output_dir))
    assert read_gzipped_lines(spark, output_dir / "index_dates") == [
        "1,2020-01-31",
        "2,2020-02-01",
    ]
    assert len(read_gzipped_lines(spark, output_dir / "filtered_events")) == 3
    assert read_gzipped_lines(spark, output_dir / "features") == ["1,1,0.25", "2,1,1.0"]
    assert read_folder_lines(output_dir / "samples") == ["1 1:0.250000", "0 1:1.000000"]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with settings(spark, {TASK_ROWS_CONF_KEY: 5000}):
        yield


def test_bounded_sums_preserves_null_keys_and_preaggregates_hot_keys(
    spark, small_tasks, capsys
):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(60_000).selectExpr(
        key_expr, "id % 2 AS part", "id AS amount"
    )
    sums_df = bounded_sums(skewed_df, "amount", ["key"], source=skewed_df)
    sums_df.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert_same_rows(
        sums_df, skewed_df.groupBy("key", "part").agg(F.sum("amount").alias("amount"))
    )


def test_backtest_partition_count_scales_with_event_count(spark, data_dir, small_tasks):
    tables = *load_event_log(spark, data_dir), load_table(
        spark, data_dir, "event_feature_map"
    )
    cutoffs = [datetime.date(year, 12, 1) for year in (2018, 2020)]
    partitioned_df = values_as_of(*tables, cutoffs)
    assert partitioned_df.rdd.getNumPartitions() >= tables[0].count() // 5000
    with settings(spark, {TASK_ROWS_CONF_KEY: 10**9}):
        assert_same_rows(partitioned_df, values_as_of(*tables, cutoffs))


def test_duplicate_events_are_counted_with_bounded_task_size(
    spark, small_tasks, capsys
):
    events_df = spark.range(60_000).selectExpr(
        "nullif(id % 1000, 0) AS patient_id",
        "'LAB1' AS event_id",
        "string(NULL) AS event_description",
        "date_add(DATE '2020-01-02', int(id % 2)) AS event_date",
        "double(array('0.0', '-0.0', 'NaN', NULL)[int(id DIV 1000 % 4)]) AS event_value",
    )
    deaths_df = spark.range(2).selectExpr(
        "1L AS patient_id", "DATE '2020-01-01' AS death_date"
    )
    report_df = event_quality_report(events_df.localCheckpoint(), deaths_df)
    report_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(.*event_date.*, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts == ["12"]
    assert collect_sorted_rows(report_df) == [
        ("LAB", 60_000, 60, 0, 30_000, 60, 57_000)
    ]


def test_compaction_merges_files_without_shuffle(spark, tmp_path, capsys):
    store = stored.BatchLog(spark, str(tmp_path))
    for batch_id in range(3):
        store.commit(batch_id, events=spark.range(0, 100, 1, 4))
    rows_before = collect_sorted_rows(store.read("events"))
    with patch.object(stored, "write_folder", wraps=stored.write_folder) as write_spy:
        store.compact()
    write_spy.call_args.args[0].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(store.read("events")) == rows_before
        and len(store.read("events").inputFiles()) == 1
    )
