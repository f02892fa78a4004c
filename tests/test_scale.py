"""Scalability tests for salted joins, distributed row numbering, pruning and scratch storage."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortflow.jobs import reports
from cohortflow.learning import linear
from cohortflow.operators import joins, visits
from cohortflow.operators.cohorts import (
    code_counts,
    patient_summary,
    summary_and_code_counts,
)
from cohortflow.operators.joins import BROADCAST_ROWS_CONF_KEY, lookup_join
from cohortflow.operators.ordering import (
    add_file_order_row_number,
    add_row_number,
    sort_rows,
)
from cohortflow.plans import cohorts, features, samples, scoring
from cohortflow.sources import files
from cohortflow.sources.tables import from_arrays, load_event_log
from cohortflow.workspace import (
    ScratchScope,
    frees_scratch,
    materialize,
    run_concurrently,
    get_checkpoint_dir,
)
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    collect_sorted_rows,
    settings,
    write_lines,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 = 1 THEN NULL ELSE id % 997 END AS key"
    return spark.range(0, 30_000, 1, 16).selectExpr(key_expr)


@pytest.fixture
def without_coalescing(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, NO_BROADCASTS):
        yield


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "method"), [(100, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_salted_join_matches_unsalted_join(spark, skewed, capsys, how, limit, method):
    lookup_df = spark.range(1, 1200, 2).selectExpr("id AS key", "id * 10 AS payload")
    with settings(spark, {BROADCAST_ROWS_CONF_KEY: limit}):
        joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert method in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_splits_hot_key_across_partitions(
    spark, skewed, without_broadcasts, without_coalescing
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS payload")
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.33
    assert max_partition_fraction(lookup_join(skewed, lookup_df, "key")) < 0.25


@pytest.mark.parametrize("n_hot", [0, 1, 3, joins.MAX_HOT_KEYS])
def test_salt_count_is_resolved_per_hot_key(spark, n_hot):
    keys = [-(2**63), 2**63 - 1, *range(-5, joins.MAX_HOT_KEYS)]
    salt_counts = {key: 2 + i * 1022 % 3375 for i, key in enumerate(keys[:n_hot])}
    keys_df = from_arrays(spark, _key=keys).repartition(2)
    keys_df = keys_df.selectExpr(
        "_key", f"{joins._salt_count_sql(salt_counts)} AS salts"
    )
    assert dict(keys_df.collect()) == {key: salt_counts.get(key, 1) for key in keys}


def test_lookup_is_broadcast_only_within_row_limit(spark, skewed, capsys):
    def lookup_is_broadcast():
        lookup_df = spark.range(10).selectExpr("id AS key", "id AS payload")
        plan = get_query_plan(lookup_join(skewed, lookup_df, "key"), capsys)
        return bool(re.search(r"\) BroadcastExchange\nInput .*payload", plan))

    assert lookup_is_broadcast()
    with settings(spark, NO_BROADCASTS):
        assert not lookup_is_broadcast()


def test_sort_splits_duplicate_keys_across_partitions(skewed, without_coalescing):
    sorted_df = sort_rows(skewed.dropna(), "key")
    keys = [row.key for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert max_partition_fraction(sorted_df) < 0.25


@pytest.mark.parametrize("within", [[], ["part"]])
def test_add_row_number_matches_window_function(spark, without_coalescing, within):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "id", "if(id % 3 = 0, 40, id % 90) AS part"
    )
    expected = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("id")))
    numbered_df = add_row_number(df, "n", [F.desc("id")], within=within, start=1)
    assert_same_rows(numbered_df, df.withColumn("n", expected))
    assert add_row_number(df.limit(0), "n", ["id"], within=within).isEmpty()


def test_file_order_is_preserved_across_files_and_input_splits(spark, tmp_path):
    for name, numbers in {
        "b": range(10, 3000),
        "a": range(10),
        "c": range(3000, 3500),
    }.items():
        write_lines(tmp_path / name, numbers)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        numbered_df = add_file_order_row_number(spark.read.text(str(tmp_path)), "n")
    assert collect_sorted_rows(numbered_df.selectExpr("n", "int(value)")) == [
        (n, n) for n in range(3500)
    ]


@pytest.mark.parametrize("plan", [cohorts.patient_summary, features.map_features])
def test_event_scans_prune_unused_columns(spark, data_dir, capsys, plan):
    assert "event_description" not in get_query_plan(plan(spark, data_dir), capsys)


def test_salted_join_prunes_unused_columns(spark, data_dir, without_broadcasts, capsys):
    plan = get_query_plan(features.distinct_labels(spark, data_dir), capsys)
    assert "_salt" in plan and "event_description" not in plan


def test_missing_value_filter_is_pushed_down(spark, data_dir, capsys):
    assert "LessThanOrEqual(event_value" in get_query_plan(
        features.map_features(spark, data_dir), capsys
    )


def test_samples_are_filtered_before_parsing_and_parsed_once(spark, data_dir, capsys):
    test_df = samples.well_formed_samples(spark, data_dir).where("data_split = 'test'")
    plan = get_query_plan(test_df, capsys)
    assert "EqualTo(data_split,test)" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "plan", [features.sparse_vectors, scoring.roc_auc, scoring.score_ensemble]
)
def test_features_and_linear_scores_stay_in_the_jvm(spark, data_dir, capsys, plan):
    query_plan = get_query_plan(plan(spark, data_dir), capsys)
    assert not [
        keyword
        for keyword in ("Python", "NestedLoop", "SinglePartition")
        if keyword in query_plan
    ]


@pytest.mark.parametrize("plan", [scoring.score_linear, scoring.score_ensemble])
def test_linear_scoring_avoids_joins_and_aggregations(spark, data_dir, capsys, plan):
    assert not re.search(
        "Join|Aggregate", get_query_plan(plan(spark, data_dir), capsys)
    )


def test_scoring_plan_size_is_independent_of_weight_count(spark, capsys):
    samples_df = spark.range(20_000).selectExpr(
        "id", "array(1, id * 50) idxs", "array(2D, 1D) vals"
    )
    plans = []
    for num_features in (2, 1_000_000):
        scored_df = linear.score_models(
            samples_df, linear.models_from_matrix(spark, [range(num_features)])
        )
        plans.append(get_query_plan(scored_df, capsys))
    assert scored_df.where("margin = 2 + id * 50").count() == 20_000
    assert abs(len(plans[1]) - len(plans[0])) < 200
    assert "_models" not in plans[1]


def test_features_are_exported_in_order(spark, data_dir):
    keys = [row[:2] for row in features.sort_features(spark, data_dir).collect()]
    assert keys == sorted(keys)


def test_skewed_subject_and_admission_are_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(visits, "PIECE_VISITS", 7)
    monkeypatch.setattr(visits, "PIECE_DIAGNOSES", 10)
    df = spark.range(300).selectExpr(
        "id", "'train' AS data_split", "if(id % 3 = 0, 0, id) hot"
    )
    admissions_df = df.selectExpr(
        "data_split",
        "id AS hadm_id",
        "hot AS subject_id",
        "timestamp_seconds(-id) AS admittime",
    )
    diagnoses_df = df.selectExpr(
        "*", "id AS row_id", "hot AS hadm_id", "string(id) AS icd9_code"
    )
    codemap_df = df.selectExpr("string(id) AS icd_root", "299 - id AS idx")
    encoded_df = visits.encode_visits(
        visits.add_visit_number(admissions_df), diagnoses_df, codemap_df
    )
    chunks_df = materialize(visits.build_sequence_pieces(encoded_df))
    assert chunks_df.selectExpr("max(size(visits))").first()[0] == 7
    skewed_subject = visits.merge_pieces(chunks_df).where("subject_id = 0").first()
    assert (skewed_subject.visit_count, skewed_subject.visits) == (
        100,
        [[]] * 99 + [list(range(299, 0, -3))],
    )


def test_cohort_report_skips_csv_hot_key_scan_and_leaves_views_queryable(
    spark, tmp_path, monkeypatch, capsys, without_broadcasts
):
    scanned_files = []
    original_hot_keys = joins._hot_keys

    def record_hot_key_scan(df, key_hash):
        scanned_files.extend(df.inputFiles())
        return original_hot_keys(df, key_hash)

    monkeypatch.setattr(joins, "_hot_keys", record_hot_key_scan)
    lines = [f"{n % 3 and n},DIAG1,cough,2020-01-01,1.0" for n in range(900)]
    events_path = write_lines(tmp_path / "events.csv", lines)
    deaths_path = write_lines(tmp_path / "deaths.csv", ["0,2021-01-01,1"])
    reports.cohort_report(spark, events_path, deaths_path, str(tmp_path / "report"))
    assert not scanned_files
    assert [spark.table(view).count() for view in ("dead_events", "alive_events")] == [
        300,
        600,
    ]
    spark.table("dead_events").explain()
    assert re.search(
        r"hashpartitioning\(patient_id#\w+, salt#", capsys.readouterr().out
    )


def test_summary_and_code_counts_materializes_only_aggregates(spark, awkward_dir):
    events_df, deaths_df = load_event_log(spark, awkward_dir)
    with ScratchScope(spark) as scratch:
        summary_df, code_counts_df = summary_and_code_counts(events_df, deaths_df)
        assert_same_rows(summary_df, patient_summary(events_df, deaths_df))
        assert_same_rows(code_counts_df, code_counts(events_df, deaths_df))
        assert (
            spark.read.parquet(*scratch.folders).count()
            == summary_df.count() + code_counts_df.count()
        )


def test_job_cleans_up_scratch_data_except_its_result(spark):
    intermediate_dfs = []

    @frees_scratch
    def run_job(session):
        intermediate_dfs.extend(
            run_concurrently(session, [lambda: materialize(session.range(5))])
        )
        return materialize(intermediate_dfs[0].where("id < 3"))

    with ScratchScope(spark) as outer_scope:
        assert run_job(spark).count() == 3 and len(outer_scope.folders) == 1
        assert not any(
            files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
        )
    assert not outer_scope.folders


def test_directory_created_by_another_run_is_not_removed(spark, tmp_path):
    assert not files.create_owned_folder(spark, str(tmp_path))
    assert not files.remove_owned_folder(spark, str(tmp_path)) and tmp_path.exists()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_temporary_folder(spark, str(tmp_path))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
