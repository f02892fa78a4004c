"""Test readers, writers and stored tables. All rows, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cohortflow import schemas
from cohortflow.plans import intake, samples
from cohortflow.sources import catalog, delimited, exports, stored, svmlight
from cohortflow.sources.deliveries import parse_feed, read_delivered_lines
from cohortflow.sources.models import LinearModels, load_models, save_models
from cohortflow.sources.screening import RejectedInputError
from cohortflow.sources.stored import BatchLog, KeyedTable
from tests.awkward_tables import EVENTS
from tests.support import (
    assert_same_rows,
    read_folder_lines,
    collect_sorted_rows,
    write_lines,
)

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


@pytest.mark.parametrize("header", [False, True])
def test_events_round_trip_through_csv(spark, tmp_path, header):
    events_df = spark.createDataFrame(
        [e for e in EVENTS if e[2] != "two\nlines"], schemas.EVENTS
    )
    delimited.write_delimited(events_df, str(tmp_path), header=header)
    assert_same_rows(
        delimited.read_events(spark, str(tmp_path), header=header), events_df
    )


def test_invalid_date_raises_in_strict_mode_and_is_null_in_permissive_mode(
    spark, tmp_path
):
    path = write_lines(
        tmp_path / "deaths.csv", ["1,2020-01-02,1", "2,someday,1", r"3,\N,"]
    )
    permissive_df = delimited.read_mortality(spark, path, strict=False)
    assert collect_sorted_rows(permissive_df) == [
        (1, date(2020, 1, 2), 1),
        (2, None, 1),
        (3, None, None),
    ]
    with pytest.raises(SPARK_EXCEPTIONS):
        delimited.read_mortality(spark, path).collect()


def test_parses_common_missing_value_markers(spark, tmp_path):
    def read_values(*values, strict=True):
        path = write_lines(
            tmp_path / "events.csv", [f"1,LAB1,,,{value}" for value in values]
        )
        events_df = delimited.read_events(spark, path, strict=strict)
        return [str(row.event_value) for row in events_df.collect()]

    assert read_values("2.5", "nan", "NaN", "-inf", "Infinity") == [
        "2.5",
        "nan",
        "nan",
        "-inf",
        "inf",
    ]
    assert read_values("", '""', "NA", "NULL", r"\N") == ["None"] * 5
    assert read_values("high", strict=False) == ["None"]
    with pytest.raises(SPARK_EXCEPTIONS, match="not a number: high"):
        read_values("high")


def test_visit_files_are_read_by_header_name(spark, tmp_path):
    split_dir = tmp_path / "train"
    admission_lines = [
        "NOTE,ADMITTIME,SUBJECT_ID,HADM_ID",
        "x,2020-01-02 03:04:05,1,10",
    ]
    write_lines(split_dir / "ADMISSIONS.csv", admission_lines)
    write_lines(
        split_dir / "DIAGNOSES_ICD.csv", ['"ICD9_CODE","HADM_ID"', "0389,10", "0010,10"]
    )
    write_lines(split_dir / "MORTALITY.csv", ["ROW_ID,MORTALITY,SUBJECT_ID", "8,1,1"])
    admissions_df, diagnoses_df, outcomes_df = delimited.read_visit_tables(
        spark, str(tmp_path)
    )
    assert collect_sorted_rows(admissions_df) == [
        (10, 1, datetime(2020, 1, 2, 3, 4, 5), "train")
    ]
    assert collect_sorted_rows(diagnoses_df) == [
        (0, 10, "0389", "train"),
        (1, 10, "0010", "train"),
    ]
    assert collect_sorted_rows(outcomes_df) == [(8, 1, 1, "train")]
    with pytest.raises(FileNotFoundError):
        delimited.read_visit_tables(spark, str(split_dir))


def test_malformed_signal_rows_have_null_readings(spark, tmp_path):
    lines = ["X1,X2,y", "1,2.5,3", "1,2", "1,2,3,4", "1,high,3", ",2,"]
    segments_df = delimited.read_signals(
        spark, write_lines(tmp_path / "eeg.csv", lines), length=2
    )
    malformed_rows = [(n, None, None) for n in (1, 2, 3)]
    assert collect_sorted_rows(segments_df) == [
        (0, [1.0, 2.5], 3),
        *malformed_rows,
        (4, [None, 2.0], None),
    ]


def test_sample_files_without_ids_are_numbered_by_line(spark, tmp_path):
    path = write_lines(tmp_path / "samples", ["1 2:1 0:0.5 ", "1 3:1", "0"])
    accepted_df, rejected_df = svmlight.read_svmlight(spark, path, num_features=3)
    assert collect_sorted_rows(accepted_df) == [
        (0, 1, [0, 2], [0.5, 1.0]),
        (2, 0, [], []),
    ]
    assert collect_sorted_rows(rejected_df.select("line_text", "reason")) == [
        ("1 3:1", "bad_index")
    ]


def test_rejects_line_with_missing_id(spark, tmp_path):
    path = write_lines(
        tmp_path / "samples", [" -7\t1 2:1", "1.0 2:1", "1 2:1", "8", ""]
    )
    accepted_df, rejected_df = svmlight.read_svmlight(spark, path, with_ids=True)
    assert collect_sorted_rows(accepted_df) == [(-7, 1, [2], [1.0])]
    assert rejected_df.count() == 4


def test_write_svmlight_sorts_and_overwrites_output(
    spark, data_dir, awkward_dir, tmp_path
):
    samples.write_svmlight(spark, awkward_dir, str(tmp_path))
    written_df = samples.write_svmlight(spark, data_dir, str(tmp_path))
    expected = [
        text for _, split, text in collect_sorted_rows(written_df) if split == "train"
    ]
    assert read_folder_lines(tmp_path / "with_ids/data_split=train") == expected
    expected_without_ids = [line.split(" ", 1)[1] for line in expected]
    assert (
        read_folder_lines(tmp_path / "without_ids/data_split=train")
        == expected_without_ids
    )


def test_malformed_samples_are_quarantined_with_reasons(spark, awkward_dir, tmp_path):
    accepted_df = samples.read_svmlight(spark, awkward_dir, str(tmp_path))
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path)).select("line_text", "reason")
        )
    )
    expected_reasons = {
        "": "bad_label",
        "1 1:": "bad_pair",
        "1 3190:1": "bad_index",
        "1 1:1e999": "bad_value",
    }
    assert expected_reasons.items() <= reasons.items()
    line_count = spark.read.parquet(f"{awkward_dir}/svmlight_lines.parquet").count()
    assert accepted_df.count() + spark.read.parquet(str(tmp_path)).count() == line_count


def test_delivered_files_are_validated_per_line(spark, tmp_path):
    write_lines(
        tmp_path / "in/a.csv", ["patient_id,timestamp,label", '1,"open,1', "2,,1"]
    )
    write_lines(tmp_path / "in/b.csv", ["3,2025-01-01,"])
    parsed = parse_feed(
        read_delivered_lines(spark, f"{tmp_path}/in", "mortality"), "mortality"
    )
    accepted_df = parsed.quarantine(f"{tmp_path}/out")
    assert collect_sorted_rows(accepted_df.select("line_id", "patient_id")) == [
        (2, 2),
        (3, 3),
    ]
    [rejected_row] = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (rejected_row.line_text, rejected_row.reason) == ('1,"open,1', "bad_fields")
    assert rejected_row.file_name.endswith("a.csv")
    valid_lines_df = read_delivered_lines(spark, f"{tmp_path}/in/b.csv", "mortality")
    assert parse_feed(valid_lines_df, "mortality").strict().count() == 1


def test_strict_mode_raises_on_malformed_line(spark, awkward_dir):
    with pytest.raises(RejectedInputError):
        intake.read_events(spark, awkward_dir, strict=True)


def test_reregistering_tables_replaces_views_and_preserves_files(spark, tmp_path):
    events_path = write_lines(
        tmp_path / "events", ["1,A,,2020-01-01,", "2,B,,,", ",C,,,"]
    )
    for dead_id, alive_id in [(1, 2), (2, 1)]:
        deaths_path = write_lines(
            tmp_path / f"deaths{dead_id}", [f"{dead_id},,0", f"{dead_id},,1", ",,1"]
        )
        catalog.register_tables(spark, events_path, deaths_path)
        assert collect_sorted_rows(spark.sql("SELECT patient_id FROM dead_events")) == [
            (dead_id,)
        ]
        assert collect_sorted_rows(
            spark.sql("SELECT patient_id FROM alive_events")
        ) == [(alive_id,)]
    row_counts = dict(
        collect_sorted_rows(
            catalog.describe_relations(spark).select("relation_name", "row_count")
        )
    )
    assert row_counts == {
        "all_events": 3,
        "deaths": 3,
        "dead_events": 1,
        "alive_events": 1,
    }
    assert len(list(tmp_path.iterdir())) == 3


@pytest.mark.parametrize("rows", [[(1, 0), (1, 0)], [(1, None)], [(None, 1)]])
def test_write_predictions_requires_one_prediction_per_id(spark, tmp_path, rows):
    with pytest.raises(ValueError, match="exactly one prediction"):
        exports.write_predictions(
            spark.createDataFrame(rows, "id int, label int"), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_lines(tmp_path / "notes.txt", ["keep me"])
    for path in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError):
            delimited.write_delimited(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


def make_linear_ensemble(spark, num_members):
    rows = [(model_id, 1, 0.1 * model_id) for model_id in range(num_members)]
    return LinearModels.found_in(
        spark.createDataFrame(rows, schemas.LINEAR_WEIGHTS), width=2
    )


def test_overwriting_larger_ensemble_removes_stale_members(spark, tmp_path):
    for num_members in (5, 2):
        save_models(make_linear_ensemble(spark, num_members), str(tmp_path))
    loaded_models = load_models(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_models.dense()) == [
        (0, 0, 0.0),
        (0, 1, 0.0),
        (1, 0, 0.0),
        (1, 1, 0.1),
    ]


@pytest.mark.parametrize("lost", ["_model.json", "part-*"])
def test_partially_written_model_fails_to_load(spark, tmp_path, lost):
    save_models(make_linear_ensemble(spark, 5), str(tmp_path))
    next(tmp_path.glob(lost)).unlink()
    with pytest.raises(FileNotFoundError):
        load_models(spark, str(tmp_path))


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path))
    batch_log.commit(0, left=spark.range(1), right=spark.range(1))
    failing_df = spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id")
    with pytest.raises(SPARK_EXCEPTIONS):
        batch_log.commit(1, left=spark.range(50, 60), right=failing_df)
    assert collect_sorted_rows(batch_log.read("left")) == [(0, 0)]
    for start in (5, 6):
        batch_log.commit(1, left=spark.range(start, start + 1), right=spark.range(0))
    assert collect_sorted_rows(batch_log.read("left")) == [(0, 0), (5, 1)]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "SNAPSHOT_EVERY", 3)
    table, expected, history = KeyedTable(spark, str(tmp_path), ["key"]), {}, []
    with pytest.raises(FileNotFoundError):
        table.read()
    for changes in [
        {1: 1, 2: 2},
        {2: 5, 3: 3},
        {1: 0},
        {4: 4, 3: 0},
        {},
        {1: 9},
        {2: 0},
    ]:
        changes_df = spark.createDataFrame(list(changes.items()), "key int, amount int")
        table.upsert(changes_df, delete_where="amount = 0")
        expected = {
            key: amount for key, amount in (expected | changes).items() if amount
        }
        history.append(sorted(expected.items()))
    assert [collect_sorted_rows(table.read(version)) for version in range(7)] == history


@pytest.mark.parametrize("with_ids", [False, True])
@pytest.mark.parametrize(("sound", "broken"), [(0, 0), (0, 2), (3, 1)])
def test_load_samples_logs_skipped_line_count(
    spark, tmp_path, caplog, with_ids, sound, broken
):
    lines = ["1 2:0.5"] * sound + ["1 2:"] * broken
    text = "".join(f"{n} " * with_ids + f"{line}\n" for n, line in enumerate(lines))
    (tmp_path / "samples").write_text(text)
    with caplog.at_level("INFO", svmlight.log.name):
        assert (
            svmlight.load_samples(spark, f"{tmp_path}/samples", with_ids, 3).count()
            == sound
        )
    assert f"skipped {broken} lines" in caplog.text
