"""Test the report, sample and sequence jobs on synthetic files against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from cohortflow import cli, schemas
from cohortflow.jobs import reports, samples
from cohortflow.operators import quality, signals
from cohortflow.plans import features, scoring, visits
from cohortflow.sources.exports import get_split_folders
from cohortflow.sources.svmlight import (
    SampleFolder,
    write_both_forms,
    write_sample_folders,
)
from cohortflow.sources.tables import load_table
from cohortflow.workspace import ScratchScope
from tests.support import (
    NO_BROADCASTS,
    read_folder_lines,
    collect_sorted_rows,
    settings,
    write_lines,
)

EVENTS = [
    "1,DIAG1,a day too early,2009-12-31,1.0",
    "1,DIAG1,first day of the window,2010-01-01,1.0",
    "1,DRUG1,last day of the window,2015-06-24,3.0",
    '1,LAB1,"counted, not summed",2015-06-24,7.5',
    "1,LAB1,a day too late,2015-06-25,9.0",
    "2,DIAG1,repeat,2014-03-01,1.0",
    "2,DIAG1,repeat,2014-03-01,1.0",
    "2,DRUG1,plain,2014-03-05,1.0",
    "2,LAB1,sets the index date without a value,2014-03-10,",
    "3,LAB1,plain,2013-05-01,2.0",
    "3,LAB1,plain,2013-05-03,4.0",
    "3,PROC1,another category,2013-05-03,1.0",
    "4,DIAG1,follows the index date,2012-02-01,1.0",
]
DEATHS = ["1,2015-07-24,1", "4,2012-02-10,1", "5,2011-01-31,1"]
RANKING_HEADER = "patient_id,label,probability,risk_rank"


@pytest.fixture
def headerless(tmp_path):
    return write_lines(tmp_path / "events", EVENTS), write_lines(
        tmp_path / "deaths", DEATHS
    )


@pytest.fixture
def extract(tmp_path):
    folder = tmp_path / "extract"
    write_lines(
        folder / "events.csv", ["patient_id,event_id,text,timestamp,value", *EVENTS]
    )
    write_lines(
        folder / "mortality_events.csv", ["patient_id,timestamp,label", *DEATHS]
    )
    write_lines(
        folder / "event_feature_map.csv",
        ["idx,event_id", "1,DIAG1", "2,DRUG1", "3,LAB1"],
    )
    return str(folder)


def test_cohort_report_writes_twelve_folders(spark, headerless, tmp_path):
    output_dir = tmp_path / "out"
    write_lines(output_dir / "event_count_alive/part-stale", ["from an earlier run"])
    report_df = reports.cohort_report(spark, *headerless, str(output_dir))
    assert {
        folder.name: read_folder_lines(folder) for folder in output_dir.iterdir()
    } == {
        "event_count_alive": ["3.5,3,4"],
        "event_count_dead": ["3.0,1,5"],
        "encounter_count_alive": ["2.5,2.5,2,3"],
        "encounter_count_dead": ["2.5,2.5,1,4"],
        "record_length_alive": ["5.5,5.5,2,9"],
        "record_length_dead": ["1001.0,1001.0,0,2002"],
        "common_diag_alive": ["DIAG1,2"],
        "common_diag_dead": ["DIAG1,3"],
        "common_lab_alive": ["LAB1,3"],
        "common_lab_dead": ["LAB1,2"],
        "common_med_alive": ["DRUG1,1"],
        "common_med_dead": ["DRUG1,1"],
    }
    assert len(collect_sorted_rows(report_df)) == 28
    assert ("record_length", "dead", "median", 1001.0) in collect_sorted_rows(report_df)


def test_cli_saves_event_statistics(spark, extract, tmp_path):
    cli.main(["event_statistics", extract, "--save", f"{tmp_path}/out"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").where("cohort = 'dead'")
    ) == [
        ("encounter_count", "dead", 2, 1, 4, 2.5),
        ("event_count", "dead", 2, 1, 5, 3.0),
        ("record_length", "dead", 2, 0, 2002, 1001.0),
    ]


def test_ad_hoc_sql_can_query_cohort_views(spark, headerless):
    query = "SELECT patient_id, count(*) FROM dead_events GROUP BY ALL"
    assert collect_sorted_rows(reports.cohort_sql(spark, *headerless, query)) == [
        (1, 5),
        (4, 1),
    ]


def test_cli_passes_options_to_plan(spark, awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "plan",
            "index_dates",
            awkward_dir,
            "--gap-days",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    assert "2015-07-23" in capsys.readouterr().out
    output_lines = read_folder_lines(tmp_path, "patient_id,index_date")
    assert output_lines[:3] == ["-5,2020-01-01", "1,2015-07-23", "2,2014-03-10"]


def test_count_samples_writes_samples_and_intermediate_outputs(
    spark, headerless, tmp_path
):
    output_dir = tmp_path / "out"
    samples.count_samples(
        spark, *headerless, str(output_dir), window_days=0, test_share=1.0
    )
    assert len(read_folder_lines(output_dir / "testing")) == 2
    result_df = samples.count_samples(
        spark, *headerless, str(output_dir), test_share=0.5, sort_stages=True
    )
    assert read_folder_lines(output_dir / "samples") == [
        "1 0:0.500000 1:1.000000 2:0.500000",
        "0 0:1.000000 1:1.000000",
        "0 2:1.000000 3:1.000000",
    ]
    for split in ("train", "test"):
        assert read_folder_lines(output_dir / f"{split}ing") == [
            r[2] for r in collect_sorted_rows(result_df) if r[3] == split
        ]
    assert read_folder_lines(output_dir / "vocabulary") == [
        "0 DIAG1",
        "1 DRUG1",
        "2 LAB1",
        "3 PROC1",
    ]
    assert "4,DIAG1,1.0,1,-21" in read_folder_lines(
        output_dir / "labelled_events/cohort=dead"
    )
    assert "2,LAB1,,0,0" in read_folder_lines(
        output_dir / "labelled_events/cohort=alive"
    )
    assert len(read_folder_lines(output_dir / "filtered_events")) == 9
    assert "2,DIAG1,2" in read_folder_lines(output_dir / "counted_features")
    assert read_folder_lines(output_dir / "indexed_features")[:4] == [
        "1,0,1",
        "1,1,1",
        "1,2,1",
        "2,0,2",
    ]
    assert "1,0,0.5" in read_folder_lines(output_dir / "scaled_features")


def test_typed_samples_writes_samples_and_intermediate_outputs(
    spark, extract, tmp_path
):
    output_dir = tmp_path / "out"
    samples.typed_samples(spark, extract, str(output_dir), sort_stages=True)
    expected = [
        "1 1:0.500000 2:1.000000 3:0.500000",
        "0 1:1.000000 2:0.333333",
        "0 3:1.000000",
    ]
    assert read_folder_lines(output_dir / "samples") == expected
    assert read_folder_lines(output_dir / "samples_with_ids") == [
        f"{n} {line}" for n, line in enumerate(expected, 1)
    ]
    index_dates = read_folder_lines(output_dir / "index_dates", "patient_id,index_date")
    assert index_dates[3:] == ["4,2012-01-11", "5,2011-01-01"]
    assert "2,LAB1," in read_folder_lines(
        output_dir / "filtered_events", "patient_id,event_id,value"
    )
    feature_lines = read_folder_lines(
        output_dir / "features", "patient_id,feature_id,feature_value"
    )
    assert feature_lines[:2] == ["1,1,0.5", "1,2,1.0"]


def test_salted_sample_job_retains_only_result_scratch_table(
    spark, headerless, tmp_path
):
    with settings(spark, NO_BROADCASTS), ScratchScope(spark) as scratch:
        result_df = samples.count_samples(spark, *headerless, f"{tmp_path}/out")
        assert [row[:2] for row in collect_sorted_rows(result_df)] == [
            (1, 1),
            (2, 0),
            (3, 0),
        ]
        assert len(scratch.folders) == 1
    assert len(read_folder_lines(tmp_path / "out/labelled_events/cohort=alive")) == 7
    assert len(read_folder_lines(tmp_path / "out/labelled_events/cohort=dead")) == 6


def test_samples_with_and_without_ids_are_sorted_across_part_files(spark, tmp_path):
    unsorted_df = spark.range(0, 1000, 1, 4).selectExpr("id * 7 % 1000 AS patient_id")
    lines_df = unsorted_df.selectExpr("*", "concat('1 0:', patient_id) AS line_text")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_both_forms(lines_df, f"{tmp_path}/plain", f"{tmp_path}/named")
    assert len(list(tmp_path.glob("plain/part-*"))) > 1
    assert read_folder_lines(tmp_path / "plain") == [f"1 0:{n}" for n in range(1000)]
    assert read_folder_lines(tmp_path / "named") == [
        f"{n} 1 0:{n}" for n in range(1000)
    ]


def test_additional_sample_folders_do_not_rescan_source(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def permute_id(row_id):
        rows_read.add(1)
        return row_id * 7 % 1000

    patients_df = spark.range(0, 1000, 1, 4).select(
        permute_id("id").alias("patient_id")
    )
    split_expr = "if(patient_id % 5 = 0, 'test', 'train') AS data_split"
    lines_df = patients_df.selectExpr(
        "*", "concat('1 0:', patient_id) AS line_text", split_expr
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_sample_folders(lines_df, [SampleFolder(f"{tmp_path}/alone")])
        single_folder_rows_read = rows_read.value
        write_sample_folders(
            lines_df, [SampleFolder(f"{tmp_path}/all"), *get_split_folders(tmp_path)]
        )
    assert rows_read.value == 2 * single_folder_rows_read
    expected = [f"1 0:{n}" for n in range(1000)]
    assert read_folder_lines(tmp_path / "all") == expected
    assert read_folder_lines(tmp_path / "testing") == expected[::5]
    assert read_folder_lines(tmp_path / "training") == [
        line for n, line in enumerate(expected) if n % 5
    ]


def test_build_codemap_accepts_custom_roll_up(spark, awkward_dir):
    codemap_df = visits.build_codemap(
        spark, awkward_dir, roll_up=lambda code: code.substr(1, 1)
    )
    assert collect_sorted_rows(codemap_df.select("idx", "icd_root"))[:3] == [
        (0, "4"),
        (1, "E"),
        (2, "V"),
    ]


def test_dense_visit_vectors_are_written(spark, awkward_dir, tmp_path):
    sparse_df = visits.multi_hot_visits(spark, awkward_dir, str(tmp_path))
    expected = [
        (*ids, [int(n in idxs) for n in range(5)])
        for *ids, _, idxs in collect_sorted_rows(sparse_df)
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("plan", "folder", "header", "key"),
    [
        (
            features.label_events,
            "cohort=dead",
            None,
            lambda row: (int(row[0]), row[1].encode()),
        ),
        (features.count_features, "", None, lambda row: (int(row[0]), int(row[1]))),
        (scoring.score_patients, "", RANKING_HEADER, lambda row: int(row[3])),
        (scoring.write_predictions, "", "patient_id,label", lambda row: int(row[0])),
    ],
)
def test_exports_are_sorted_across_part_files(
    spark, data_dir, tmp_path, plan, folder, header, key
):
    plan(spark, data_dir, str(tmp_path))
    sort_keys = [
        key(line.split(",")) for line in read_folder_lines(tmp_path / folder, header)
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_train_fitted_features_do_not_leak_test_data(spark, data_dir, tmp_path):
    features_pdf = features.train_fitted_features(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert features_pdf.groupby("patient_id").data_split.nunique().max() == 1
    train_maxima = (
        features_pdf[features_pdf.data_split == "train"]
        .groupby("event_id")
        .event_count.max()
    )
    vocabulary = {
        code: idx for idx, code in enumerate(sorted(train_maxima.index, key=str.encode))
    }
    assert features_pdf.idx.equals(features_pdf.event_id.map(vocabulary))
    assert features_pdf.feature_value.equals(
        features_pdf.event_count / features_pdf.event_id.map(train_maxima)
    )
    assert features_pdf.idx.isna().any() and features_pdf.feature_value.max() > 1
    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path)).select("event_id", "idx")
            )
        )
        == vocabulary
    )


def test_feature_map_coverage(spark, awkward_dir):
    events_df = load_table(spark, awkward_dir, "patient_events")
    feature_map_df = load_table(spark, awkward_dir, "event_feature_map")
    report_df = quality.feature_map_coverage(events_df, feature_map_df)
    coverage = {code: rest for code, *rest in collect_sorted_rows(report_df)}
    assert coverage["DIAG1"] == [1, "mapped", 134, 5]
    assert coverage["diag1"] == [None, "unmapped", 1, 1]
    assert coverage["LAB9"] == [7, "unused", 0, 0]


@pytest.mark.parametrize("entries", [[(1, "A"), (1, "B")], [(1, "A"), (2, "A")]])
def test_check_feature_map_rejects_duplicates(spark, entries):
    with pytest.raises(ValueError, match="repeats"):
        quality.check_feature_map(spark.createDataFrame(entries, schemas.FEATURE_MAP))


def test_prepare_signals_reshapes_valid_and_rejects_invalid_segments(
    spark, awkward_dir
):
    segments_df = load_table(spark, awkward_dir, "eeg_segments")
    valid_df, rejected_df = signals.prepare_signals(segments_df, *signals.LAYOUTS)
    reason_counts = dict(collect_sorted_rows(rejected_df.groupBy("reason").count()))
    assert reason_counts == {
        "unreadable": 1,
        "wrong_length": 3,
        "bad_reading": 4,
        "bad_class": 3,
    }
    for row in valid_df.collect():
        assert row.channel_first == [row.flat] and row.time_first == [
            [x] for x in row.flat
        ]
        assert row.label in range(5)
    with pytest.raises(ValueError, match="unknown layout"):
        signals.prepare_signals(segments_df, "sideways")
