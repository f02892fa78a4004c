"""Test reports against hand-computed results on a small dataset.

All patients, admissions and input lines are synthetic.
"""

import math
from datetime import date, datetime, timedelta

import pytest

from cohortflow import schemas
from cohortflow.plans import cohorts, features, intake, visits
from cohortflow.sources.tables import from_records
from tests.support import collect_sorted_rows

EARLY = datetime(2020, 1, 1)
LATE = datetime(2020, 6, 1)


def date_from_offset(day_offset):
    return None if day_offset is None else date(2012, 1, 1) + timedelta(day_offset)


# Patient 1's index date is day 2970, with events on and just outside both window boundaries.
# Patient 2 is alive and their last event is on day 3000. Patients 3 and 4 have no index date.
EVENTS = [
    (1, "DIAG1", 2970, 1.0),
    (1, "DIAG1", 2970, 1.0),
    (1, "LAB1", 970, 2.0),
    (1, "LAB1", 969, 2.0),
    (1, "DRUG1", 2971, 5.0),
    (1, "DRUG1", 3001, 5.0),
    (2, "DIAG2", 3000, 1.0),
    (2, "DIAG1", 2635, 1.0),
    (2, "PROC1", 2634, 1.0),
    (2, "LAB1", 2000, math.nan),
    (2, None, 2999, 1.0),
    (3, "DIAG2", 10, 1.0),
    (4, "diag1", None, None),
    (None, "DIAG1", 5000, 1.0),
]
MORTALITY_RECORDS = [
    (1, 3100, 1),
    (1, 3000, 0),
    (3, None, 1),
    (5, 100, 1),
    (None, 1, 1),
]
ADMISSIONS = [
    (11, 1, LATE, "train"),
    (12, 1, EARLY, "train"),
    (13, 1, None, "train"),
    (21, 2, EARLY, "train"),
    (22, 2, LATE, "test"),
    (32, 3, EARLY, "test"),
    (31, 3, EARLY, "test"),
]
DIAGNOSES = [
    (99, "999", "train"),
    (11, "4019", "train"),
    (11, "4011", "train"),
    (12, "E8123", "train"),
    (12, "V0123", "train"),
    (21, None, "train"),
    (22, "4019", "test"),
    (31, "250", "test"),
    (11, "250", "test"),
    (98, "777", "train"),
]
OUTCOMES = [(1, 0, "train"), (1, 1, "train"), (2, None, "train"), (2, 1, "test")]
EVENT_LINES = [
    "patient_id,event_id,event_description,timestamp,value",
    "1,DIAG1,x,2020-01-01,1",
    '1,LAB1,"a, ""b""",,2.5e-1',
    "",
    '1,"open,x,2020-01-01,1',
    "x,DIAG1,x,2020-02-30,nan",
    "1,DIAG1,x,2020-02-30,nan",
    "1,DIAG1,x,,nan",
]
INPUT_FILES = [
    ("sent.csv", "events", EVENT_LINES),
    ("again.csv", "events", EVENT_LINES),
    ("reversed.csv", "events", EVENT_LINES[::-1]),
    ("deaths.csv", "mortality", ["1,2020-01-01,1", "1,2020-01-01,1.0"]),
    ("bills.csv", "billing", ["1,2"]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = [
        (name, feed, EARLY, text)
        for name, feed, file_lines in INPUT_FILES
        for text in file_lines
    ]
    tables = {
        "patient_events": [
            (
                patient_id,
                code,
                None,
                date_from_offset(day_offset),
                value,
                EARLY + timedelta(i),
            )
            for i, (patient_id, code, day_offset, value) in enumerate(EVENTS)
        ],
        "mortality_events": [
            (patient_id, date_from_offset(day_offset), label)
            for patient_id, day_offset, label in MORTALITY_RECORDS
        ],
        "event_feature_map": [(1, "DIAG1"), (2, "LAB1"), (3, "PROC1")],
        "admissions": [
            (hadm_id, subject_id, admit_time, None, split)
            for hadm_id, subject_id, admit_time, split in ADMISSIONS
        ],
        "diagnoses_icd": [
            (i, hadm_id, 1, *rest) for i, (hadm_id, *rest) in enumerate(DIAGNOSES)
        ],
        "subject_outcomes": [(i, *outcome) for i, outcome in enumerate(OUTCOMES)],
        "icd_code_map": [("V01", 0), ("401", 1), ("E812", 2), ("250", 3)],
        "landing_lines": [(i, *line) for i, line in enumerate(lines)],
    }
    path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        from_records(spark, rows, schemas.TABLES[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_codes_are_ranked_by_frequency_then_name(spark, folder):
    assert collect_sorted_rows(cohorts.code_frequencies(spark, folder)) == [
        ("alive", "DIAG1", "DIAG", 1, 1, 0.5, 1),
        ("alive", "DIAG2", "DIAG", 1, 1, 0.5, 2),
        ("alive", "LAB1", "LAB", 1, 1, 0.5, 1),
        ("dead", "DIAG1", "DIAG", 2, 1, 0.5, 1),
        ("dead", "DIAG2", "DIAG", 1, 1, 0.5, 2),
        ("dead", "DRUG1", "DRUG", 2, 1, 0.5, 1),
        ("dead", "LAB1", "LAB", 2, 1, 0.5, 1),
    ]


def test_cohort_union_contains_each_event_with_patient_id_once(spark, folder):
    counts_df = (
        cohorts.union_cohorts(spark, folder).groupBy("patient_id", "cohort").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (1, "dead", 6),
        (2, "alive", 5),
        (3, "dead", 1),
        (4, "alive", 1),
    ]


def test_attrition_reports_remaining_counts_per_stage(spark, folder):
    remaining_counts = {
        "alive": [(6, 2), (5, 1), (5, 1), (5, 1), (3, 1), (2, 1), (1, 1)],
        "dead": [(7, 2), (6, 1), (4, 1), (3, 1), (3, 1), (3, 1), (3, 1)],
    }
    assert collect_sorted_rows(features.cohort_attrition(spark, folder)) == [
        (cohort, stage, *counts)
        for cohort in remaining_counts
        for stage, counts in enumerate(remaining_counts[cohort])
    ]


def test_window_sweep_bounds_are_inclusive(spark, folder):
    assert collect_sorted_rows(features.window_sweep(spark, folder)) == [
        (0, 365, 5, 2, 1, 3, 4),
        (0, 1000, 6, 2, 1, 4, 5),
        (0, 2000, 6, 2, 1, 4, 5),
        (30, 365, 4, 2, 1, 2, 3),
        (30, 1000, 5, 2, 1, 3, 4),
        (30, 2000, 6, 2, 1, 4, 5),
        (90, 365, 2, 1, 0, 2, 2),
        (90, 1000, 3, 1, 0, 3, 3),
        (90, 2000, 5, 2, 1, 4, 4),
    ]


def test_date_arithmetic_returns_window_bounds_and_record_span(spark, folder):
    assert collect_sorted_rows(features.date_arithmetic(spark, folder)) == [
        (1, date_from_offset(970), date_from_offset(2970), 2001),
        (2, date_from_offset(1000), date_from_offset(3000), 1001),
        (3, None, None, 0),
        (4, None, None, 0),
        (5, date_from_offset(-1930), date_from_offset(70), 0),
    ]


def test_invalid_events_are_counted_per_category(spark, folder):
    assert collect_sorted_rows(intake.event_quality_report(spark, folder)) == [
        ("DIAG", 6, 1, 0, 0, 0, 1),
        ("DRUG", 2, 0, 0, 0, 1, 0),
        ("LAB", 3, 0, 0, 1, 0, 0),
        ("missing", 1, 0, 0, 0, 0, 0),
        ("other", 2, 0, 1, 1, 0, 0),
    ]


def test_visit_integrity_violations_are_reported_per_split(spark, folder):
    assert collect_sorted_rows(intake.visit_integrity_report(spark, folder)) == [
        ("conflicting_labels", "train", 1),
        ("no_admission", "test", 11),
        ("no_admission", "train", 98),
        ("no_admission", "train", 99),
        ("no_diagnoses", "test", 32),
        ("no_diagnoses", "train", 13),
        ("no_label", "test", 3),
        ("no_label", "train", 2),
        ("several_splits", "test", 2),
        ("several_splits", "train", 2),
        ("unordered_visits", "test", 3),
        ("unordered_visits", "train", 1),
    ]


def test_file_audit_counts_first_error_per_line_and_requires_same_order_for_duplicates(
    spark, folder
):
    assert collect_sorted_rows(intake.landing_file_audit(spark, folder)) == [
        ("again.csv", "events", 8, 1, 2, 1, 1, 1, 2, "sent.csv"),
        ("deaths.csv", "mortality", 2, 0, 0, 0, 0, 1, 1, None),
        ("reversed.csv", "events", 8, 1, 2, 1, 1, 1, 2, None),
        ("sent.csv", "events", 8, 1, 2, 1, 1, 1, 2, None),
    ]


def test_feature_dimension_uses_max_code_index_in_training_admissions(spark, folder):
    assert collect_sorted_rows(visits.feature_dimension(spark, folder)) == [
        ("test", 4, 2, 3, 2, 1, 1, 2),
        ("train", 4, 2, 4, 3, 4, 1, 2),
    ]


def test_visits_are_numbered_by_time_with_nulls_last(spark, folder):
    numbered_df = visits.number_visits(spark, folder).select("hadm_id", "visit_no")
    assert dict(collect_sorted_rows(numbered_df)) == {
        12: 1,
        11: 2,
        13: 3,
        21: 1,
        22: 1,
        31: 1,
        32: 2,
    }


def test_visit_batches_are_sorted_longest_first_and_padded(spark, folder):
    assert collect_sorted_rows(visits.pad_visit_batches(spark, folder)) == [
        ("test", 2, 0, 1, 1, [[1], []]),
        ("test", 3, 0, 0, 2, [[3], []]),
        ("train", 1, 0, 0, 3, [[0, 2], [1], []]),
        ("train", 2, 0, 1, 1, [[], [], []]),
    ]
