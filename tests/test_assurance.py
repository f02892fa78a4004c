"""Test backtesting and calibration against reference SQL and hand-computed cases."""

import datetime

import numpy as np
import pytest

from cohortflow import schemas
from cohortflow.jobs import assurance, assurance_sql
from cohortflow.learning import isotonic
from cohortflow.learning.linear import ensemble_members, single_model
from cohortflow.operators.backtest import values_as_of
from cohortflow.sources.models import save_models
from cohortflow.sources.tables import from_arrays, load_table
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    read_folder_lines,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture(params=["sample", "awkward"])
def tables(request, spark, data_dir, awkward_dir):
    with settings(spark, NO_BROADCASTS if request.param == "awkward" else {}):
        yield {"sample": data_dir, "awkward": awkward_dir}[request.param]


def save_tables(spark, tables, select_models, folder):
    save_models(select_models(load_table(spark, tables, "linear_weights")), str(folder))
    return str(folder)


def test_backtest_matches_sql_and_rerun_overwrites_output(spark, tables, tmp_path):
    model_dir = save_tables(spark, tables, single_model, tmp_path / "model")
    out_dir = tmp_path / "out"
    assurance.risk_backtest(
        spark, tables, model_dir, str(out_dir), cutoffs=["2021-06-01"], days_ahead=365
    )
    result = assurance.risk_backtest(spark, tables, model_dir, str(out_dir))
    assert_same_rows(result, run_sql(tables, assurance_sql.BACKTEST_SCORES))
    totals_sql = f"""SELECT cutoff::VARCHAR, count(*)::VARCHAR, sum(label)::VARCHAR
                 FROM ({assurance_sql.BACKTEST_SCORES}) GROUP BY cutoff"""
    summary = [
        line.split(",")
        for line in read_folder_lines(out_dir / "summary", "cutoff,patients,deaths,auc")
    ]
    assert summary and [tuple(row[:3]) for row in summary] == collect_sorted_rows(
        run_sql(tables, totals_sql)
    )
    partitions = sorted(folder.name for folder in out_dir.glob("scores/cutoff=*"))
    assert partitions == [f"cutoff={row[0]}" for row in summary]


def test_values_as_of_cutoff_are_point_in_time_correct(spark):
    cutoff = datetime.date(2020, 6, 10)

    def day(offset):
        return cutoff + datetime.timedelta(offset)

    def make_event(patient_id, event_offset, load_offset, value):
        loaded_at = datetime.datetime.combine(day(load_offset), datetime.time.max)
        return patient_id, "DRUG1", None, day(event_offset), value, loaded_at

    boundary_cases = [
        (0, 0, 1.0),
        (-5, -5, 2.0),
        (-6, -6, 4.0),
        (1, 0, 8.0),
        (-1, 1, 16.0),
    ]
    events = [make_event(1, *case) for case in boundary_cases] + [
        make_event(n, 0, 0, 1.0) for n in (2, 3, 4, 5)
    ]
    deaths = [
        (2, day(0), 1),
        (3, day(3), 0),
        (4, day(4), 1),
        (4, None, 1),
        (5, None, 1),
    ]
    values = values_as_of(
        spark.createDataFrame(events, schemas.TABLES["patient_events"]),
        spark.createDataFrame(deaths, schemas.DEATHS),
        spark.createDataFrame([(1, "DRUG1")], schemas.FEATURE_MAP),
        [day(1), cutoff, cutoff],
        days_ahead=3,
        window_days=5,
    )
    assert collect_sorted_rows(
        values.select("cutoff", "patient_id", "label", "raw_value")
    ) == [
        *((cutoff, 1, 0, 3.0), (cutoff, 3, 1, 1.0), (cutoff, 4, 0, 1.0)),
        *((day(1), 1, 0, 25.0), (day(1), 3, 1, 1.0), (day(1), 4, 1, 1.0)),
    ]


def test_calibration_matches_sql_and_is_reproducible_from_saved_curve(
    spark, tables, tmp_path
):
    model_dir = save_tables(spark, tables, ensemble_members, tmp_path / "model")
    out_dir = f"{tmp_path}/out"
    line_expr = r"concat_ws(' ', patient_id, translate(line_text, '\r\n', '  '))"
    lines = load_table(spark, tables, "svmlight_lines").selectExpr(
        "data_split", line_expr
    )
    lines.write.partitionBy("data_split").text(f"{tmp_path}/samples")
    result = assurance.calibrate_ensemble(
        spark, model_dir, f"{tmp_path}/samples", out_dir
    )
    assert_same_rows(result, run_sql(tables, assurance_sql.CALIBRATED_RISKS))
    reproduced = isotonic.apply_curve(
        result.drop("risk"), assurance.load_curve(spark, out_dir)
    )
    assert_same_rows(reproduced, result)
    validation = result.where("data_split = 'validation'").toPandas()
    assert validation.risk.mean() == pytest.approx(validation.label.mean())
    errors = read_folder_lines(
        f"{out_dir}/errors", "data_split,samples,score_error,risk_error"
    )
    [actual] = [line.split(",")[2:] for line in errors if line.startswith("validation")]
    expected = [
        ((validation[column] - validation.label) ** 2).mean()
        for column in ("score", "risk")
    ]
    assert (
        list(map(float, actual)) == pytest.approx(expected)
        and expected[1] <= expected[0]
    )


def test_curve_is_flat_within_pools_interpolated_between_and_clipped_outside(spark):
    train_df = from_arrays(
        spark, score=[0.2, 0.3, 0.4, 0.6, 0.6], label=[1, 0, 0, 1, 1]
    )
    test_df = from_arrays(spark, score=[0.0, 0.25, 0.4, 0.5, 0.6, 1.0])
    curve = isotonic.fit_isotonic(train_df)
    risks = [
        risk for _, risk in collect_sorted_rows(isotonic.apply_curve(test_df, curve))
    ]
    assert risks == pytest.approx([1 / 3, 1 / 3, 1 / 3, 2 / 3, 1, 1])
    empty_curve_result = isotonic.apply_curve(
        test_df, isotonic.fit_isotonic(train_df.limit(0))
    )
    assert [risk for _, risk in collect_sorted_rows(empty_curve_result)] == [None] * 6


def test_pools_merge_across_all_score_buckets(spark):
    scores = np.linspace(0, 1, 3001)
    curve = isotonic.fit_isotonic(
        from_arrays(spark, score=scores, label=1 * (scores < 0.5))
    )
    assert collect_sorted_rows(curve) == [(0.0, 1.0, 1500 / 3001, 1500 / 3001, 3001)]
