"""Test that segment-parallel SGD converges quickly to sequential SGD and resumes after a crash."""

import math
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.jobs.risk import events_to_ensemble
from cohortflow.jobs.sgd import sgd_ensemble
from cohortflow.learning import arrays, ordered_sgd
from cohortflow.learning.arrays import SparseRows
from cohortflow.learning.sgd import UpdateRule
from cohortflow.learning.shards import SHARD_VALUES, SHARD_VALUES_SETTING
from cohortflow.operators.sampling import bag_samples
from cohortflow.sources.tables import from_records
from cohortflow.workspace import materialize
from tests import brute_force
from tests.brute_force import SAMPLE_SCHEMA, run_sequential_sgd
from tests.support import (
    SimulatedCrash,
    collect_sorted_rows,
    settings,
    crash_before_publish,
    write_lines,
)

WIDTH = 12
SAMPLES = brute_force.generate_samples(300, WIDTH)
RULE = UpdateRule(0.01)


def collect_weights(models):
    return np.reshape(
        [row[-1] for row in collect_sorted_rows(models.weights)], (-1, models.width)
    )


def run_sequential_sgd_per_member(bagged_df, num_members, num_features):
    rows = collect_sorted_rows(bagged_df)
    return [
        run_sequential_sgd([row[:-1] for row in rows if m in row[-1]], num_features)
        for m in range(num_members)
    ]


@pytest.fixture
def bagged(spark):
    return bag_samples(from_records(spark, SAMPLES, SAMPLE_SCHEMA), members=2)


@pytest.fixture
def sweeps():
    with patch.object(ordered_sgd, "_sweep", wraps=ordered_sgd._sweep) as sweep_spy:
        yield sweep_spy


@pytest.mark.parametrize(
    "rule", [RULE, UpdateRule(0.1, 0.02), UpdateRule(0.1, 0.02, "abs")]
)
def test_propagated_errors_match_finite_differences(rule):
    rows = SparseRows.of(
        pa.table(list(zip(*SAMPLES[:40])), ["id", "label", "idxs", "vals"])
    )
    initial_weights = np.random.default_rng(0).normal(size=WIDTH)
    jacobian = np.eye(WIDTH)
    assert (
        rule.apply(initial_weights, rows, jacobian) == rule.apply(initial_weights, rows)
    ).all()
    perturbations = 1e-7 * np.eye(WIDTH)
    central_diffs = [
        rule.apply(initial_weights + delta, rows)
        - rule.apply(initial_weights - delta, rows)
        for delta in perturbations
    ]
    np.testing.assert_allclose(jacobian, np.transpose(central_diffs) / 2e-7, atol=1e-6)


def test_32_segments_converge_within_eight_sweeps(spark, data_root, sweeps):
    samples = brute_force.load_table_samples(
        data_root / "sf0.1", "data_split = 'train'"
    )
    bagged_df = bag_samples(from_records(spark, samples, SAMPLE_SCHEMA), members=1)
    values_per_segment = sum(len(sample[2]) + 1 for sample in samples) // 32 + 1
    models = ordered_sgd.ordered_ensemble(
        bagged_df, 1, RULE, leg_values=values_per_segment
    )
    assert sweeps.call_args_list[0].args[-1] == range(32) and sweeps.call_count <= 8
    expected = run_sequential_sgd_per_member(bagged_df, 1, schemas.FEATURE_WIDTH)
    np.testing.assert_allclose(collect_weights(models), expected, rtol=0, atol=1e-11)


def test_shard_sized_segments_converge_within_eight_sweeps(spark, data_root, sweeps):
    samples = brute_force.load_table_samples(data_root / "sf0.1", "true")
    num_copies = 32 * SHARD_VALUES // sum(len(sample[2]) + 1 for sample in samples)
    samples_df = from_records(spark, samples, SAMPLE_SCHEMA)
    replicated_df = samples_df.withColumn(
        "copy", F.explode(F.lit(list(range(num_copies))))
    )
    replicated_df = replicated_df.withColumn(
        "patient_id", F.xxhash64("patient_id", "copy")
    ).drop("copy")
    bagged_df = materialize(bag_samples(replicated_df, members=1))
    models = ordered_sgd.ordered_ensemble(bagged_df, 1, RULE)
    assert sweeps.call_args_list[0].args[-1] == range(32) and sweeps.call_count <= 8
    assert sum(call.args[-2] is None for call in sweeps.call_args_list) <= 4
    bag = bagged_df.where("size(model_ids) > 0").toArrow().sort_by("patient_id")
    sequential_weights = RULE.apply(np.zeros(schemas.FEATURE_WIDTH), SparseRows.of(bag))
    np.testing.assert_allclose(
        collect_weights(models), [sequential_weights], rtol=0, atol=1e-11
    )


@pytest.mark.parametrize(
    ("shifts", "error"),
    [
        ([math.inf, 1.0, 1e-9], math.inf),
        ([1.0, 0.2, 0.002], 0.0005),
        ([1e-9, 1.0, 1e-9], math.inf),
        ([1.0, 0.1, math.inf], math.inf),
    ],
)
def test_error_bound_requires_two_consecutive_shift_decreases(shifts, error):
    assert ordered_sgd._estimate_remaining_error(shifts) == pytest.approx(
        ordered_sgd.ERROR_SAFETY_FACTOR * error
    )


def test_excessive_learning_rate_still_matches_sequential_sgd(bagged):
    rule = UpdateRule(30.0)
    segmented_models = ordered_sgd.ordered_ensemble(
        bagged, 2, rule, WIDTH, leg_values=200
    )
    sequential_models = ordered_sgd.ordered_ensemble(bagged, 2, rule, WIDTH)
    np.testing.assert_allclose(
        collect_weights(segmented_models),
        collect_weights(sequential_models),
        equal_nan=False,
    )


def test_interrupted_fit_resumes_from_last_converged_segment(bagged, sweeps, tmp_path):
    def fit(df, **segment_options):
        checkpoint_dir = str(tmp_path)
        models = ordered_sgd.ordered_ensemble(
            df, 2, RULE, WIDTH, progress_folder=checkpoint_dir, **segment_options
        )
        return collect_weights(models)

    with crash_before_publish("step-000002.npz"), pytest.raises(SimulatedCrash):
        fit(bagged, leg_values=270, legs_in_flight=1)
    sweeps.reset_mock()
    expected = run_sequential_sgd_per_member(bagged, 2, WIDTH)
    np.testing.assert_allclose(fit(bagged, leg_values=600, legs_in_flight=1), expected)
    assert sweeps.call_count == 1
    np.testing.assert_allclose(fit(bagged), expected)
    assert sweeps.call_count == 1
    subset_df = bagged.where("patient_id < 700")
    np.testing.assert_allclose(
        fit(subset_df), run_sequential_sgd_per_member(subset_df, 2, WIDTH)
    )


def test_sweep_shuffles_only_initial_weights_and_stays_within_weight_limit(
    bagged, monkeypatch, capsys
):
    original_sweep = ordered_sgd._sweep

    def sweep_and_explain(*args):
        result_df = original_sweep(*args)
        result_df.explain()
        return result_df

    monkeypatch.setattr(arrays, "MAX_WEIGHTS", 2 * WIDTH)
    monkeypatch.setattr(ordered_sgd, "_sweep", sweep_and_explain)
    models = ordered_sgd.ordered_ensemble(bagged, 2, RULE, WIDTH, leg_values=400)
    np.testing.assert_allclose(
        collect_weights(models), run_sequential_sgd_per_member(bagged, 2, WIDTH)
    )
    plan = capsys.readouterr().out
    plan_above_scan = plan.split("FlatMapCoGroups")[1].split("InMemoryTableScan")[0]
    assert "Exchange" not in plan_above_scan


def test_members_without_samples_have_zero_weights(bagged):
    assert not collect_weights(
        ordered_sgd.ordered_ensemble(bagged.limit(0), 2, RULE, WIDTH)
    ).any()


@pytest.fixture
def forty_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 40)


def test_parallel_segments_require_one_core_per_task(spark, forty_cores):
    assert [
        ordered_sgd.choose_segments_in_flight(spark, num_members)
        for num_members in (1, 5)
    ] == [32, 1]


def test_each_segment_runs_once_without_spare_cores(
    spark, data_root, forty_cores, sweeps, tmp_path
):
    with settings(spark, {SHARD_VALUES_SETTING: 1500}):
        events_to_ensemble(spark, str(data_root / "sf0.001"), str(tmp_path))
    assert sweeps.call_count > 1
    assert {call.args[-1] for call in sweeps.call_args_list} == {range(1)}


def test_segments_scale_with_input_size_and_match_sequential_sgd(
    spark, bagged, forty_cores, sweeps, tmp_path
):
    lines = (
        " ".join([f"{patient_id} {label}", *map("{}:{}".format, idxs, vals)])
        for patient_id, label, idxs, vals in SAMPLES
    )
    path = write_lines(tmp_path / "in", lines)
    options = {"with_ids": True, "num_features": WIDTH}
    with settings(spark, {SHARD_VALUES_SETTING: 10}):
        weights_df = sgd_ensemble(spark, path, f"{tmp_path}/out", members=2, **options)
    assert [call.args[-1] for call in sweeps.call_args_list] == [range(1)] * 8
    weights = np.reshape(
        [row[2] for row in collect_sorted_rows(weights_df)], (2, WIDTH)
    )
    np.testing.assert_allclose(
        weights, run_sequential_sgd_per_member(bagged, 2, WIDTH), rtol=0, atol=1e-11
    )
