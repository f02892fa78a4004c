"""Test that random splits have the expected sizes and are deterministic by ID."""

import math
from itertools import combinations

import pytest

from cohortflow.operators import sampling
from cohortflow.plans import samples
from cohortflow.sources.svmlight import read_svmlight
from tests.support import assert_same_rows, read_folder_lines, collect_sorted_rows

NUM_PATIENTS = 10_000


@pytest.fixture
def patients(spark):
    return spark.range(NUM_PATIENTS).toDF("patient_id")


@pytest.mark.parametrize("draw", [sampling.train_test_split, sampling.bag_samples])
def test_sampling_is_independent_of_partitioning_and_other_patients(patients, draw):
    subset_filter = "patient_id % 7 = 0"
    assert (
        collect_sorted_rows(draw(patients.where(subset_filter).repartition(3)))
        == collect_sorted_rows(draw(patients))[::7]
    )
    assert collect_sorted_rows(draw(patients, seed=1)) != collect_sorted_rows(
        draw(patients)
    )


def test_bags_are_independent_of_each_other_and_of_the_split(patients):
    rows = collect_sorted_rows(
        sampling.bag_samples(sampling.train_test_split(patients))
    )
    test_ids = {patient_id for patient_id, split, _ in rows if split == "test"}
    bags = [
        {patient_id for patient_id, _, model_ids in rows if m in model_ids}
        for m in range(5)
    ]

    def approx_count(fraction):
        return pytest.approx(fraction * NUM_PATIENTS, abs=2 * math.sqrt(NUM_PATIENTS))

    assert len(test_ids) == approx_count(0.2)
    assert all(
        len(bag) == approx_count(0.4) and len(bag & test_ids) == approx_count(0.08)
        for bag in bags
    )
    assert all(
        len(left & right) == approx_count(0.16) for left, right in combinations(bags, 2)
    )


@pytest.mark.parametrize(
    ("count", "folds"), [(7, [0, 0, 1, 1, 2, 3, 4]), (3, [0, 1, 2]), (0, [])]
)
def test_kfold_assigns_remainder_to_first_folds(patients, count, folds):
    assigned_df = sampling.kfold_assign(patients.where(f"patient_id < {count}"))
    assert [fold for *_, fold in collect_sorted_rows(assigned_df)] == folds


@pytest.mark.parametrize(
    ("count", "share", "size"), [(NUM_PATIENTS - 1, 0.2, 2000), (100, 0.07, 7)]
)
def test_holdout_sets_have_exact_size(patients, count, share, size):
    assigned_df = sampling.shuffle_split_assign(
        patients.where(f"patient_id < {count}"), test_share=share
    )
    rows = collect_sorted_rows(assigned_df)
    holdout_sets = [
        {patient_id for i, patient_id, is_test in rows if is_test and i == n}
        for n in range(5)
    ]
    assert (
        len(rows) == 5 * count
        and [len(patient_ids) for patient_ids in holdout_sets] == [size] * 5
    )
    expected_overlap = pytest.approx(share**2 * count, abs=math.sqrt(count))
    assert all(
        len(left & right) == expected_overlap
        for left, right in combinations(holdout_sets, 2)
    )


def test_rejects_invalid_sampling_parameters(patients):
    for invalid_call in (
        lambda: sampling.train_test_split(patients, 1.5),
        lambda: sampling.bag_samples(patients, members=0),
        lambda: sampling.kfold_assign(patients, folds=1),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_train_test_split_writes_each_sample_once_unchanged(
    spark, awkward_dir, tmp_path
):
    samples.train_test_split(spark, awkward_dir, str(tmp_path))
    written_df = read_svmlight(spark, f"{tmp_path}/*ing", with_ids=True).strict()
    assert_same_rows(
        written_df, samples.well_formed_samples(spark, awkward_dir).drop("data_split")
    )


def test_bags_are_written_partitioned_by_model_id(spark, data_dir, tmp_path):
    rows = collect_sorted_rows(
        samples.bag_samples(spark, data_dir, str(tmp_path), members=3, ratio=0.5)
    )
    for model_id in range(3):
        written_ids = sorted(
            int(line.split()[0])
            for line in read_folder_lines(tmp_path / f"model_id={model_id}")
        )
        assert written_ids == [
            patient_id for patient_id, _, model_ids in rows if model_id in model_ids
        ]
