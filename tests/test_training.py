"""Test shard grouping, hyperparameter tuning and reproducibility in network training."""

import numpy as np
import pytest

from cohortflow.jobs import networks as jobs
from cohortflow.learning.shards import SHARD_VALUES_SETTING, Shards
from cohortflow.neural.networks import build_visit_network
from cohortflow.sources.tables import load_table
from tests import brute_force
from tests.support import (
    read_folder_lines,
    collect_sorted_rows,
    settings,
    write_lines,
    write_visit_folder,
)


def test_shard_groups_contain_each_row_once(spark):
    with settings(spark, {SHARD_VALUES_SETTING: "100"}):
        groups = Shards(spark.range(1100), ["id"], size_sql="1").split(3)
    totals = [
        g.total(lambda _, shard: [1, shard["id"].to_numpy().sum()], [2]) for g in groups
    ]
    assert [total[0] for total in totals] == [4, 4, 3]
    assert sum(total[1] for total in totals) == sum(range(1100))


@pytest.fixture
def stays(spark):
    """Return three visits for each of twelve subjects, with code 4 set for even subject IDs."""
    return spark.range(36).selectExpr(
        "id % 12 AS subject_id",
        "if(subject_id < 9, 'train', 'validation') AS data_split",
        "id AS hadm_id",
        "CAST(NULL AS timestamp_ntz) AS admittime",
        "if(subject_id % 2 = 0, array(id % 3, 4), array(id % 3)) AS hot_idxs",
    )


@pytest.mark.parametrize("setting", [(0, None), (None, 0.0)])
def test_optimizer_settings_must_be_positive(setting):
    with pytest.raises(ValueError, match="must be positive"):
        build_visit_network(5).tuned(*setting)


def test_tuning_selects_checkpoint_with_highest_accuracy(spark, data_root, tmp_path):
    results_pdf = jobs.tune_visit_network(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    param_grid = (
        results_pdf.groupby("setting")[["batch_size", "step_size"]]
        .first()
        .to_numpy()
        .tolist()
    )
    assert param_grid == [[32, 0.001], [32, 0.01], [128, 0.001], [128, 0.01]]
    checkpoint_keys = [results_pdf.setting, results_pdf.epoch_no]
    correct_counts = (
        ((results_pdf.probability > 0.5) == results_pdf.label)
        .groupby(checkpoint_keys)
        .sum()
    )
    setting, epoch_no = correct_counts.idxmax()
    assert (
        len(correct_counts) == 20
        and len(results_pdf) == 20 * results_pdf.subject_id.nunique()
    )
    assert (
        results_pdf.is_best
        == ((results_pdf.setting == setting) & (results_pdf.epoch_no == epoch_no))
    ).all()
    assert results_pdf.probability.groupby(checkpoint_keys).sum().nunique() == 20
    best_pdf = results_pdf[results_pdf.is_best]
    assert brute_force.pairwise_auc(best_pdf.label, best_pdf.probability) > 0.7

    header = "setting,batch_size,step_size,epoch_no"
    [best_setting_line] = read_folder_lines(tmp_path / "best/setting", header)
    assert list(map(float, best_setting_line.split(","))) == [
        setting,
        *param_grid[setting],
        epoch_no,
    ]
    assert (
        len(
            read_folder_lines(
                tmp_path / "history", f"{header},data_split,examples,loss,accuracy"
            )
        )
        == 40
    )
    assert (
        len(read_folder_lines(tmp_path / "predictions", "SUBJECT_ID,MORTALITY")) > 1000
    )
    unlabelled_dir = write_visit_folder(
        tmp_path / "new", ["0101", "V20"], labelled=False
    )
    assert (
        jobs.apply_visit_network(
            spark, str(tmp_path), unlabelled_dir, f"{tmp_path}/out"
        ).count()
        == 24
    )


def test_saved_signal_network_reproduces_results_and_rejects_changed_settings(
    spark, data_dir, tmp_path
):
    valid_recordings = [
        r
        for r in brute_force.load_complete_recordings(data_dir)
        if r["y"] in range(1, 6)
    ]
    header = ",".join(["segment_id", *(f"X{n}" for n in range(1, 179)), "y"])

    def write_split(split, *extra_lines):
        split_rows = (row for row in valid_recordings if row["data_split"] == split)
        lines = (
            ",".join(map(str, [r["segment_id"], *r["readings"], r["y"]]))
            for r in split_rows
        )
        return write_lines(tmp_path / split, [header, *lines, *extra_lines])

    paths = [write_split(split) for split in ("train", "validation", "test")]
    model_dir = tmp_path / "model"
    options = {"network_type": "mlp", "epochs": 2, "batch_size": 16, "with_ids": True}
    confusion_df = jobs.seizure_train(spark, *paths, str(model_dir), **options)
    predictions_df = jobs.apply_seizure_network(
        spark, str(model_dir), paths[2], f"{tmp_path}/out"
    )
    true_classes = {r["segment_id"]: r["y"] - 1 for r in valid_recordings}
    confusion_counts = np.zeros((5, 5), int)
    for segment_id, predicted_class, *_ in collect_sorted_rows(predictions_df):
        confusion_counts[true_classes[segment_id], predicted_class] += 1
    cells = collect_sorted_rows(
        confusion_df.select("true_class", "predicted_class", "segments")
    )
    assert [cell[2] for cell in cells] == confusion_counts.ravel().tolist()

    files_before = sorted(model_dir.rglob("*"))
    # The extra line is intentionally truncated.
    write_split("test", "1,2")
    with pytest.raises(ValueError, match="other settings"):
        jobs.seizure_train(
            spark, *paths, str(model_dir), **{**options, "batch_size": 8}
        )
    assert sorted(model_dir.rglob("*")) == files_before
