"""Test networks against a per-example NumPy reference, finite differences and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortflow.jobs import networks as jobs
from cohortflow.neural import checkpoints
from cohortflow.neural.layers import PassContext
from cohortflow.neural.networks import (
    SIGNAL_NETWORKS,
    build_signal_network,
    build_visit_network,
)
from cohortflow.operators.signals import label_segments
from cohortflow.sources.tables import load_table
from tests.brute_force import load_complete_recordings, load_tensors, softmax
from tests.support import read_folder_lines, write_lines

HISTORY_HEADER = "epoch_no,data_split,examples,loss,accuracy"


def load_latest_tensors(data_dir, network):
    return list(load_tensors(data_dir, network).values())[-1]


@pytest.fixture(params=["small", "awkward"])
def tables(request, data_root, awkward_dir):
    return {"small": str(data_root / "sf0.001"), "awkward": awkward_dir}[request.param]


@pytest.mark.parametrize("name", [*SIGNAL_NETWORKS, "gru"])
def test_gradients_match_finite_differences(name):
    network = build_visit_network(6) if name == "gru" else build_signal_network(name)
    rng = np.random.default_rng(0)
    batch = pa.table(
        {
            "label": [0, 1, 1],
            "readings": rng.normal(0, 60, (3, 178)).tolist(),
            "visits": [[[0, 2], [], [5]], [[]], [[1], [1, 2, 3]]],
            "start_state": rng.normal(0, 0.3, (3, 16)).tolist(),
        }
    )

    def compute_loss_and_gradient(parameters):
        gradient = np.zeros_like(parameters)
        context = PassContext(
            network.tensors(parameters),
            np.random.default_rng(1),
            network.tensors(gradient),
        )
        return network.assess(batch, context)[1] / len(batch), gradient

    initial_params = network.initial_parameters(1).astype(float)
    _, gradient = compute_loss_and_gradient(initial_params.copy())
    for tensor_name, spec in network.specs.items():
        delta = np.zeros_like(initial_params)
        network.tensors(delta)[tensor_name][:] = (
            1e-7 * spec.unit * rng.normal(size=spec.shape)
        )
        central_diff = (
            compute_loss_and_gradient(initial_params + delta)[0]
            - compute_loss_and_gradient(initial_params - delta)[0]
        ) / 2
        assert central_diff == pytest.approx(
            gradient @ delta, rel=1e-4, abs=1e-15
        ), tensor_name


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.where("tensor <> 'fc2.bias' OR epoch_no < 4"), "missing"),
        (lambda df: df.withColumn("dims", F.reverse("dims")), "shape"),
        (lambda df: df.withColumn("cells", F.concat("cells", "cells")), "shape"),
        (lambda df: df.where("network <> 'mlp'"), "saved"),
    ],
)
@pytest.mark.parametrize(
    "load", [checkpoints.latest_checkpoint, checkpoints.all_checkpoints]
)
def test_rejects_corrupted_checkpoint(spark, awkward_dir, damage, complaint, load):
    with pytest.raises(ValueError, match=complaint):
        load(
            damage(load_table(spark, awkward_dir, "network_weights")),
            build_signal_network("mlp"),
        )


@pytest.fixture
def long_histories(spark):
    """Return skewed visits: subject 0 has a third of them, and even subject IDs have code 4."""
    return spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id % 97) AS subject_id",
        "if(subject_id < 80, 'train', 'validation') AS data_split",
        "id AS hadm_id",
        "CAST(NULL AS timestamp_ntz) AS admittime",
        "if(subject_id % 2 = 0, array(id % 4, 4), array(id % 4)) AS hot_idxs",
    )


@pytest.fixture
def segments(spark, data_dir):
    return label_segments(load_table(spark, data_dir, "eeg_segments"))


@pytest.fixture(scope="module")
def signal_files(data_root, tmp_path_factory):
    signals_dir = tmp_path_factory.mktemp("signals")
    recordings = [
        r
        for r in load_complete_recordings(data_root / "sf0.1")
        if r["y"] in range(1, 6)
    ]
    header = ",".join([*(f"X{n}" for n in range(1, 179)), "y"])

    def build_csv_lines(split):
        split_rows = (
            [*row["readings"], row["y"]]
            for row in recordings
            if row["data_split"] == split
        )
        # The trailing malformed line is synthetic test data.
        return [header, *(",".join(map(str, fields)) for fields in split_rows), "1,2"]

    return [
        write_lines(signals_dir / split, build_csv_lines(split))
        for split in ("train", "validation", "test")
    ]


@pytest.mark.parametrize(
    ("name", "epochs", "least"), [("mlp", 8, 0.8), ("cnn", 4, 0.8), ("lstm", 20, 0.5)]
)
def test_signal_networks_exceed_minimum_accuracy(
    spark, signal_files, tmp_path, name, epochs, least
):
    confusion_matrix = jobs.seizure_train(
        spark, *signal_files, str(tmp_path), network_type=name, epochs=epochs
    ).toPandas()
    correct_counts = confusion_matrix.segments[
        confusion_matrix.true_class == confusion_matrix.predicted_class
    ]
    assert correct_counts.sum() > least * confusion_matrix.segments.sum()
    assert len(read_folder_lines(tmp_path / "history", HISTORY_HEADER)) == 2 * epochs
    assert "test,unreadable,1" in read_folder_lines(tmp_path / "unusable")


def test_rejects_unknown_network_type(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown network type"):
        jobs.seizure_train(
            spark, "a", "b", "c", str(tmp_path), network_type="transformer"
        )


def test_rejects_network_exceeding_weight_limit():
    with pytest.raises(ValueError, match="weights are more than"):
        build_visit_network(1_000_000)
