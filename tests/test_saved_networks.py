"""Test batch inference on new files using saved networks."""

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.jobs import networks as jobs
from cohortflow.neural.checkpoints import Checkpoint, save_checkpoint
from cohortflow.neural.networks import build_signal_network
from tests import brute_force
from tests.support import read_folder_lines, collect_sorted_rows, write_lines


def test_saved_signal_network_classifies_unlabelled_files(spark, tmp_path):
    network = build_signal_network("mlp")
    parameters = network.initial_parameters(0)
    readings = list(range(178))
    save_checkpoint(
        spark, Checkpoint(network, 3, parameters), f"{tmp_path}/best/weights"
    )
    header = ",".join(["segment_id", *(f"X{n + 1}" for n in readings)])
    # The recordings are synthetic, and the second is intentionally truncated.
    path = write_lines(
        tmp_path / "new.csv", [header, ",".join(map(str, [7, *readings])), "8,1"]
    )
    predictions_df = jobs.apply_seizure_network(
        spark, str(tmp_path), path, f"{tmp_path}/out"
    )
    logits = brute_force.mlp_logits(network.tensors(parameters.astype(float)), readings)
    expected = [(7, logits.argmax(), *brute_force.softmax(logits))]
    np.testing.assert_allclose(collect_sorted_rows(predictions_df), expected, atol=1e-9)
    assert read_folder_lines(tmp_path / "out/skipped", "reason,count") == [
        "unreadable,1"
    ]
