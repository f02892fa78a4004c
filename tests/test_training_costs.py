"""Test training resource usage: array allocations, task counts and data collected to the driver."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.jobs import networks as jobs
from cohortflow.learning import shards
from cohortflow.neural.layers import PassContext
from cohortflow.neural.networks import build_signal_network, build_visit_network
from cohortflow.schemas import SIGNAL_LENGTH
from tests.support import settings, write_visit_folder


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the size in bytes of each set of shard results collected to the driver."""
    sizes, dataframe_cls = [], type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def collect_and_record_size(df):
        table = original_to_arrow(df)
        if "shard" in table.column_names:
            sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", collect_and_record_size)
    return sizes


def estimate_checkpoint_bytes(network):
    """Return the size in bytes of the float32 weights and both optimizer moments, plus a header."""
    return 3 * 4 * network.size + 1024


def test_lstm_forward_pass_retains_fewer_arrays_than_time_steps():
    network = build_signal_network("lstm")
    batch = pa.table({"readings": [[1.0] * SIGNAL_LENGTH] * 4})
    weights, gradients = (
        network.tensors(network.initial_parameters(1)) for _ in range(2)
    )
    tracemalloc.start()
    try:
        _, backward_fns = network.forward(
            batch, PassContext(weights, np.random.default_rng(0), gradients)
        )
        traces = tracemalloc.take_snapshot().traces
    finally:
        tracemalloc.stop()
    assert len(backward_fns) == len(network.layers)
    assert (
        0
        < sum(trace.domain == np.lib.tracemalloc_domain for trace in traces)
        < SIGNAL_LENGTH
    )


def test_shard_size_growth_is_opt_in_and_bounded(spark):
    sizes = [0, 10**6, 10**7, 10**8, 10**9]
    assert [shards.shard_count(spark, num_values, 36) for num_values in sizes] == [
        1,
        7,
        36,
        36,
        200,
    ]
    assert [shards.shard_count(spark, num_values) for num_values in sizes] == [
        1,
        7,
        67,
        667,
        6667,
    ]


@pytest.fixture
def visit_folder(spark, monkeypatch, tmp_path):
    """Yield a two-code visit directory, forcing multiple shards and executor-side averaging."""
    monkeypatch.setattr(shards, "FETCHED_VALUES", 0)
    with settings(spark, {shards.SHARD_VALUES_SETTING: 200}):
        yield write_visit_folder(tmp_path / "in", ["0101", "V20"])


def test_network_averaged_on_executors_supports_inference(
    spark, visit_folder, fetched, tmp_path
):
    jobs.visit_gru_train(spark, visit_folder, f"{tmp_path}/model", epochs=1)
    scores_df = jobs.apply_visit_network(
        spark, f"{tmp_path}/model", visit_folder, f"{tmp_path}/out"
    )
    assert scores_df.where("probability BETWEEN 0 AND 1").count() == 24
    assert len(fetched) == 2 and max(fetched) < estimate_checkpoint_bytes(
        build_visit_network(2)
    )
