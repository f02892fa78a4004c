"""Batch inference with saved networks, in double precision and without a shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.probability import argmax, softmax
from cohortflow.learning.arrays import matrix_to_list_array
from cohortflow.neural.checkpoints import Checkpoint
from cohortflow.neural.layers import PassContext
from cohortflow.neural.networks import Network
from cohortflow.operators.metrics import loss_and_accuracy

SCORING_BATCH = 256


def iter_scoring_batches(table: pa.Table) -> Iterator[pa.Table]:
    """Split a table into batches to limit activation memory."""
    return (
        table.slice(start, SCORING_BATCH)
        for start in range(0, len(table), SCORING_BATCH)
    )


def network_output(network: Network, parameters: np.ndarray) -> Column:
    """Return the output of the network's last layer for each row."""

    @F.arrow_udf("array<double>")
    def forward(inputs: pa.Array) -> pa.Array:
        ctx = PassContext(network.tensors(parameters.astype(np.float64)))
        batches = iter_scoring_batches(pa.Table.from_struct_array(inputs))
        return matrix_to_list_array(
            np.concatenate([network.forward(batch, ctx)[0] for batch in batches])
        )

    return forward(F.struct(*network.input.columns))


def logits_of(checkpoint: Checkpoint) -> Column:
    """Return a saved network's logits for each row."""
    return network_output(checkpoint.network, checkpoint.parameters)


def score_signals(segments: DataFrame, checkpoint: Checkpoint) -> DataFrame:
    """Replace complete ``readings`` with ``logits``, ``predicted_class`` and ``probabilities``."""
    logits = F.col("logits")
    return (
        segments.withColumn("logits", logits_of(checkpoint))
        .withColumns(
            {"predicted_class": argmax(logits), "probabilities": softmax(logits)}
        )
        .drop("readings")
    )


def learning_curves(
    labelled: DataFrame, checkpoints: Sequence[Checkpoint]
) -> DataFrame:
    """Compute loss and accuracy per checkpoint and split, in one pass over the segments."""
    epochs = ", ".join(str(checkpoint.epoch_no) for checkpoint in checkpoints)
    by_epoch = labelled.withColumn(
        "outputs", F.array(*map(logits_of, checkpoints))
    ).selectExpr(
        "data_split",
        "label",
        f"inline(arrays_zip(array({epochs}), outputs)) AS (epoch_no, logits)",
    )
    return loss_and_accuracy(by_epoch, ["epoch_no", "data_split"])
