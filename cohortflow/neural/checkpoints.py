"""Checkpoint storage: a table with one row per tensor, flattened in row-major order."""

import math
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.learning.arrays import MAX_WEIGHTS
from cohortflow.neural.networks import Network
from cohortflow.sources.tables import from_records, write_folder


class Checkpoint(NamedTuple):
    """A network's flat parameter vector after an epoch."""

    network: Network
    epoch_no: int
    parameters: np.ndarray


def _assemble_checkpoint(
    network: Network, epoch_no: int, rows: list[Row]
) -> Checkpoint:
    by_name = {row.tensor: row for row in rows}
    for name, spec in network.specs.items():
        error_prefix = f"tensor {name} of {network.name} epoch {epoch_no}"
        if name not in by_name:
            raise ValueError(f"{error_prefix} is missing")
        dims = tuple(by_name[name].dims)
        values = by_name[name].cells
        if dims != spec.shape or values is None or len(values) != math.prod(spec.shape):
            raise ValueError(f"{error_prefix} does not have the shape {spec.shape}")
    parameters = np.concatenate(
        [np.array(by_name[name].cells, np.float32) for name in network.specs]
    )
    if not np.isfinite(parameters).all():
        raise ValueError(
            f"{network.name} epoch {epoch_no} has weights that are not finite"
        )
    return Checkpoint(network, epoch_no, parameters)


def _collect_latest_rows(
    weights: DataFrame, network: Network, num_checkpoints: int
) -> list[Row]:
    """Collect the latest checkpoints' tensors, with the result size bounded by the architecture."""
    max_tensor_size = max(math.prod(spec.shape) for spec in network.specs.values())
    cells_expr = f"if(size(cells) <= {max_tensor_size}, cells, NULL) AS cells"
    return (
        weights.where(
            f"network = '{network.name}' AND tensor IN {tuple(network.specs)}"
        )
        .selectExpr("epoch_no", "tensor", "dims", cells_expr)
        .orderBy(F.desc("epoch_no"))
        .take(num_checkpoints * len(network.specs))
    )


def latest_checkpoint(weights: DataFrame, network: Network) -> Checkpoint:
    """Load a network's latest epoch, raising if a tensor is missing or has the wrong shape."""
    rows = _collect_latest_rows(weights, network, 1)
    if not rows:
        raise ValueError(f"no {network.name} network is saved")
    epoch_no = rows[0].epoch_no
    return _assemble_checkpoint(
        network, epoch_no, [row for row in rows if row.epoch_no == epoch_no]
    )


def all_checkpoints(weights: DataFrame, network: Network) -> list[Checkpoint]:
    """Load every epoch of a network, raising if a tensor is missing or has the wrong shape."""
    max_epochs = MAX_WEIGHTS // network.size
    rows = _collect_latest_rows(weights, network, max_epochs + 1)
    if not 0 < len(rows) <= max_epochs * len(network.specs):
        raise ValueError(
            f"between 1 and {max_epochs} epochs of {network.name} must be saved"
        )
    epochs = groupby(rows, key=lambda row: row.epoch_no)
    return [
        _assemble_checkpoint(network, epoch_no, list(tensors))
        for epoch_no, tensors in epochs
    ]


def save_checkpoint(spark: SparkSession, checkpoint: Checkpoint, path: str) -> None:
    """Save a checkpoint for serving, overwriting the directory at ``path``."""
    network, epoch_no, parameters = checkpoint
    records = [
        (network.name, epoch_no, name, tensor.shape, tensor.ravel())
        for name, tensor in network.tensors(parameters).items()
    ]
    write_folder(
        from_records(spark, records, schemas.NETWORK_WEIGHTS).coalesce(1), path
    )


def load_checkpoint(spark: SparkSession, path: str, network: Network) -> Checkpoint:
    """Load the serving checkpoint from the directory at ``path``."""
    return latest_checkpoint(
        spark.read.schema(schemas.NETWORK_WEIGHTS).parquet(path), network
    )
