"""Logistic regression trained with one epoch of stochastic gradient descent.

Shards are trained in parallel on mini-batches, and their weights are averaged.
:mod:`cohortflow.learning.ordered_sgd` preserves the exact update order instead.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortflow.learning.arrays import SparseRows, check_model_size, logistic
from cohortflow.learning.linear import models_from_matrix
from cohortflow.learning.shards import Shards
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.models import LinearModels
from cohortflow.workspace import run_concurrently

# "l2" shrinks a weight towards zero. "abs" always decreases it, and exists to reproduce models
# that were trained that way.
PENALTY_FORMS = {"l2": np.positive, "abs": np.abs}
# Mini-batch size, used when the exact update order is not required.
BLOCK_SAMPLES = 32


@dataclass(frozen=True)
class UpdateRule:
    """SGD update for each of a sample's k weights: ``step_size * error * value - penalty / k * w``."""

    step_size: float
    penalty: float = 0.0
    penalty_form: str = "l2"

    def __post_init__(self):
        if self.penalty_form not in PENALTY_FORMS:
            raise ValueError(f"the penalty form must be one of {list(PENALTY_FORMS)}")

    def apply(
        self,
        weights: np.ndarray,
        rows: SparseRows,
        perturbations: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the weights after applying one SGD update per row, in order.

        Each column of ``perturbations`` is a small change to the starting weights, and is updated
        in place to the resulting change in the final weights.
        """
        weights = weights.copy()
        penalty_fn = PENALTY_FORMS[self.penalty_form]
        offsets = rows.offsets.tolist()
        for label, start, end in zip(rows.labels.tolist(), offsets, offsets[1:]):
            idxs = rows.idxs[start:end]
            vals = rows.vals[start:end]
            active_weights = weights[idxs]
            activation = math.tanh(0.5 * active_weights.dot(vals))
            feature_penalty = self.penalty / max(end - start, 1)
            if perturbations is not None:
                tangents = perturbations[idxs]
                x = vals.astype(perturbations.dtype)
                correction = np.outer(
                    self.step_size * 0.25 * (1 - activation * activation) * x,
                    x @ tangents,
                )
                if feature_penalty:
                    signs = np.copysign(1.0, active_weights)
                    correction += (feature_penalty * signs * penalty_fn(signs))[
                        :, None
                    ] * tangents
                perturbations[idxs] = tangents - correction
            if feature_penalty:
                active_weights -= feature_penalty * penalty_fn(active_weights)
            weights[idxs] = (
                active_weights
                + self.step_size * (label - 0.5 - 0.5 * activation) * vals
            )
        return weights

    def apply_in_blocks(self, weights: np.ndarray, rows: SparseRows) -> np.ndarray:
        """Return the weights after mini-batch SGD, summing the updates within each batch."""
        weights = weights.copy()
        penalty_fn = PENALTY_FORMS[self.penalty_form]
        for start in range(0, len(rows.labels), BLOCK_SAMPLES):
            batch = rows.slice(start, start + BLOCK_SAMPLES)
            sizes = np.diff(batch.offsets)
            errors = np.repeat(batch.labels - logistic(batch.margins(weights)), sizes)
            shrinkage = (
                self.penalty / np.repeat(sizes, sizes) * penalty_fn(weights[batch.idxs])
            )
            np.add.at(
                weights, batch.idxs, self.step_size * errors * batch.vals - shrinkage
            )
        return weights

    def decay(self, weights: np.ndarray, rows: SparseRows) -> np.ndarray:
        """Estimate the decay exponent of a small perturbation to each weight over ``rows``.

        This is the diagonal of the summed Hessian of the updates, evaluated at ``weights``.
        """
        probabilities = logistic(rows.margins(weights))
        curvatures = self.step_size * probabilities * (1 - probabilities)
        penalties = self.penalty / np.maximum(np.diff(rows.offsets), 1)
        loss_decay = rows._replace(vals=rows.vals**2).feature_totals(
            curvatures, len(weights)
        )
        return loss_decay + rows._replace(vals=1.0).feature_totals(
            penalties, len(weights)
        )


class SgdModel(NamedTuple):
    """Per-feature weights, with counts of the samples and positive samples containing each."""

    weight: np.ndarray
    samples: np.ndarray
    positives: np.ndarray

    @classmethod
    def untrained(cls, width: int = FEATURE_WIDTH) -> "SgdModel":
        """Return a zero-initialised model."""
        check_model_size(width)
        return cls(
            np.zeros(width), np.zeros(width, np.int64), np.zeros(width, np.int64)
        )


def _compute_shard_update(
    rule: UpdateRule, start: np.ndarray, shard: int, samples: pa.Table
) -> np.ndarray:
    rows = SparseRows.of(samples)
    counts = np.bincount(rows.idxs, minlength=len(start))
    positives = np.bincount(
        rows.idxs, np.repeat(rows.labels, np.diff(rows.offsets)), len(start)
    )
    delta = rule.apply_in_blocks(start, rows) - start
    return np.stack([counts * delta, counts, positives])


def run_averaged_epoch(
    samples: DataFrame, rule: UpdateRule, model: SgdModel
) -> SgdModel:
    """Continue training a model for one epoch, using every sample exactly once.

    Shard updates are averaged per feature, weighted by the number of samples containing it, so a
    rare feature is not diluted by shards in which it never occurs.
    """
    weighted_deltas, counts, positives = Shards.of_samples(samples).total(
        partial(_compute_shard_update, rule, model.weight), (3, len(model.weight))
    )
    return SgdModel(
        model.weight + weighted_deltas / np.maximum(counts, 1),
        model.samples + counts.astype(np.int64),
        model.positives + positives.astype(np.int64),
    )


def averaged_ensemble(
    bagged: DataFrame, members: int, rule: UpdateRule, width: int = FEATURE_WIDTH
) -> LinearModels:
    """Train each ensemble member on its bag with :func:`run_averaged_epoch`."""

    def train_member(member: int) -> np.ndarray:
        bag = bagged.where(f"array_contains(model_ids, {member})")
        return run_averaged_epoch(bag, rule, SgdModel.untrained(width)).weight

    spark = bagged.sparkSession
    weights = run_concurrently(
        spark, [partial(train_member, member) for member in range(members)]
    )
    return models_from_matrix(spark, np.stack(weights))
