"""Linear classifiers that minimise a summed loss plus half the squared weight norm (C = 1).

The intercept is not penalised. Each iteration is one pass in which the shards sum the loss, its
gradient and each feature's curvature. The curvature preconditions L-BFGS (Nocedal and Wright,
"Numerical Optimization", chapter 7), so a fit takes a few dozen passes, which are shared across
cross-validation folds. MLlib's solvers scale features by their standard deviation instead, which
takes hundreds of passes per model on rare clinical codes with this penalty.
"""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortflow.learning.arrays import SparseRows, check_model_size, logistic
from cohortflow.learning.linear import models_from_matrix
from cohortflow.learning.shards import Shards
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.models import LinearModels

MAX_PASSES = 2000
LBFGS_HISTORY_SIZE = 50
SUFFICIENT_DECREASE = 1e-4


class Loss(NamedTuple):
    """A loss and its first and second derivatives, as functions of the label-signed margin.

    A fit stops once a step's expected decrease is below ``tolerance`` times the objective.
    """

    terms: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
    tolerance: float


def _log_loss_terms(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = logistic(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _squared_hinge_terms(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


LOG_LOSS = Loss(_log_loss_terms, tolerance=1e-14)
SQUARED_HINGE = Loss(_squared_hinge_terms, tolerance=1e-8)


class _Objective(NamedTuple):
    """The objective and its derivatives at one point. The intercept is last in every vector."""

    value: float
    gradient: np.ndarray
    feature_means: np.ndarray
    curvature: np.ndarray

    @classmethod
    def at(cls, point: np.ndarray, sums: np.ndarray) -> "_Objective":
        gradient, first_moments, second_moments = sums[1:].reshape(3, -1)
        penalised = np.append(point[:-1], 0)
        total_curvature = max(first_moments[-1], np.finfo(float).eps)
        means = np.append(first_moments[:-1] / total_curvature, 0)
        curvature = np.maximum(second_moments - first_moments * means, 0) + 1
        return cls(
            sums[0] + penalised @ penalised / 2, gradient + penalised, means, curvature
        )

    def precondition(self, vector: np.ndarray) -> np.ndarray:
        """Apply an approximate inverse Hessian that assumes centred features are uncorrelated."""
        scaled = (vector - self.feature_means * vector[-1]) / self.curvature
        scaled[-1] -= self.feature_means @ scaled
        return scaled


def _lbfgs_direction(objective: _Objective, history: deque) -> np.ndarray:
    """Approximate the Newton step from past steps and gradient differences (two-loop recursion)."""
    direction, alphas = -objective.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = objective.precondition(direction)
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ objective.precondition(grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction


def _search(
    size: int, tolerance: float
) -> Generator[np.ndarray, _Objective, np.ndarray]:
    """Yield the points to evaluate, one per pass, and return the minimiser."""
    point = np.zeros(size)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    current = yield point
    step = _lbfgs_direction(current, history)
    while (expected_decrease := -current.gradient @ step) > tolerance * current.value:
        candidate = yield point + step
        if (
            candidate.value
            <= current.value * (1 + tolerance) - SUFFICIENT_DECREASE * expected_decrease
        ):
            if step @ (grad_diff := candidate.gradient - current.gradient) > 0:
                history.append((step, grad_diff))
            point, current = point + step, candidate
            step = _lbfgs_direction(current, history)
        else:
            step = step / 2
    if not np.isfinite(expected_decrease):
        raise FloatingPointError("the feature values are too large to fit a model on")
    return point + step


def _shard_sums(
    losses: Sequence[Loss], points: dict[int, np.ndarray], shard: int, samples: pa.Table
) -> list[np.ndarray]:
    """Sum each model's loss, gradient and two per-feature curvature moments over one shard."""
    rows = SparseRows.of(samples)
    squares = rows._replace(vals=rows.vals**2)
    signs = 2 * rows.labels - 1
    held_out_rows = pc.list_parent_indices(samples["held_out"]).to_numpy()
    held_out_model_ids = pc.list_flatten(samples["held_out"]).to_numpy()

    def compute_sums(model_id: int, point: np.ndarray) -> np.ndarray:
        terms = np.stack(
            losses[model_id].terms(signs * (rows.margins(point) + point[-1]))
        )
        terms[:, held_out_rows[held_out_model_ids == model_id]] = 0
        sample_losses, grads, hessians = terms
        totals = [
            np.append(
                matrix.feature_totals(per_sample, len(point) - 1), per_sample.sum()
            )
            for matrix, per_sample in (
                (rows, signs * grads),
                (rows, hessians),
                (squares, hessians),
            )
        ]
        return np.concatenate([[sample_losses.sum()], *totals])

    return [compute_sums(model_id, point) for model_id, point in points.items()]


def fit_linear(
    samples: DataFrame, losses: Sequence[Loss], width: int = FEATURE_WIDTH
) -> LinearModels:
    """Fit one model per loss, excluding samples whose ``held_out`` array contains its model id.

    If that column is absent, every model is fitted on all samples.
    """
    num_models = len(losses)
    check_model_size(num_models * width)
    if "held_out" not in samples.columns:
        samples = samples.selectExpr("*", "CAST(array() AS array<int>) AS held_out")
    train_filters = (
        f"FILTER (WHERE NOT array_contains(held_out, {m}))" for m in range(num_models)
    )
    has_both_labels = " AND ".join(
        f"min(label) {clause} < max(label) {clause}" for clause in train_filters
    )
    if not samples.selectExpr(has_both_labels).first()[0]:
        raise ValueError("training needs samples of both labels")

    solvers = [_search(width + 1, loss.tolerance) for loss in losses]
    points = dict(enumerate(map(next, solvers)))
    fitted = np.empty((num_models, width + 1))
    with Shards.of_samples(samples, "held_out") as shards:
        for _ in range(MAX_PASSES):
            shape = len(points), 1 + 3 * (width + 1)
            totals = shards.total(partial(_shard_sums, losses, points), shape)
            for (model_id, point), sums in zip(list(points.items()), totals):
                try:
                    points[model_id] = solvers[model_id].send(
                        _Objective.at(point, sums)
                    )
                except StopIteration as stop:
                    fitted[model_id] = stop.value
                    del points[model_id]
            if not points:
                models = models_from_matrix(samples.sparkSession, fitted[:, :-1])
                return models._replace(intercepts=fitted[:, -1].tolist())
    raise ArithmeticError(f"the fit did not converge in {MAX_PASSES} passes")
