"""Parallel ensemble training that matches sequential SGD over each bag in patient id order.

Samples are range-partitioned by patient into bounded *segments* (``legs``), and each task trains
one member on one segment. A segment depends on the final weights of the previous one, so a *wave*
of segments runs in parallel from estimated starting weights. Each task returns its final weights
and their *sensitivity* (Jacobian) with respect to the starting weights. A *sweep* runs the segments
and then corrects each estimate from the previous segment, which amounts to Newton's method on the
sequence of segments (parareal; Lions, Maday and Turinici, 2001).

Samples couple the weights of the features they share, so the sensitivity is exact in the directions
shared by most samples and uses a diagonal approximation elsewhere. Sensitivities cost several times
as much as the training run itself, so they are reused while convergence stays fast. A segment has
*converged* once its starting weights stop changing, and at least one converges in every sweep. The
sensitivities and the segment and wave sizes affect only the convergence rate, not the result.
"""

import hashlib
import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.fingerprints import content_fingerprint
from cohortflow.learning.arrays import SparseRows, check_model_size
from cohortflow.learning.linear import models_from_matrix
from cohortflow.learning.progress import Progress
from cohortflow.learning.sgd import UpdateRule
from cohortflow.learning.shards import SAMPLE_SIZE_SQL, freeze_worker_gc, shard_count
from cohortflow.operators.sampling import explode_bags
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.models import LinearModels
from cohortflow.sources.tables import from_arrays
from cohortflow.workspace import (
    ScratchScope,
    cached,
    materialize,
    create_scratch_folder,
)

SEGMENTS_IN_FLIGHT = 32
# Segments grow in size only after reaching this count, so that an interruption loses little work.
TARGET_SEGMENTS = 8
CONVERGENCE_TOLERANCE = 1e-11
# Errors accumulate along a wave, so the number of exact sensitivity directions scales with its
# segment count. Both the number of directions and the total matrix size are capped.
DIRECTIONS_PER_SEGMENT = 10
MAX_DIRECTIONS = 320
MAX_SENSITIVITY_VALUES = 2**22
# Sensitivities are recomputed unless the last sweep reduced the error to at most this fraction.
REUSE_THRESHOLD = 0.1
# The convergence rate varies between sweeps, so the remaining error is inflated by this factor.
ERROR_SAFETY_FACTOR = 4

_SENSITIVITY_FIELDS = "survives binary, coupling binary"
_RUN_SCHEMA = f"task int, start binary, end binary, {_SENSITIVITY_FIELDS}"
_START_SCHEMA = f"task int, start binary, shift double, {_SENSITIVITY_FIELDS}"

ProgressCallback = Callable[[int, np.ndarray], None]


class _Directions(NamedTuple):
    """Sensitivity basis: the top features by sum of squares, plus the mean of all the others."""

    features: np.ndarray
    others: np.ndarray

    @classmethod
    def of(cls, samples: DataFrame, width: int, legs: int) -> "_Directions":
        totals = (
            samples.selectExpr("inline(arrays_zip(idxs, vals))")
            .groupBy("idxs")
            .agg(F.sum("vals"), F.expr("sum(vals * vals)"))
        )
        idxs, sums, squares = (column.to_numpy() for column in totals.toArrow().columns)
        rank = min(
            DIRECTIONS_PER_SEGMENT * legs,
            MAX_DIRECTIONS,
            max(MAX_SENSITIVITY_VALUES // width, 1),
        )
        features = idxs[np.argsort(-squares)[: rank - 1]]
        others = np.bincount(idxs, sums, width)
        others[features] = 0
        return cls(features, others / (np.linalg.norm(others) or 1))

    def matrix(self, kind: type = np.float64) -> np.ndarray:
        """Return the directions as orthonormal columns."""
        basis = np.zeros((len(self.others), len(self.features) + 1), kind)
        basis[self.features, np.arange(len(self.features))] = 1
        basis[:, -1] = self.others
        return basis


def _decode_array(cell: pa.Scalar, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(cell.as_py(), kind)


class _SegmentRunner(NamedTuple):
    """Executor-side training logic. Within a wave, ``task = segment * members + member``."""

    members: int
    rule: UpdateRule
    directions: _Directions

    def run(
        self, sensitivity_segments: range, bag: pa.Table, estimate: pa.Table
    ) -> pa.Table:
        """Train one member on one segment, adding its sensitivity for ``sensitivity_segments``."""
        freeze_worker_gc()
        start = _decode_array(estimate["start"][0])
        rows = SparseRows.of(bag.sort_by("patient_id"))
        if estimate["task"][0].as_py() // self.members in sensitivity_segments:
            basis = self.directions.matrix(np.float32)
            perturbations = basis.copy()
            end = self.rule.apply(start, rows, perturbations)
            diagonal = np.exp(-self.rule.decay(end, rows))
            # The float16 rounding error is far smaller than the error from truncating the basis.
            coupling = (perturbations - diagonal[:, None] * basis).astype(np.float16)
            payloads = end.tobytes(), diagonal.tobytes(), coupling.tobytes()
        else:
            payloads = self.rule.apply(start, rows).tobytes(), None, None
        arrays = [pa.array([payload], pa.binary()) for payload in payloads]
        return pa.table(
            [*estimate.columns, *arrays],
            ["task", "start", "end", "survives", "coupling"],
        )

    def correct(self, runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the next segment's corrected starting weights for each of one member's runs.

        A run without its own sensitivity is preceded by a row containing only the one to reuse.
        """
        basis, corrected = self.directions.matrix(), None

        def apply_sensitivity(
            delta: np.ndarray, diagonal: pa.Scalar, coupling: pa.Scalar
        ) -> np.ndarray:
            coupling_matrix = (
                _decode_array(coupling, np.float16)
                .reshape(basis.shape)
                .astype(np.float64)
            )
            projection = delta @ basis
            # The Jacobian is nearly symmetric, so its known columns approximate its rows.
            cross_term = (delta - basis @ projection) @ coupling_matrix
            return (
                _decode_array(diagonal) * delta
                + coupling_matrix @ projection
                + basis @ cross_term
            )

        for task, start, end, diagonal, coupling in (
            r for b in runs for r in zip(*b.columns)
        ):
            if coupling.is_valid:
                sensitivity = diagonal, coupling
            if not end.is_valid:
                continue
            delta = (
                np.zeros(1) if corrected is None else corrected - _decode_array(start)
            )
            corrected = _decode_array(end) + (
                apply_sensitivity(delta, *sensitivity) if delta.any() else 0
            )
            yield pa.record_batch(
                {
                    "task": pa.array([task.as_py() + self.members], pa.int32()),
                    "start": [corrected.tobytes()],
                    "shift": [
                        np.abs(delta).max() if np.isfinite(delta).all() else math.inf
                    ],
                    "survives": pa.repeat(diagonal, 1),
                    "coupling": pa.repeat(coupling, 1),
                }
            )


def _sweep(
    relay: _SegmentRunner,
    bags: DataFrame,
    starts: DataFrame,
    reused: DataFrame | None,
    legs: range,
) -> DataFrame:
    """Run a wave's remaining segments, computing sensitivities unless ``reused`` provides them.

    Each output row has a segment's new starting weights, along with the previous segment's
    ``shift`` (the largest change in its starting weights) and any new sensitivity. The cached
    samples are not shuffled, and each task receives only its own starting weights.
    """
    members = relay.members
    num_tasks = legs.stop * relay.members
    is_pending = F.col("task").between(legs.start * members, num_tasks - 1)
    estimates = (
        starts.where(is_pending)
        .select("task", "start")
        .repartitionById(num_tasks, "task")
    )
    # The first segment starts from exact weights, so it needs no sensitivity.
    sensitivity_segments = legs[1:] if reused is None else range(0)
    cogrouped = (
        bags.where(is_pending).groupBy("task").cogroup(estimates.groupBy("task"))
    )
    runs = cogrouped.applyInArrow(
        lambda bag, estimate: relay.run(sensitivity_segments, bag, estimate),
        _RUN_SCHEMA,
    )
    if reused is not None:
        runs = runs.unionByName(reused.where(is_pending), allowMissingColumns=True)
    return (
        runs.repartitionById(members, F.col("task") % members)
        .sortWithinPartitions("task", F.isnotnull("end"))
        .mapInArrow(relay.correct, _START_SCHEMA)
    )


def _contraction_ratio(deltas: Sequence[float]) -> float:
    """Return the largest ratio between consecutive deltas, or 1 unless they strictly decrease."""
    ratios = (new / old if new < old < math.inf else 1 for old, new in pairwise(deltas))
    return max(ratios, default=1)


def _estimate_remaining_error(deltas: Sequence[float]) -> float:
    """Sum future deltas as a geometric series, using the worse of the last two sweeps' ratios."""
    ratio = _contraction_ratio(deltas[-3:])
    return (
        ERROR_SAFETY_FACTOR * deltas[-1] * ratio / (1 - ratio)
        if ratio < 1
        else math.inf
    )


def _run_wave_to_convergence(
    relay: _SegmentRunner,
    bags: DataFrame,
    legs: int,
    weights: np.ndarray,
    on_progress: ProgressCallback,
) -> np.ndarray:
    """Sweep a wave until it converges and return the final weights.

    After each sweep, ``on_progress`` receives the last converged segment and its final weights.
    All segments count as converged once further sweeps would change no weight by more than
    ``CONVERGENCE_TOLERANCE``.
    """
    spark = bags.sparkSession
    members = relay.members
    num_converged = 0
    initial_weights = from_arrays(
        spark, member=range(members), start=[row.tobytes() for row in weights]
    )
    tasks_sql = (
        f"explode(sequence(int(member), {legs * members - 1}, {members})) AS task"
    )
    starts, segment = initial_weights.selectExpr(tasks_sql, "start"), F.expr(
        f"task DIV {members}"
    )
    reused, max_deltas = None, [math.inf]
    with ScratchScope(spark) as scratch:
        while num_converged < legs:
            starts = materialize(
                _sweep(relay, bags, starts, reused, range(num_converged, legs))
            )
            deltas = starts.select(segment - 1, "shift").collect()
            max_deltas.append(max(delta for _, delta in deltas))
            num_converged = min(
                (index for index, delta in deltas if delta > CONVERGENCE_TOLERANCE),
                default=legs,
            )
            if _estimate_remaining_error(max_deltas) <= CONVERGENCE_TOLERANCE:
                num_converged = legs
            if _contraction_ratio(max_deltas[-2:]) > REUSE_THRESHOLD:
                reused = None
            elif reused is None:
                reused = starts.selectExpr(
                    f"task - {members} AS task", "survives", "coupling"
                )
            scratch.free_all_but(*(df for df in (starts, reused) if df is not None))
            ends = (
                starts.where(segment == num_converged).select("task", "start").toArrow()
            )
            weights = np.stack(
                [_decode_array(end) for end in ends.sort_by("task")["start"]]
            )
            on_progress(num_converged - 1, weights)
    return weights


def _train_segments(
    samples: DataFrame,
    legs: int,
    legs_in_flight: int,
    rule: UpdateRule,
    weights: np.ndarray,
    progress: Progress,
) -> np.ndarray:
    """Train ``weights`` on all samples, one wave at a time, checkpointing as segments converge."""
    members, width = weights.shape
    partitioned = samples.repartitionByRange(legs, "patient_id")
    segmented = materialize(
        partitioned.withColumn("leg", F.spark_partition_id()), by=["leg"]
    )
    directions = _Directions.of(
        segmented.where("leg = 0"), width, min(legs, legs_in_flight)
    )
    runner = _SegmentRunner(members, rule, directions)

    def save_checkpoint(
        max_patient_ids: dict[int, int], segment: int, end_weights: np.ndarray
    ) -> None:
        if completed := [
            patient_id
            for index, patient_id in max_patient_ids.items()
            if index <= segment
        ]:
            progress.save(
                progress.finished(),
                weights=end_weights,
                last_patient=np.array(max(completed)),
            )

    for offset in range(0, legs, legs_in_flight):
        wave_size = min(legs_in_flight, legs - offset)
        wave = segmented.withColumn("leg", F.col("leg") - offset).where(
            f"leg >= 0 AND leg < {wave_size}"
        )
        task_sql = f"int(leg * {members} + model_id) AS task"
        bags = explode_bags(wave).selectExpr(
            task_sql, "patient_id", "label", "idxs", "vals"
        )
        with cached(bags.repartitionById(wave_size * members, "task")) as cached_bags:
            # This action also populates the cache; until then Spark does not know its partitioning.
            max_ids = (
                cached_bags.groupBy(F.expr(f"task DIV {members}"))
                .agg(F.max("patient_id"))
                .collect()
            )
            weights = _run_wave_to_convergence(
                runner,
                cached_bags,
                wave_size,
                weights,
                partial(save_checkpoint, dict(max_ids)),
            )
    return weights


def _open_progress(samples: DataFrame, folder: str | None, settings: dict) -> Progress:
    """Open checkpoints keyed by a settings hash, so new samples or settings start from scratch."""
    settings_hash = hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:16]
    spark = samples.sparkSession
    return Progress(
        spark, f"{folder or create_scratch_folder(spark)}/{settings_hash}", settings
    )


def choose_segments_in_flight(spark: SparkSession, members: int) -> int:
    """Return ``SEGMENTS_IN_FLIGHT`` if the cluster can run a full wave concurrently, otherwise 1.

    A wave's sweeps and sensitivities cost as much as tens of plain passes, which pays off only with
    spare cores. A single segment starts from exact weights and runs once.
    """
    cores = spark.sparkContext.defaultParallelism
    return SEGMENTS_IN_FLIGHT if cores >= members * SEGMENTS_IN_FLIGHT else 1


def ordered_ensemble(
    bagged: DataFrame,
    members: int,
    rule: UpdateRule,
    width: int = FEATURE_WIDTH,
    *,
    leg_values: int | None = None,
    legs_in_flight: int | None = SEGMENTS_IN_FLIGHT,
    progress_folder: str | None = None,
) -> LinearModels:
    """Train each ensemble member on its bag, starting from zero weights.

    A segment has about ``leg_values`` feature values before bagging. By default it is sized like a
    shard that grows with the input. A sweep runs ``members * legs_in_flight`` tasks, which should
    be close to the number of cores; ``legs_in_flight=None`` uses :func:`choose_segments_in_flight`.
    Weights are checkpointed to ``progress_folder`` as segments converge. A later call with the same
    samples, bags and rule resumes from the checkpoint, even with different segment or wave sizes.
    """
    if legs_in_flight is None:
        legs_in_flight = choose_segments_in_flight(bagged.sparkSession, members)
    if legs_in_flight < 1:
        raise ValueError("at least one leg must be in flight")
    check_model_size(members * width)
    spark = bagged.sparkSession
    weights = np.zeros((members, width))
    samples = bagged.select("patient_id", "label", "idxs", "vals", "model_ids")
    total_size = F.expr(f"coalesce(sum({SAMPLE_SIZE_SQL}), 0)")
    num_values, fingerprint = samples.agg(
        total_size, content_fingerprint(*samples.columns)
    ).first()
    with ScratchScope(spark):
        settings = {"samples": fingerprint, "shape": weights.shape, **asdict(rule)}
        progress = _open_progress(samples, progress_folder, settings)
        if completed_steps := progress.finished():
            checkpoint = progress.load(completed_steps - 1)
            is_pending = F.col("patient_id") > checkpoint["last_patient"].item()
            samples = samples.where(is_pending & (F.size("model_ids") > 0))
            weights, num_values = (
                checkpoint["weights"],
                samples.agg(total_size).first()[0],
            )
        if num_values and width:
            default_segments = shard_count(
                spark, num_values, max(legs_in_flight, TARGET_SEGMENTS)
            )
            num_segments = (
                math.ceil(num_values / leg_values) if leg_values else default_segments
            )
            weights = _train_segments(
                samples, num_segments, legs_in_flight, rule, weights, progress
            )
    return models_from_matrix(spark, weights)
