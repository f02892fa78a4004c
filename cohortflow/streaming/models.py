"""Streaming scoring, monitoring and online training on samples and signal recordings.

Malformed input is quarantined or counted instead of failing the stream.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.probability import array_sum, sigmoid
from cohortflow.learning import linear, sgd
from cohortflow.neural.checkpoints import Checkpoint
from cohortflow.neural.inference import score_signals
from cohortflow.operators.metrics import OUTCOMES, outcome_counts, with_rates
from cohortflow.operators.signals import (
    filter_complete_segments,
    filter_unusable_segments,
)
from cohortflow.schemas import FEATURE_WIDTH, SIGNAL_CLASSES
from cohortflow.sources.models import LinearModels, save_models
from cohortflow.sources.stored import BatchLog
from cohortflow.sources.svmlight import parse_svmlight
from cohortflow.sources.tables import from_arrays
from cohortflow.streaming.sinks import append_batches, start_foreach_batch
from cohortflow.workspace import cached

ONLINE_UPDATE_RULE = sgd.UpdateRule(step_size=0.1, penalty=0.01)


def score_samples(
    lines: DataFrame,
    model: LinearModels,
    ensemble: LinearModels,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each sample with a single model and an ensemble, appending to the ``scores`` table.

    An empty ensemble yields a null probability. Malformed lines are written to ``quarantine``.
    """
    models = linear.stack_models(model, ensemble)
    member_ids = ensemble.model_ids
    scorer = linear.Scorer(models)
    member_probs = F.transform(F.slice("margins", 2, len(member_ids)), sigmoid)
    score_cols = [
        sigmoid(F.expr("margins[0]")).alias("probability"),
        F.expr("int(margins[0] > 0) AS prediction"),
        F.try_divide(array_sum(member_probs), F.lit(len(member_ids))).alias(
            "ensemble_probability"
        ),
    ]

    def score_batch(batch: DataFrame) -> dict[str, DataFrame]:
        samples, rejected = parse_svmlight(batch, models.width)
        scores = scorer.with_margins(samples).select("patient_id", *score_cols)
        return {"scores": scores, "quarantine": rejected}

    return append_batches(lines, output, score_batch, trigger_interval)


def flag_seizures(
    segments: DataFrame,
    checkpoint: Checkpoint,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each segment's class to ``predictions`` and unusable segments to ``quarantine``."""
    seizure_class = SIGNAL_CLASSES.index("Seizure")

    def classify_batch(batch: DataFrame) -> dict[str, DataFrame]:
        predictions = score_signals(
            filter_complete_segments(batch), checkpoint
        ).selectExpr(
            "segment_id",
            "predicted_class",
            f"probabilities[{seizure_class}] AS seizure_probability",
            f"predicted_class = {seizure_class} AS is_seizure",
        )
        return {
            "predictions": predictions,
            "quarantine": filter_unusable_segments(batch, labelled=False),
        }

    return append_batches(segments, output, classify_batch, trigger_interval)


def monitor_model(
    lines: DataFrame,
    model: LinearModels,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write a model's cumulative metrics per split after each micro-batch.

    Each batch in the ``metrics`` table is a full snapshot, so the table tracks metrics over time.
    """
    count_cols = ["skipped", *OUTCOMES]

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        store = BatchLog(batch.sparkSession, output)
        scores = linear.score_models(parse_svmlight(batch, model.width).accepted, model)
        counts = (
            batch.select("data_split")
            .unionByName(scores, allowMissingColumns=True)
            .groupBy("data_split")
            .agg(
                F.expr("count_if(label IS NULL) - count(label) AS skipped"),
                *outcome_counts(),
            )
        )
        if batch_id > 0:
            counts = counts.unionByName(
                store.read("metrics", [batch_id - 1]).select(counts.columns)
            )
        totals = counts.groupBy("data_split").agg(
            *(F.expr(f"sum({c}) AS {c}") for c in count_cols)
        )
        store.commit(batch_id, metrics=with_rates(totals))

    return start_foreach_batch(lines, output, update_metrics, trigger_interval)


def _load_model_state(store: BatchLog, batch_id: int) -> sgd.SgdModel:
    """Load the model state committed by a batch, stored as one row per feature."""
    state = store.read("state", [batch_id]).toArrow().sort_by("idx")
    return sgd.SgdModel(*(state[field].to_numpy() for field in sgd.SgdModel._fields))


def train_online(
    lines: DataFrame,
    output: str,
    trigger_interval: str | None = None,
    update_rule: sgd.UpdateRule = ONLINE_UPDATE_RULE,
    width: int = FEATURE_WIDTH,
) -> StreamingQuery:
    """Incrementally train a logistic regression model on each micro-batch's ``train`` samples.

    Models are saved to ``<output>/models/<batch_id>`` for the scoring jobs. Each batch in the
    ``state`` table stores the weight and cumulative sample and positive counts for each feature.
    """

    def train_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = BatchLog(spark, output)
        if store.has(batch_id):
            return
        initial = (
            _load_model_state(store, batch_id - 1)
            if batch_id
            else sgd.SgdModel.untrained(width)
        )
        with cached(
            parse_svmlight(batch.where("data_split = 'train'"), width).accepted
        ) as samples:
            model = sgd.run_averaged_epoch(samples, update_rule, initial)
        scoring_model = linear.models_from_matrix(spark, model.weight[None])
        save_models(scoring_model, f"{output}/models/{batch_id}")
        state = from_arrays(spark, idx=np.arange(width), **model._asdict())
        store.commit(
            batch_id, state=state.select("idx", "samples", "positives", "weight")
        )

    return start_foreach_batch(lines, output, train_batch, trigger_interval)
