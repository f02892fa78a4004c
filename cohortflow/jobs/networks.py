"""End-to-end neural network training and batch inference.

Training jobs write ``epochs`` (training state), ``history`` (loss and accuracy per epoch, as CSV)
and ``best`` (the model to serve) under ``output``. A rerun with the same output and data resumes
training; a rerun with different data or settings fails before modifying anything.

``batch_size`` and ``step_size`` have network-specific defaults. ``averagings`` is the number of
times per epoch that shard weights are averaged; its default depends on the data size, up to three.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.jobs.sequences import load_codemap, load_pieces, save_codemap
from cohortflow.neural import histories
from cohortflow.neural.checkpoints import Checkpoint, load_checkpoint, save_checkpoint
from cohortflow.neural.inference import score_signals
from cohortflow.neural.networks import (
    SIGNAL_NETWORKS,
    Network,
    build_signal_network,
    build_visit_network,
)
from cohortflow.neural.training import HISTORY, train_network
from cohortflow.operators import visits
from cohortflow.operators.metrics import confusion_matrix
from cohortflow.operators.sequences import explode_pieces
from cohortflow.operators.signals import (
    filter_complete_segments,
    label_segments,
    filter_unusable_segments,
)
from cohortflow.schemas import SIGNAL_CLASSES
from cohortflow.sources import delimited, files
from cohortflow.sources.delimited import read_signal_splits, write_delimited
from cohortflow.sources.exports import write_death_probabilities
from cohortflow.sources.extracts import read_visit_tables
from cohortflow.sources.tables import from_records
from cohortflow.workspace import frees_scratch, materialize

log = logging.getLogger(__name__)

_HYPERPARAMETER_SCHEMA = "setting int, batch_size int, step_size double"


def _publish_training_results(
    history: DataFrame, best: Checkpoint, output: str
) -> Checkpoint:
    """Write the training history and best checkpoint, and return the reloaded checkpoint."""
    write_delimited(history.coalesce(1), f"{output}/history", header=True)
    save_checkpoint(history.sparkSession, best, f"{output}/best/weights")
    return load_checkpoint(history.sparkSession, f"{output}/best/weights", best.network)


def seizure_train(
    spark: SparkSession,
    train: str,
    validation: str,
    test: str,
    output: str,
    *,
    network_type: str = "lstm",
    epochs: int = 100,
    seed: int = 1,
    batch_size: int | None = None,
    step_size: float | None = None,
    averagings: int | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Train an EEG classifier (baseline, mlp, cnn or lstm) and return its test confusion matrix.

    The number of unusable segments is logged, and written per split and reason to ``unusable``.
    """
    network = build_signal_network(network_type).tuned(batch_size, step_size)
    paths = {"train": train, "validation": validation, "test": test}
    segments = read_signal_splits(spark, paths, with_ids=with_ids)
    unusable = materialize(
        filter_unusable_segments(segments).groupBy("data_split", "reason").count()
    )
    log.warning(
        "%d unusable segments",
        unusable.selectExpr("coalesce(sum(count), 0)").first()[0],
    )

    labelled = label_segments(segments)
    options = {"epochs": epochs, "seed": seed, "averagings": averagings}
    run = train_network(
        network, labelled, ["segment_id"], f"{output}/epochs", **options
    )
    write_delimited(unusable, f"{output}/unusable", header=True)
    best_checkpoint = _publish_training_results(run.history, run.best, output)
    predictions = score_signals(labelled.where("data_split = 'test'"), best_checkpoint)
    matrix = confusion_matrix(predictions, len(SIGNAL_CLASSES))
    return matrix.withColumn("best_epoch", F.lit(best_checkpoint.epoch_no))


def _require_complete_folder(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} is missing or was not completely saved")
    return path


@frees_scratch
def apply_seizure_network(
    spark: SparkSession, model: str, segments: str, output: str
) -> DataFrame:
    """Classify recordings with the network that ``seizure_train`` saved in the folder ``model``.

    The first CSV column is ``segment_id``; ``y`` is not required. Writes each complete recording's
    class and probabilities to ``predictions``, and skipped counts per reason to ``skipped``.
    """
    weights_path = _require_complete_folder(spark, f"{model}/best/weights")
    names = [
        row.network
        for row in spark.read.parquet(weights_path).select("network").take(1)
    ]
    if not names or names[0] not in SIGNAL_NETWORKS:
        raise ValueError(f"{weights_path} holds no EEG network")
    checkpoint = load_checkpoint(spark, weights_path, build_signal_network(names[0]))
    recordings = delimited.read_signals(spark, segments, with_ids=True)
    skipped = filter_unusable_segments(recordings, labelled=False)
    write_delimited(skipped.groupBy("reason").count(), f"{output}/skipped", header=True)
    log.warning("skipped %d segments", skipped.count())
    probability_exprs = (
        f"probabilities[{n}] AS p{n}" for n in range(len(SIGNAL_CLASSES))
    )
    scored = score_signals(filter_complete_segments(recordings), checkpoint)
    result = materialize(
        scored.selectExpr("segment_id", "predicted_class", *probability_exprs)
    )
    write_delimited(result, f"{output}/predictions", header=True)
    return result


def _load_encoded_histories(
    spark: SparkSession, input_folder: str
) -> tuple[DataFrame, ...]:
    """Load a visit folder and return its history chunks, outcomes and training code map."""
    admissions, diagnoses, outcomes = read_visit_tables(spark, input_folder)
    codemap = materialize(visits.build_codemap(diagnoses.where("data_split = 'train'")))
    chunks = histories.cut_histories(
        visits.multi_hot_visits(admissions, diagnoses, codemap)
    )
    return chunks, outcomes, codemap


def _build_network(codemap: DataFrame) -> Network:
    return build_visit_network(max(visits.codemap_width(codemap), 1))


def _publish_and_test(
    history: DataFrame,
    best: Checkpoint,
    codemap: DataFrame,
    chunks: DataFrame,
    output: str,
) -> DataFrame:
    """Publish a checkpoint with its code map, then score the test split with the saved copy."""
    save_codemap(codemap, f"{output}/best/codemap")
    checkpoint = _publish_training_results(history, best, output)
    scores = materialize(
        histories.score_visits(chunks.where("data_split = 'test'"), checkpoint)
    )
    write_death_probabilities(scores, f"{output}/predictions")
    return scores


def _evaluate_checkpoints(
    chunks: DataFrame, outcomes: DataFrame, checkpoints: Sequence[Checkpoint]
) -> tuple[DataFrame, int]:
    """Return each checkpoint's validation scores and the index of the first most accurate one."""
    scored = histories.score_checkpoints(
        chunks.where("data_split = 'validation'"), checkpoints
    )
    labelled = materialize(visits.attach_labels(scored, outcomes))
    correct_counts = (
        labelled.where("int(probability > 0.5) = label").groupBy("checkpoint").count()
    )
    best_row = correct_counts.orderBy(F.desc("count"), "checkpoint").first()
    best_idx = best_row.checkpoint if best_row else 0
    columns = ["checkpoint", "subject_id", "label", "visit_count", "probability"]
    return (
        labelled.selectExpr(*columns, f"checkpoint = {best_idx} AS is_best"),
        best_idx,
    )


@frees_scratch
def visit_gru_train(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    epochs: int = 5,
    seed: int = 1,
    batch_size: int | None = None,
    step_size: float | None = None,
    averagings: int | None = None,
) -> DataFrame:
    """Train the recurrent mortality network and return each test subject's death probability.

    The code map is saved to ``best/codemap`` and the probabilities to ``predictions``.
    """
    chunks, outcomes, codemap = _load_encoded_histories(spark, input_folder)
    network = _build_network(codemap).tuned(batch_size, step_size)
    options = {"epochs": epochs, "seed": seed, "averagings": averagings}
    run = histories.train_on_histories(
        network, chunks, outcomes, f"{output}/epochs", **options
    )
    test_scores = _publish_and_test(run.history, run.best, codemap, chunks, output)
    return visits.attach_labels(test_scores, outcomes).selectExpr(
        "subject_id",
        "label",
        "visit_count",
        "probability",
        f"{run.best.epoch_no} AS best_epoch",
    )


@frees_scratch
def tune_visit_network(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    batch_sizes: Sequence[int] = (32, 128),
    step_sizes: Sequence[float] = (0.001, 0.01),
    epochs: int = 5,
    seed: int = 1,
    averagings: int | None = None,
) -> DataFrame:
    """Grid-search batch size and step size for the mortality network, and save the best model.

    All settings share the same initial weights and cached examples. ``output`` has the layout of
    ``visit_gru_train``, with every setting in ``history`` and the best one in ``best/setting``.
    Returns each validation subject's death ``probability`` per setting and epoch; ``is_best`` marks
    the most accurate checkpoint, with ties broken by lowest setting and then earliest epoch.
    """
    chunks, outcomes, codemap = _load_encoded_histories(spark, input_folder)
    base_network = _build_network(codemap)
    grid = list(product(batch_sizes, step_sizes))
    networks = {
        f"{output}/epochs/{n}": base_network.tuned(*setting)
        for n, setting in enumerate(grid)
    }
    options = {"epochs": epochs, "seed": seed, "averagings": averagings}
    runs = histories.tune_on_histories(networks, chunks, outcomes, **options)
    checkpoint_keys = list(product(range(len(grid)), range(epochs)))
    checkpoints = [
        runs[setting].after_epoch(epoch_no) for setting, epoch_no in checkpoint_keys
    ]
    scores, best_idx = _evaluate_checkpoints(chunks, outcomes, checkpoints)

    records = [
        (n, setting, *grid[setting], epoch)
        for n, (setting, epoch) in enumerate(checkpoint_keys)
    ]
    metadata = from_records(
        spark, records, f"checkpoint int, {_HYPERPARAMETER_SCHEMA}, epoch_no int"
    )
    metrics = [
        (n, *grid[n], *row)
        for n, run in enumerate(runs)
        for row in run.history.collect()
    ]
    history = from_records(spark, metrics, f"{_HYPERPARAMETER_SCHEMA}, {HISTORY}")
    best_setting = metadata.where(f"checkpoint = {best_idx}").drop("checkpoint")
    write_delimited(best_setting.coalesce(1), f"{output}/best/setting", header=True)
    _publish_and_test(history, checkpoints[best_idx], codemap, chunks, output)
    return F.broadcast(metadata).join(scores, "checkpoint").drop("checkpoint")


@frees_scratch
def train_from_sequences(
    spark: SparkSession,
    dataset: str,
    output: str,
    *,
    epochs: int = 5,
    seed: int = 1,
    batch_size: int | None = None,
    step_size: float | None = None,
    averagings: int | None = None,
) -> DataFrame:
    """Train the mortality network using only the folder written by ``sequence_dataset``.

    ``output`` has the layout of ``visit_gru_train``. Returns each validation subject's death
    ``probability`` after every epoch, with ``is_best`` marking the rows of the selected epoch.
    """
    sequences = load_pieces(spark, dataset)
    codemap = load_codemap(spark, f"{dataset}/codemap")
    stays = explode_pieces(sequences).groupBy(
        *visits.SUBJECT_KEYS, "hadm_id", "admittime"
    )
    chunks = histories.cut_histories(
        stays.agg(F.expr("sort_array(collect_set(idx)) AS hot_idxs"))
    )
    outcomes = sequences.where("piece = 0").selectExpr(
        *visits.SUBJECT_KEYS, "piece AS row_id", "label AS mortality"
    )
    network = _build_network(codemap).tuned(batch_size, step_size)
    options = {"epochs": epochs, "seed": seed, "averagings": averagings}
    run = histories.train_on_histories(
        network, chunks, outcomes, f"{output}/epochs", **options
    )
    checkpoints = [run.after_epoch(epoch_no) for epoch_no in range(epochs)]
    scores, best_idx = _evaluate_checkpoints(chunks, outcomes, checkpoints)
    _publish_and_test(run.history, checkpoints[best_idx], codemap, chunks, output)
    return scores.withColumnRenamed("checkpoint", "epoch_no")


@frees_scratch
def apply_visit_network(
    spark: SparkSession, model: str, stays: str, output: str
) -> DataFrame:
    """Score a visit folder with the trained network and code map saved in ``model``.

    Outcome files are not required. Writes one CSV folder of probabilities per split to ``output``.
    Returns each subject's ``visit_count``, ``unknown_codes`` and death ``probability``.
    """
    codemap = load_codemap(
        spark, _require_complete_folder(spark, f"{model}/best/codemap")
    )
    num_features = visits.codemap_width(codemap)
    if codemap.count() != num_features:
        raise ValueError(
            f"the code map of {model} does not number the network's inputs"
        )
    weights_path = _require_complete_folder(spark, f"{model}/best/weights")
    checkpoint = load_checkpoint(
        spark, weights_path, build_visit_network(max(num_features, 1))
    )
    encoded = materialize(
        visits.multi_hot_visits(*delimited.read_stays(spark, stays), codemap)
    )
    unknown_counts = encoded.groupBy(visits.SUBJECT_KEYS).agg(
        F.expr("sum(dropped) AS unknown_codes")
    )
    scored = histories.score_visits(histories.cut_histories(encoded), checkpoint)
    result = materialize(
        scored.join(unknown_counts, visits.SUBJECT_KEYS).select(
            *visits.SUBJECT_KEYS, "visit_count", "unknown_codes", "probability"
        )
    )
    rows = result.selectExpr(
        "data_split", "subject_id AS SUBJECT_ID", "probability AS MORTALITY"
    )
    write_delimited(
        rows, output, header=True, order_by=["SUBJECT_ID"], by=["data_split"]
    )
    return result
