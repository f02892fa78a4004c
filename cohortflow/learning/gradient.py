"""Logistic regression trained with full-batch gradient descent.

Each step is one pass over the data, in which shards compute partial gradients in parallel.
Multiple hyperparameter settings are trained in the same pass.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.probability import log_loss
from cohortflow.learning.arrays import SparseRows, check_model_size, logistic
from cohortflow.learning.linear import models_from_matrix, score_models
from cohortflow.learning.progress import Progress
from cohortflow.learning.shards import Shards
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.models import LinearModels
from cohortflow.sources.tables import from_arrays
from cohortflow.workspace import materialize, create_scratch_folder

STEPS = 20


def _sum_shard_gradients(
    weights: np.ndarray, shard: int, samples: pa.Table
) -> np.ndarray:
    rows = SparseRows.of(samples)
    residuals = (
        rows.labels - logistic(rows.margins(model_weights)) for model_weights in weights
    )
    return np.stack(
        [rows.feature_totals(residual, weights.shape[1]) for residual in residuals]
    )


def gradient_descent(
    samples: DataFrame,
    progress_folder: str,
    settings: Sequence[tuple[float, float]] = ((0.1, 0.01),),
    steps: int = STEPS,
    width: int = FEATURE_WIDTH,
) -> LinearModels:
    """Fit one model per (step size, L2 penalty) setting, starting from zero weights.

    Weights are checkpointed after every step, and a rerun with the same folder resumes from there.
    """
    check_model_size(len(settings) * width)
    spark = samples.sparkSession
    weights = np.zeros((len(settings), width))
    step_sizes, penalties = np.hsplit(np.array(settings, np.float64), 2)
    with Shards.of_samples(samples) as shards:
        run_config = {
            "settings": settings,
            "samples": shards.fingerprint,
            "width": width,
        }
        progress = Progress(spark, progress_folder, run_config)
        if completed_steps := min(progress.finished(), steps):
            weights = progress.load(completed_steps - 1)["weights"]
        for step in range(completed_steps, steps):
            gradients = shards.total(
                partial(_sum_shard_gradients, weights), weights.shape
            )
            weights = weights + step_sizes * (
                gradients / max(shards.rows, 1) - penalties * weights
            )
            progress.save(step, weights=weights)
    return models_from_matrix(spark, weights)


def parameter_sweep(
    samples: DataFrame,
    step_sizes: Sequence[float] = (0.01, 0.1, 1.0),
    penalties: Sequence[float] = (0.0, 0.01),
    steps: int = STEPS,
    width: int = FEATURE_WIDTH,
) -> DataFrame:
    """Grid search step size (``eta``) and penalty (``mu``) by log loss, fitting on ``train``.

    ``is_best`` marks the first setting with the lowest loss on ``validation``.
    """
    spark = samples.sparkSession
    settings = list(product(step_sizes, penalties))
    train_val_samples = materialize(
        samples.where("data_split IN ('train', 'validation')")
    )
    training = train_val_samples.where("data_split = 'train'")
    models = gradient_descent(
        training, create_scratch_folder(spark), settings, steps, width
    )
    losses = (
        score_models(train_val_samples, models)
        .withColumn("loss", log_loss(F.col("margin"), F.col("label")))
        .groupBy(F.expr("int(model_id) AS setting"))
        .agg(
            F.expr("avg(loss) FILTER (WHERE data_split = 'train') AS train_loss"),
            F.expr(
                "avg(loss) FILTER (WHERE data_split = 'validation') AS validation_loss"
            ),
        )
    )
    eta, mu = np.array(settings, np.float64).T
    grid = from_arrays(
        spark, setting=np.arange(len(settings), dtype=np.int32), eta=eta, mu=mu
    )
    return grid.join(losses, "setting", "left").selectExpr(
        "*",
        "row_number() OVER (ORDER BY validation_loss NULLS LAST, setting) = 1 AS is_best",
    )
