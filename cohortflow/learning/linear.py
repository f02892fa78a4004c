"""Score sparse samples with linear models and linear ensembles."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.barriers import optimization_barrier
from cohortflow.functions.probability import array_sum, sigmoid
from cohortflow.learning.arrays import (
    MAX_WEIGHTS,
    check_model_size,
    matrix_to_list_array,
)
from cohortflow.sources.models import LinearModels
from cohortflow.sources.tables import from_arrays

# Terms are scaled down by this factor before summing, so that large terms of opposite sign do not
# overflow and produce NaN. Scaling by a power of two loses no precision.
_OVERFLOW_HEADROOM = 2.0**32


def single_model(weights: DataFrame) -> LinearModels:
    """Select the standalone model (``model_id = 0`` by convention) from a weight table."""
    return LinearModels(weights.where("model_id = 0"), [0])


def ensemble_members(weights: DataFrame) -> LinearModels:
    """Select the ensemble members (``model_id > 0`` by convention) from a weight table."""
    return LinearModels.found_in(weights.where("model_id > 0"))


def models_from_matrix(spark: SparkSession, matrix: ArrayLike) -> LinearModels:
    """Convert a weight matrix to one model per row, with ids starting at 0."""
    matrix = np.asarray(matrix, np.float64)
    model_ids, idxs = np.indices(matrix.shape).reshape(2, -1)
    weights = from_arrays(spark, model_id=model_ids, idx=idxs, weight=matrix.ravel())
    return LinearModels(weights, list(range(len(matrix))), matrix.shape[1])


def stack_models(first: LinearModels, second: LinearModels) -> LinearModels:
    """Append ``second`` to ``first`` with new ids, so that both can be scored in one pass."""
    offset = max(first.model_ids) + 1 - min(second.model_ids, default=0)
    return LinearModels(
        first.weights.unionByName(
            second.weights.withColumn("model_id", F.col("model_id") + offset)
        ),
        [*first.model_ids, *(model_id + offset for model_id in second.model_ids)],
        max(first.width, second.width),
        [*_intercepts(first), *_intercepts(second)],
    )


def _intercepts(models: LinearModels) -> list[float]:
    return models.intercepts or [0.0] * len(models.model_ids)


def _collect_weight_matrix(models: LinearModels) -> np.ndarray:
    """Collect the weights as one dense row per model, raising if they exceed the size limit."""
    selected = models.weights.where(
        F.col("model_id").isin(models.model_ids) & (F.col("idx") >= 0)
    )
    table = (
        selected.select("model_id", "idx", "weight")
        .dropna()
        .limit(MAX_WEIGHTS + 1)
        .toArrow()
    )
    model_ids, idxs, weights = (column.to_numpy() for column in table.columns)
    width = int(idxs.max(initial=0)) + 1
    check_model_size(max(len(table), len(models.model_ids) * width))
    masks = (model_ids == model_id for model_id in models.model_ids)
    return np.reshape(
        [np.bincount(idxs[mask], weights[mask], width) for mask in masks], (-1, width)
    )


class Scorer:
    """Collect model weights once and reuse them to score DataFrames or streaming micro-batches.

    The weights are stored in a single row and sent to every task through an uncorrelated scalar
    subquery. The plan size is therefore independent of the models, and scoring runs in the JVM
    without a shuffle.
    """

    def __init__(self, models: LinearModels):
        fields = {
            "model_id": pa.array(models.model_ids, pa.int64()),
            "intercept": pa.array(_intercepts(models), pa.float64()),
            "weights": matrix_to_list_array(
                _collect_weight_matrix(models) / _OVERFLOW_HEADROOM
            ),
        }
        model_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        model_list = pa.ListArray.from_arrays([0, len(model_structs)], model_structs)
        self._models = from_arrays(models.weights.sparkSession, models=model_list)

    def with_margins(self, samples: DataFrame, only: str | None = None) -> DataFrame:
        """Replace the feature columns with ``margins``, an array of one linear score per model.

        ``only`` names a column of model ids to score for each row. All other margins are null.
        """
        term = "coalesce(get(model.weights, try_cast(idx AS int)) * value, 0)"
        terms = f"zip_with(idxs, vals, (idx, value) -> {term})"
        scaled_sum = f"aggregate({terms}, 0D, (sum, term) -> sum + term)"
        total = f"{scaled_sum} * {_OVERFLOW_HEADROOM}D + model.intercept"
        margin = (
            f"if(array_contains({only}, model.model_id), {total}, NULL)"
            if only
            else total
        )
        # Reference the subquery only once, so that Spark inlines it instead of copying it per row.
        return (
            samples.withColumn("_models", self._models.scalar())
            .withColumn("margins", F.expr(f"transform(_models, model -> {margin})"))
            .drop("_models", "idxs", "vals")
            .withColumn("margins", optimization_barrier(F.col("margins")))
        )


def with_margins(
    samples: DataFrame, models: LinearModels, only: str | None = None
) -> DataFrame:
    """Score a single DataFrame; see :meth:`Scorer.with_margins`."""
    return Scorer(models).with_margins(samples, only)


def score_models(
    samples: DataFrame, models: LinearModels, *, only: str | None = None
) -> DataFrame:
    """Return the ``margin``, ``probability`` and ``prediction`` per sample and ``model_id``.

    If ``only`` names a column of model ids, each sample is scored by those models only.
    """
    model_ids = f"CAST(array({', '.join(map(str, models.model_ids))}) AS array<bigint>)"
    return (
        with_margins(samples, models, only)
        .selectExpr(
            "* EXCEPT (margins)",
            f"inline(arrays_zip({model_ids}, margins)) AS (model_id, margin)",
        )
        .where(f"array_contains({only}, model_id)" if only else "true")
        .withColumns(
            {
                "probability": sigmoid(F.col("margin")),
                "prediction": F.expr("int(margin > 0)"),
            }
        )
    )


def score_ensemble(samples: DataFrame, members: LinearModels) -> DataFrame:
    """Return the members' mean, min and max ``probability`` and a ``prediction`` per sample."""
    if not members.model_ids:
        raise ValueError("the ensemble has no members")
    return (
        with_margins(samples, members)
        .withColumn("votes", F.transform("margins", sigmoid))
        .withColumn("probability", array_sum(F.col("votes")) / len(members.model_ids))
        .selectExpr(
            "* EXCEPT (margins, votes)",
            "array_min(votes) AS min_probability",
            "array_max(votes) AS max_probability",
            "int(probability > 0.5) AS prediction",
        )
    )
