"""Save and load linear models as a folder containing a weight table and a manifest.

The weight table has the columns ``model_id, idx, weight``, and missing weights default to 0.
A table with one ``model_id`` represents a single model; a table with several is an ensemble.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.sources import files
from cohortflow.sources.tables import write_folder

MAX_MODELS = 1000
_MANIFEST = "_model.json"


class LinearModels(NamedTuple):
    """Linear models with optional ``intercepts`` in model ID order. Missing weights are zero."""

    weights: DataFrame
    model_ids: list[int]
    width: int = schemas.FEATURE_WIDTH
    intercepts: list[float] | None = None

    @classmethod
    def found_in(
        cls, weights: DataFrame, width: int = schemas.FEATURE_WIDTH
    ) -> "LinearModels":
        """Build an instance from a weight table, inferring the model IDs from its rows."""
        id_rows = weights.select("model_id").distinct().take(MAX_MODELS + 1)
        if len(id_rows) > MAX_MODELS:
            raise ValueError(f"more than {MAX_MODELS} models; split the weight table")
        return cls(weights, sorted(row.model_id for row in id_rows), width)

    def dense(self) -> DataFrame:
        """Return one row per model and feature index, filling missing weights with zero."""
        model_ids_sql = (
            f"CAST(array({', '.join(map(str, self.model_ids))}) AS array<bigint>)"
        )
        all_indices = self.weights.sparkSession.range(self.width).selectExpr(
            f"explode({model_ids_sql}) AS model_id", "id AS idx"
        )
        return all_indices.join(self.weights, ["model_id", "idx"], "left").withColumn(
            "weight", F.expr("coalesce(weight, 0)")
        )


def save_models(models: LinearModels, path: str) -> None:
    """Overwrite a model folder. The manifest is written last to mark the save as complete."""
    write_folder(models.weights.select("model_id", "idx", "weight"), path)
    spark = models.weights.sparkSession
    manifest = {
        "width": models.width,
        "model_ids": models.model_ids,
        "intercepts": models.intercepts,
        "files": files.list_names(spark, path),
    }
    files.write_json_atomic(spark, f"{path}/{_MANIFEST}", manifest)


def load_models(spark: SparkSession, path: str) -> LinearModels:
    """Load a model folder, raising ``FileNotFoundError`` if it is missing or incomplete."""
    if not files.exists(spark, f"{path}/{_MANIFEST}"):
        raise FileNotFoundError(f"{path} holds no completely saved model")
    manifest = files.read_json(spark, f"{path}/{_MANIFEST}")
    if files.list_names(spark, path) != manifest["files"]:
        raise FileNotFoundError(
            f"the weight files in {path} are not the ones that were saved"
        )
    weights = spark.read.schema(schemas.LINEAR_WEIGHTS).parquet(path)
    return LinearModels(
        weights, manifest["model_ids"], manifest["width"], manifest["intercepts"]
    )


def load_model(spark: SparkSession, path: str) -> LinearModels:
    """Load a model folder that must contain exactly one model."""
    models = load_models(spark, path)
    if len(models.model_ids) != 1:
        raise ValueError(f"{path} does not hold exactly one model")
    return models
