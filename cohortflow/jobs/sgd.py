"""Training and evaluation of logistic models without an intercept on SVMLight files."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.learning import linear, sgd
from cohortflow.learning.ordered_sgd import ordered_ensemble
from cohortflow.operators.roc import roc_curve
from cohortflow.operators.sampling import (
    BAG_RATIO,
    ENSEMBLE_SIZE,
    SEED,
    bag_samples,
    explode_bags,
)
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources import exports
from cohortflow.sources.models import LinearModels, load_model, load_models, save_models
from cohortflow.sources.svmlight import load_samples
from cohortflow.sources.tables import from_arrays
from cohortflow.workspace import frees_scratch, materialize, run_concurrently


@frees_scratch
def sgd_train(
    spark: SparkSession,
    samples: str,
    model: str,
    *,
    step_size: float = 0.1,
    penalty: float = 0.01,
    penalty_form: str = "l2",
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Train one model with a single epoch of stochastic gradient descent, and save it.

    Returns each feature's ``weight`` and the number of ``samples`` that contain it.
    """
    rule = sgd.UpdateRule(step_size, penalty, penalty_form)
    train_samples = load_samples(spark, samples, with_ids, num_features)
    trained = sgd.run_averaged_epoch(
        train_samples, rule, sgd.SgdModel.untrained(num_features)
    )
    save_models(linear.models_from_matrix(spark, trained.weight[None]), model)
    idx = np.arange(num_features)
    return from_arrays(spark, idx=idx, samples=trained.samples, weight=trained.weight)


def _save_ensemble(
    bagged: DataFrame, train: Callable[[], LinearModels], output: str
) -> DataFrame:
    """Train and save the ensemble, write its bags and return ``model_id, idx, weight, bag_size``."""
    spark = bagged.sparkSession
    run_concurrently(
        spark,
        [
            lambda: save_models(train(), f"{output}/model"),
            partial(exports.write_bags, bagged, f"{output}/bags"),
        ],
    )
    bag_sizes = (
        explode_bags(bagged).groupBy("model_id").agg(F.expr("count(*) AS bag_size"))
    )
    weights = load_models(spark, f"{output}/model").weights
    return weights.join(bag_sizes, "model_id", "left").fillna({"bag_size": 0})


def sgd_ensemble(
    spark: SparkSession,
    samples: str,
    output: str,
    *,
    members: int = ENSEMBLE_SIZE,
    ratio: float = BAG_RATIO,
    step_size: float = 0.01,
    penalty: float = 0.0,
    penalty_form: str = "l2",
    legs_in_flight: int | None = None,
    leg_values: int | None = None,
    seed: int = SEED,
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Train a bagged ensemble, saving it to ``model`` and each member's patients to ``bags``.

    Each member is equivalent to sequential SGD over its bag in ascending patient order. Patients
    are processed in chunks of ``leg_values`` feature values, ``legs_in_flight`` chunks at a time.
    Both affect only performance, and their defaults are based on the data and the cluster. After
    an interruption, a rerun on the same samples resumes from the last checkpointed patient.
    Returns ``model_id, idx, weight, bag_size``.
    """
    rule = sgd.UpdateRule(step_size, penalty, penalty_form)
    bagged = bag_samples(
        load_samples(spark, samples, with_ids, num_features), members, ratio, seed
    )
    chunk_options = {"leg_values": leg_values, "legs_in_flight": legs_in_flight}
    train = partial(
        ordered_ensemble, bagged, members, rule, num_features, **chunk_options
    )
    return _save_ensemble(
        bagged, partial(train, progress_folder=f"{output}/settled"), output
    )


def averaged_sgd_ensemble(
    spark: SparkSession,
    training: str,
    test: str,
    output: str,
    *,
    members: int = ENSEMBLE_SIZE,
    ratio: float = BAG_RATIO,
    step_size: float = 0.01,
    penalty: float = 0.0,
    seed: int = SEED,
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Train a bagged ensemble by averaging across shards, and evaluate it on the test set.

    Each member takes one parallel pass. Writes ``model``, ``bags``, ``roc_curve`` and ``roc_auc``
    under ``output``. Returns ``model_id, idx, weight, bag_size, n_train, test_auc``.
    """
    samples = load_samples(spark, training, with_ids, num_features)
    bagged = bag_samples(samples, members, ratio, seed)
    rule = sgd.UpdateRule(step_size, penalty)
    train = partial(sgd.averaged_ensemble, bagged, members, rule, num_features)
    weights = _save_ensemble(bagged, train, output)
    curve = ensemble_roc(spark, f"{output}/model", test, output, with_ids=with_ids)
    return weights.withColumns(
        {
            "n_train": F.lit(samples.count()).cast("bigint"),
            "test_auc": F.lit(curve.agg(F.max("auc")).first()[0]).cast("double"),
        }
    )


def _evaluate_models(
    models: LinearModels, samples: str, output: str, with_ids: bool
) -> DataFrame:
    spark = models.weights.sparkSession
    test_samples = load_samples(spark, samples, with_ids, models.width)
    curve = materialize(roc_curve(linear.score_ensemble(test_samples, models)))
    exports.write_roc(curve, output)
    return curve


@frees_scratch
def model_roc(
    spark: SparkSession,
    model: str,
    samples: str,
    output: str,
    *,
    with_ids: bool = False,
) -> DataFrame:
    """Write the ROC curve and AUC of one saved model on test samples."""
    return _evaluate_models(load_model(spark, model), samples, output, with_ids)


@frees_scratch
def ensemble_roc(
    spark: SparkSession,
    model: str,
    samples: str,
    output: str,
    *,
    with_ids: bool = False,
) -> DataFrame:
    """Write the ROC curve and AUC of a saved ensemble's mean probability on test samples."""
    return _evaluate_models(load_models(spark, model), samples, output, with_ids)
