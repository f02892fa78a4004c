"""Hold-out comparison of classifiers, and cross-validation of logistic regression."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.learning.classifiers import LINEAR_LOSSES
from cohortflow.learning.linear import score_models
from cohortflow.learning.regularised import LOG_LOSS, fit_linear
from cohortflow.learning.tree import DecisionTree
from cohortflow.operators.metrics import classification_metrics
from cohortflow.operators.sampling import (
    NUM_FOLDS,
    TEST_FRACTION,
    kfold_assign,
    shuffle_split_assign,
)
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.workspace import materialize, run_concurrently


def compare_classifiers(
    train_df: DataFrame, validation_df: DataFrame, n_features: int = FEATURE_WIDTH
) -> DataFrame:
    """Fit all classifiers concurrently and return their metrics on the validation set."""
    linear_models, tree, n_train = run_concurrently(
        train_df.sparkSession,
        [
            partial(fit_linear, train_df, list(LINEAR_LOSSES.values()), n_features),
            partial(DecisionTree.fit, train_df),
            train_df.count,
        ],
    )
    scored = score_models(validation_df, linear_models)
    predictions = {
        name: scored.where(f"model_id = {i}") for i, name in enumerate(LINEAR_LOSSES)
    }
    predictions["decision_tree"] = tree.predict(validation_df)
    model_metrics = (
        classification_metrics(df).selectExpr(
            f"'{name}' AS model",
            f"{n_train}L AS n_train",
            "tp + fp + fn + tn AS n_validation",
            "tp + fn AS positives",
            "*",
        )
        for name, df in predictions.items()
    )
    return reduce(DataFrame.unionByName, model_metrics)


def _cross_validate(
    samples: DataFrame, split_col: str, n_splits: int, n_features: int
) -> DataFrame:
    """For each split, evaluate on its ``held_out`` samples a model trained on the rest."""
    models = fit_linear(samples, [LOG_LOSS] * n_splits, n_features)
    predictions = score_models(samples, models, only="held_out")
    return classification_metrics(predictions, ["model_id"]).selectExpr(
        f"int(model_id) AS {split_col}",
        "tp + fp + fn + tn AS n_test",
        "tp + fn AS positives",
        "accuracy",
        "auc_hard",
        "avg(accuracy) OVER () AS mean_accuracy",
        "avg(auc_hard) OVER () AS mean_auc_hard",
    )


def kfold_cv(
    samples: DataFrame, n_folds: int = NUM_FOLDS, n_features: int = FEATURE_WIDTH
) -> DataFrame:
    """Return the accuracy and hard-label AUC on each contiguous ``fold``, and their means."""
    assignments = kfold_assign(samples.select("patient_id"), n_folds)
    fold_starts = (
        assignments.where("fold > 0").groupBy("fold").min("patient_id").collect()
    )
    fold = sum(
        ((F.col("patient_id") >= min_id).cast("int") for _, min_id in fold_starts),
        F.lit(0),
    )
    split_samples = samples.withColumn("held_out", F.array(fold))
    return _cross_validate(split_samples, "fold", n_folds, n_features)


def shuffle_cv(
    samples: DataFrame,
    iterations: int = NUM_FOLDS,
    test_fraction: float = TEST_FRACTION,
    seed: int = 0,
    n_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Return the accuracy and hard-label AUC on each random hold-out set, and their means."""
    assignments = (
        shuffle_split_assign(
            samples.select("patient_id"), iterations, test_fraction, seed
        )
        .groupBy("patient_id")
        .agg(
            F.expr("sort_array(collect_list(if(is_test, iteration, NULL))) AS held_out")
        )
    )
    split_samples = materialize(samples.join(assignments, "patient_id"))
    return _cross_validate(
        split_samples, "iteration", iterations, n_features
    ).selectExpr(
        "iteration",
        f"{samples.count()} - n_test AS n_train",
        "* EXCEPT (iteration, positives)",
    )
