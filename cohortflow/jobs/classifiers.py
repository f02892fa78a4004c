"""Fitting, comparing and validating classifiers on SVMLight files, skipping malformed lines."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.learning import validation
from cohortflow.learning.classifiers import fit_classifier
from cohortflow.operators.sampling import NUM_FOLDS, TEST_FRACTION
from cohortflow.schemas import FEATURE_WIDTH
from cohortflow.sources.delimited import read_delimited
from cohortflow.sources.exports import write_predictions
from cohortflow.sources.svmlight import load_samples
from cohortflow.workspace import frees_scratch, materialize, run_concurrently

PREDICTION_SCHEMA = "patient_id bigint, label int"


def compare_classifiers(
    spark: SparkSession,
    training: str,
    held_out: str,
    *,
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fit logistic regression, a linear SVM and a decision tree, and evaluate on held-out data."""
    train_df, validation_df = run_concurrently(
        spark,
        [
            lambda: load_samples(spark, training, with_ids, num_features),
            lambda: load_samples(spark, held_out, with_ids, num_features),
        ],
    )
    return validation.compare_classifiers(train_df, validation_df, num_features)


@frees_scratch
def predict_mortality(
    spark: SparkSession,
    training: str,
    samples_with_ids: str,
    output: str,
    *,
    classifier: str = "logistic_regression",
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Fit a classifier, save it to ``model`` and write predictions for new patients as CSV.

    ``with_ids`` applies only to the training files; samples to score always start with a patient
    id. Returns the predicted labels as read back from ``predictions``.
    """
    train_df = load_samples(spark, training, with_ids, num_features)
    model = fit_classifier(classifier, train_df, num_features)
    model.save(spark, f"{output}/model")
    predictions = model.predict(
        load_samples(spark, samples_with_ids, True, num_features)
    )
    predicted_labels = materialize(
        predictions.selectExpr("patient_id", "prediction AS label")
    )
    write_predictions(predicted_labels, f"{output}/predictions")
    return read_delimited(
        spark, f"{output}/predictions", PREDICTION_SCHEMA, header=True
    )


def kfold_cv(
    spark: SparkSession,
    samples: str,
    *,
    folds: int = NUM_FOLDS,
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Cross-validate logistic regression over contiguous folds."""
    samples_df = load_samples(spark, samples, with_ids, num_features)
    return validation.kfold_cv(samples_df, folds, num_features)


def shuffle_cv(
    spark: SparkSession,
    samples: str,
    *,
    iterations: int = NUM_FOLDS,
    test_share: float = TEST_FRACTION,
    seed: int = 0,
    with_ids: bool = False,
    num_features: int = FEATURE_WIDTH,
) -> DataFrame:
    """Cross-validate logistic regression over independent random hold-out sets."""
    samples_df = load_samples(spark, samples, with_ids, num_features)
    return validation.shuffle_cv(samples_df, iterations, test_share, seed, num_features)
