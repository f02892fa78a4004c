"""Train mortality models on the sample table or directly from the event log."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.jobs import risk
from cohortflow.learning import gradient
from cohortflow.learning.classifiers import fit_classifier
from cohortflow.plans.samples import well_formed_samples
from cohortflow.sources.models import save_models
from cohortflow.workspace import materialize, get_run_folder

HOLDOUT_FILTER = "data_split <> 'train'"
ALL_SAMPLES_FILTER = "true"


def _fit_and_predict(
    samples: DataFrame, model_name: str, output: str | None, of: str
) -> DataFrame:
    """Fit on the training split, save and reload the model, then score samples matching ``of``."""
    spark = samples.sparkSession
    materialized = materialize(samples)
    output = output or get_run_folder(spark, model_name)
    classifier = fit_classifier(model_name, materialized.where("data_split = 'train'"))
    classifier.save(spark, output)
    return classifier.load(spark, output).predict(materialized.where(of))


def logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit L2-regularised logistic regression and predict holdout mortality probabilities."""
    samples = well_formed_samples(spark, data_dir)
    return _fit_and_predict(
        samples, "logistic_regression", output, of=HOLDOUT_FILTER
    ).drop("margin")


def linear_svm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a linear SVM and predict margins and classes for holdout patients."""
    samples = well_formed_samples(spark, data_dir)
    return _fit_and_predict(samples, "linear_svm", output, of=HOLDOUT_FILTER).drop(
        "probability"
    )


def decision_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a decision tree of depth five and predict every patient's leaf and class."""
    samples = well_formed_samples(spark, data_dir)
    return _fit_and_predict(samples, "decision_tree", output, of=ALL_SAMPLES_FILTER)


def gradient_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the weights after 20 gradient descent steps on the training split, saving progress."""
    output = output or get_run_folder(spark, "gradient_logistic")
    train_df = materialize(
        well_formed_samples(spark, data_dir).where("data_split = 'train'")
    )
    model = gradient.gradient_descent(train_df, f"{output}/steps")
    save_models(model, f"{output}/model")
    return model.weights.drop("model_id")


def gradient_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation loss for six step size and regularisation combinations."""
    return gradient.parameter_sweep(well_formed_samples(spark, data_dir))


def events_to_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a logistic model on typed features and predict each patient's mortality probability."""
    return risk.events_to_risk_model(
        spark, data_dir, output or get_run_folder(spark, "risk_model")
    )


def events_to_ensemble(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a bagged ensemble on count features and predict each patient's mortality probability."""
    return risk.events_to_ensemble(
        spark, data_dir, output or get_run_folder(spark, "ensemble")
    )
