"""Apply and evaluate the saved linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.learning import linear
from cohortflow.operators import metrics, roc
from cohortflow.operators.ordering import add_row_number
from cohortflow.plans.features import sparse_vectors
from cohortflow.plans.samples import well_formed_samples
from cohortflow.sources import exports
from cohortflow.sources.delimited import read_delimited, write_delimited
from cohortflow.sources.models import LinearModels, load_models, save_models
from cohortflow.sources.tables import load_table
from cohortflow.workspace import materialize, get_run_folder


def _load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "linear_weights")


def _score_with_single_model(
    spark: SparkSession, data_dir: str, samples: DataFrame
) -> DataFrame:
    return linear.score_models(
        samples, linear.single_model(_load_weights(spark, data_dir))
    )


def _score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models = LinearModels.found_in(_load_weights(spark, data_dir))
    return linear.score_models(well_formed_samples(spark, data_dir), models)


def persist_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the single model and the ensemble, returning all their weights."""
    output, weights = output or get_run_folder(spark, "models"), _load_weights(
        spark, data_dir
    )

    def save_and_reload(models: LinearModels, name: str) -> DataFrame:
        save_models(models, f"{output}/{name}")
        loaded = load_models(spark, f"{output}/{name}").dense()
        return loaded.selectExpr("model_id", "idx", f"'{name}' AS stored_as", "weight")

    single = save_and_reload(linear.single_model(weights), "single")
    return single.unionByName(
        save_and_reload(linear.ensemble_members(weights), "ensemble")
    )


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's probability and class with the single model."""
    scored = _score_with_single_model(
        spark, data_dir, well_formed_samples(spark, data_dir)
    )
    return scored.select("patient_id", "label", "probability", "prediction")


def score_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's mean, minimum and maximum probability across ensemble members."""
    members = linear.ensemble_members(_load_weights(spark, data_dir))
    return linear.score_ensemble(
        well_formed_samples(spark, data_dir).drop("data_split"), members
    )


def write_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each test patient's predicted class to a submission CSV and read it back."""
    output = output or get_run_folder(spark, "predictions")
    test_df = well_formed_samples(spark, data_dir).where("data_split = 'test'")
    scored = _score_with_single_model(spark, data_dir, test_df)
    predictions = materialize(scored.selectExpr("patient_id", "prediction AS label"))
    exports.write_predictions(predictions, output)
    return read_delimited(spark, output, "patient_id bigint, label int", header=True)


def score_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank event log patients by the single model's mortality probability and write a CSV."""
    scored = _score_with_single_model(spark, data_dir, sparse_vectors(spark, data_dir))
    risk_order = [F.round("probability", roc.SCORE_DECIMALS).desc(), "patient_id"]
    ranked = add_row_number(
        scored.select("patient_id", "label", "probability"),
        "risk_rank",
        risk_order,
        start=1,
    )
    output = output or get_run_folder(spark, "risk_ranking")
    write_delimited(ranked, output, header=True, order_by=["risk_rank"])
    return ranked


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts and derived metrics per saved model and split."""
    scored = _score_with_all_models(spark, data_dir)
    return metrics.classification_metrics(scored, ["model_id", "data_split"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per saved model and split."""
    return roc.roc_auc(
        _score_with_all_models(spark, data_dir), ["model_id", "data_split"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per saved model and split."""
    return roc.roc_curve(
        _score_with_all_models(spark, data_dir), ["model_id", "data_split"]
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve and approximate AUC per saved model over all samples."""
    return roc.approx_roc_curve(_score_with_all_models(spark, data_dir), ["model_id"])
