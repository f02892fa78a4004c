"""End-to-end jobs that train a mortality model on the raw event log and score every patient."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.fingerprints import content_fingerprint
from cohortflow.learning import linear, sgd
from cohortflow.learning.classifiers import fit_classifier
from cohortflow.learning.ordered_sgd import ordered_ensemble
from cohortflow.operators import features
from cohortflow.operators.metrics import classification_metrics
from cohortflow.operators.roc import roc_curve
from cohortflow.operators.sampling import (
    ENSEMBLE_SIZE,
    SEED,
    bag_samples,
    train_test_split,
)
from cohortflow.operators.timeline import observed_events
from cohortflow.sources import exports, files
from cohortflow.sources.delimited import write_delimited
from cohortflow.sources.extracts import read_event_log, read_feature_map
from cohortflow.sources.models import load_models, save_models
from cohortflow.sources.svmlight import parse_svmlight, to_lines
from cohortflow.sources.tables import write_folder
from cohortflow.workspace import frees_scratch, materialize, run_concurrently

RESULT_COLUMNS = ["patient_id", "label", "features", "data_split", "probability"]
MEMBER_UPDATE_RULE = sgd.UpdateRule(step_size=0.01)


def _with_feature_count(samples: DataFrame) -> DataFrame:
    return samples.withColumn("features", F.expr("bigint(size(idxs))"))


@frees_scratch
def events_to_risk_model(
    spark: SparkSession, input_folder: str, output: str, *, seed: int = SEED
) -> DataFrame:
    """Build typed features, fit logistic regression on a random 80%, and score every patient.

    Writes ``model``, ``feature_maxima`` and the test set's ``metrics`` and ``predictions``
    under ``output``.
    """
    feature_map = read_feature_map(spark, input_folder)
    observed = observed_events(*read_event_log(spark, input_folder))
    values = materialize(features.typed_values(observed, feature_map))
    write_folder(features.feature_maxima(values), f"{output}/feature_maxima")
    scaled = features.max_normalize(
        values, spark.read.parquet(f"{output}/feature_maxima")
    )

    samples = materialize(
        train_test_split(features.build_sparse_vectors(scaled), seed=seed)
    )
    num_features = feature_map.selectExpr("coalesce(max(idx), 0) + 1").first()[0]
    model = fit_classifier(
        "logistic_regression", samples.where("data_split = 'train'"), num_features
    )
    scored = materialize(model.predict(_with_feature_count(samples)))

    test_scores = scored.where("data_split = 'test'")
    predictions = test_scores.selectExpr("patient_id", "prediction AS label")
    metrics = classification_metrics(test_scores)
    run_concurrently(
        spark,
        [
            partial(model.save, spark, f"{output}/model"),
            partial(write_delimited, metrics, f"{output}/metrics", header=True),
            partial(exports.write_predictions, predictions, f"{output}/predictions"),
        ],
    )
    return scored.select(RESULT_COLUMNS)


def _build_samples(
    spark: SparkSession, input_folder: str, output: str, seed: int
) -> None:
    observed = observed_events(*read_event_log(spark, input_folder))
    counts = materialize(features.count_events(observed))
    vocabulary = features.build_vocabulary(counts)
    samples = features.build_sparse_vectors(features.count_features(counts, vocabulary))
    lines = materialize(train_test_split(to_lines(samples), seed=seed).drop("label"))
    # Train on the serialized values (six decimals) so results are reproducible from the text files.
    parsed_samples = parse_svmlight(lines, vocabulary.count()).accepted
    run_concurrently(
        spark,
        [
            partial(write_folder, parsed_samples, f"{output}/samples"),
            partial(write_folder, vocabulary, f"{output}/feature_maxima"),
            partial(exports.write_vocabulary, vocabulary, f"{output}/vocabulary"),
            partial(exports.write_train_and_test, lines, output, with_ids=True),
        ],
    )


def _train_members(
    spark: SparkSession, output: str, seed: int, legs_in_flight: int | None
) -> None:
    num_features = spark.read.parquet(f"{output}/feature_maxima").count()
    training = spark.read.parquet(f"{output}/samples").where("data_split = 'train'")
    bagged = bag_samples(training, seed=seed)
    exports.write_bags(bagged, f"{output}/bags")
    options = {"legs_in_flight": legs_in_flight, "progress_folder": f"{output}/settled"}
    members = ordered_ensemble(
        bagged, ENSEMBLE_SIZE, MEMBER_UPDATE_RULE, num_features, **options
    )
    save_models(members, f"{output}/model")


def _score_patients(spark: SparkSession, output: str) -> None:
    samples = _with_feature_count(spark.read.parquet(f"{output}/samples"))
    scored = linear.score_ensemble(samples, load_models(spark, f"{output}/model"))
    write_folder(scored.select(RESULT_COLUMNS), f"{output}/scores")
    test_scores = spark.read.parquet(f"{output}/scores").where("data_split = 'test'")
    exports.write_roc(roc_curve(test_scores), output)


@frees_scratch
def events_to_ensemble(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    seed: int = SEED,
    legs_in_flight: int | None = None,
) -> DataFrame:
    """Build count features, train a bagged ensemble on a random 80%, and score every patient.

    Writes ``vocabulary``, ``training``, ``testing``, ``bags``, ``model``, ``scores``, ``roc_curve``
    and ``roc_auc`` under ``output``. A rerun with the same output skips completed stages, and
    fails if the events or deaths have changed. ``legs_in_flight`` affects only performance; its
    default is based on the cluster's core count.
    """
    markers = f"{output}/_stages"
    tables = read_event_log(spark, input_folder)
    fingerprints = [
        table.agg(content_fingerprint(*table.columns)).first()[0] for table in tables
    ]
    files.ensure_run_settings(spark, markers, {"input": fingerprints, "seed": seed})
    stages = {
        "samples": partial(_build_samples, spark, input_folder, output, seed),
        "training": partial(_train_members, spark, output, seed, legs_in_flight),
        "scoring": partial(_score_patients, spark, output),
    }
    for name, stage in stages.items():
        if not files.exists(spark, f"{markers}/{name}"):
            stage()
            files.publish_bytes(spark, f"{markers}/{name}", b"finished\n")
    return spark.read.parquet(f"{output}/scores")
