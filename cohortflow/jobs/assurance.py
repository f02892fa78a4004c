"""Backtesting and probability calibration for saved models."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.learning import isotonic, linear
from cohortflow.operators import features
from cohortflow.operators.backtest import values_as_of
from cohortflow.operators.roc import SCORE_DECIMALS, roc_auc
from cohortflow.operators.timeline import GAP_DAYS, WINDOW_DAYS
from cohortflow.sources.delimited import write_delimited
from cohortflow.sources.models import load_model, load_models
from cohortflow.sources.svmlight import parse_svmlight, read_split_lines
from cohortflow.sources.tables import load_event_log, load_table, write_folder
from cohortflow.workspace import frees_scratch, materialize, run_concurrently

YEARLY_CUTOFFS = tuple(f"{year}-12-01" for year in range(2012, 2025))


@frees_scratch
def risk_backtest(
    spark: SparkSession,
    input_folder: str,
    model: str,
    output: str,
    *,
    cutoffs: Sequence[str] = YEARLY_CUTOFFS,
    days_ahead: int = GAP_DAYS,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Score patients alive at each cutoff on point-in-time features and compare with later deaths.

    The input must be a table folder, the only format with event load times. Features are scaled by
    their maxima at each cutoff. Writes ``scores`` and ``summary`` (patients, deaths and ROC AUC
    per cutoff) as CSV under ``output``. Returns each score with its cutoff's ``auc``.
    """
    saved_model = load_model(spark, model)
    cutoff_dates = [datetime.date.fromisoformat(day) for day in cutoffs]
    feature_map = load_table(spark, input_folder, "event_feature_map")
    tables = *load_event_log(spark, input_folder), feature_map
    values = materialize(values_as_of(*tables, cutoff_dates, days_ahead, window_days))
    maxima = materialize(features.feature_maxima(values, by=["cutoff"]))
    samples = features.build_sparse_vectors(
        features.max_normalize(values, maxima), by=["cutoff"]
    )
    samples_with_counts = samples.withColumn("features", F.expr("bigint(size(idxs))"))
    scores = materialize(
        linear.score_models(samples_with_counts, saved_model).select(
            "cutoff", "patient_id", "features", "label", "probability"
        )
    )
    summary = materialize(
        roc_auc(scores, ["cutoff"]).selectExpr(
            "cutoff", "positives + negatives AS patients", "positives AS deaths", "auc"
        )
    )
    write_csv = partial(write_delimited, header=True)
    run_concurrently(
        spark,
        [
            partial(write_csv, scores, f"{output}/scores", by=["cutoff"]),
            partial(write_csv, summary, f"{output}/summary", order_by=["cutoff"]),
        ],
    )
    # Broadcast the summary, which has only one row per cutoff.
    return scores.join(F.broadcast(summary.select("cutoff", "auc")), "cutoff")


def load_curve(spark: SparkSession, output: str) -> DataFrame:
    """Load the curve saved by :func:`calibrate_ensemble`, for use with ``isotonic.apply_curve``."""
    return spark.read.schema(isotonic.CURVE_SCHEMA).parquet(f"{output}/curve")


@frees_scratch
def calibrate_ensemble(
    spark: SparkSession,
    model: str,
    samples: str,
    output: str,
    *,
    fitted_split: str = "validation",
) -> DataFrame:
    """Calibrate a saved ensemble's scores to one split's mortality rates by isotonic regression.

    ``samples`` has one subfolder per split, containing SVMLight files with leading patient ids.
    Writes ``curve`` and ``errors`` (per-split mean squared error of score and risk) to ``output``.
    Returns each sample's ``score`` and ``risk``; the risk is null if ``fitted_split`` has no rows.
    """
    ensemble = load_models(spark, model)
    parsed = parse_svmlight(read_split_lines(spark, samples), ensemble.width).accepted
    score = F.round("probability", SCORE_DECIMALS).alias("score")
    scored = materialize(
        linear.score_ensemble(parsed, ensemble).select(
            "patient_id", "data_split", "label", score
        )
    )
    curve = isotonic.fit_isotonic(scored.where(F.col("data_split") == fitted_split))
    write_folder(curve, f"{output}/curve")
    risks = materialize(isotonic.apply_curve(scored, load_curve(spark, output)))
    errors = risks.groupBy("data_split").agg(
        F.count("*").alias("samples"),
        *(
            F.expr(f"avg(pow({name} - label, 2)) AS {name}_error")
            for name in ("score", "risk")
        ),
    )
    write_delimited(errors.repartition(1), f"{output}/errors", header=True)
    return risks
