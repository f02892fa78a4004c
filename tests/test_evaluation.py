"""Test exact metrics against hand-computed values and sketches against their error bounds."""

import numpy as np
import pytest

from cohortflow.operators import roc, sketches
from cohortflow.plans import cohorts, cohorts_sql, scoring, scoring_sql
from tests.brute_force import pairwise_auc
from tests.support import collect_sorted_rows, run_sql

SCORE_SCHEMA = "label int, probability double"


@pytest.fixture
def scored(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.7), (0, 0.6), (0, 0.2), (0, 0.1)]
    return spark.createDataFrame(rows, SCORE_SCHEMA).selectExpr(
        "*", "int(probability > 0.5) prediction"
    )


def test_auc_gives_half_credit_to_tied_scores(scored):
    assert collect_sorted_rows(roc.roc_auc(scored)) == [(3, 4, pytest.approx(17 / 24))]
    points = [row[:4] for row in collect_sorted_rows(roc.roc_curve(scored))]
    assert points[:4] == [
        (0, None, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.7, 1, 1),
        (3, 0.6, 2, 2),
    ]


def test_auc_is_null_when_a_class_is_missing(scored):
    assert collect_sorted_rows(roc.roc_curve(scored.where("label = 1")))[-1] == (
        3,
        0.4,
        3,
        0,
        1.0,
        None,
        None,
    )
    assert collect_sorted_rows(roc.roc_curve(scored.limit(0))) == [
        (0, None, 0, 0, None, None, None)
    ]


def assert_close_to_exact_roc(curve, labels, scores):
    thresholds = np.unique(scores)[::-1, None]
    fpr, tpr = (
        np.append(0, (scores[labels == n] >= thresholds).mean(axis=1)) for n in (0, 1)
    )
    curve = curve.sort_values("fpr_pct")
    assert (
        curve.fpr_pct.tolist() == list(range(101)) and curve.tpr.is_monotonic_increasing
    )
    assert (curve.tpr >= np.interp(curve.fpr_pct / 100 - 0.002, fpr, tpr) - 0.002).all()
    assert (curve.tpr <= np.interp(curve.fpr_pct / 100 + 0.002, fpr, tpr) + 0.002).all()
    assert curve.auc.tolist() == pytest.approx(
        [pairwise_auc(labels, scores)] * 101, abs=0.002
    )
    assert set(zip(curve.positives, curve.negatives)) == {
        (labels.sum(), (1 - labels).sum())
    }


def test_approx_roc_is_close_to_exact_for_saved_models(spark, data_dir):
    curves = scoring.approx_roc_curve(spark, data_dir).toPandas()
    scores = run_sql(data_dir, scoring_sql.MODEL_SCORES).to_pandas()
    for model_id, model_scores in scores.groupby("model_id"):
        curve = curves[curves.model_id == model_id]
        assert_close_to_exact_roc(
            curve, model_scores.label.to_numpy(), model_scores.probability.to_numpy()
        )


def test_approx_roc_handles_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6000)
    scores = 0.5 + 1e-7 * (labels + rng.normal(size=6000)) * (rng.random(6000) > 0.33)
    scored = spark.createDataFrame(
        list(zip(labels.tolist(), scores.tolist())), SCORE_SCHEMA
    )
    assert_close_to_exact_roc(roc.approx_roc_curve(scored).toPandas(), labels, scores)
    assert roc.approx_roc_curve(scored.where("label = 1")).isEmpty()


@pytest.fixture(params=["large", "awkward"])
def tables(request, data_root, awkward_dir):
    return {"large": str(data_root / "sf0.1"), "awkward": awkward_dir}[request.param]


def test_quantile_ranks_are_within_one_percent(spark, tables):
    amounts = run_sql(tables, cohorts_sql.PATIENT_METRICS).to_pandas().dropna()
    groups = {key: rows.amount for key, rows in amounts.groupby(["cohort", "metric"])}
    estimates = collect_sorted_rows(cohorts.approx_cohort_quantiles(spark, tables))
    assert len(estimates) == 4 * len(groups)
    for cohort, metric, pct, num_patients, estimate in estimates:
        exact = groups[cohort, metric]
        assert num_patients == len(exact) and (exact == estimate).any()
        assert (exact < estimate).mean() <= (pct + 1) / 100
        assert (exact <= estimate).mean() >= (pct - 1) / 100


def test_distinct_counts_are_within_three_percent(spark, tables):
    exact_sql = f"""
        SELECT cohort, year(event_date), count(*), count(DISTINCT patient_id),
               count(DISTINCT (patient_id, event_date)), count(DISTINCT event_id)
        FROM ({cohorts_sql.COHORT_EVENTS}) WHERE event_date IS NOT NULL GROUP BY ALL"""
    estimates = collect_sorted_rows(cohorts.approx_encounter_counts(spark, tables))
    for actual, expected in zip(
        estimates, collect_sorted_rows(run_sql(tables, exact_sql)), strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.03
        )


def test_top_codes_are_exact_within_sketch_capacity(spark, tables):
    estimates = cohorts.approx_top_events(spark, tables).drop("group_rows")
    assert collect_sorted_rows(estimates) == collect_sorted_rows(
        run_sql(tables, cohorts_sql.TOP_EVENTS)
    )


def test_top_codes_are_complete_without_heavy_hitters(spark):
    events = spark.range(5000).selectExpr(
        "'alive' AS cohort", "if(id < 1000, 'LAB' || id % 2, 'DIAG' || id) AS event_id"
    )
    top_events = collect_sorted_rows(
        sketches.approx_top_events(events, tracked_codes=5)
    )
    assert [row[1] for row in top_events] == ["DIAG"] * 5 + ["LAB"] * 2
    assert top_events[-1] == ("alive", "LAB", 2, 1000, "LAB1", 500)
