"""DuckDB reference queries for :mod:`cohortflow.jobs.assurance` with default parameters."""

from cohortflow.plans.cohorts_sql import CATEGORY
from cohortflow.plans.intake_sql import DEATH_REGISTRY
from cohortflow.plans.scoring_sql import SCORE_ENSEMBLE, build_roc_auc_sql

BACKTEST_SCORES = f"""
    WITH known AS (
        SELECT *, unnest([make_date(year, 12, 1) FOR year IN range(2012, 2025)]) AS cutoff
        FROM patient_events JOIN event_feature_map USING (event_id)
        WHERE patient_id IS NOT NULL AND isfinite(event_value) AND {CATEGORY} IS NOT NULL),
    cells AS (
        SELECT cutoff, patient_id, idx, ((death_date <= cutoff + 30) IS TRUE)::INTEGER AS label,
               sum(CASE WHEN event_id LIKE 'LAB%' THEN 1 ELSE event_value END) AS amount
        FROM known LEFT JOIN ({DEATH_REGISTRY}) notice USING (patient_id)
        WHERE event_date BETWEEN cutoff - 2000 AND cutoff AND loaded_at::DATE <= cutoff
          AND (notice.patient_id IS NULL OR death_date > cutoff)
        GROUP BY ALL),
    scores AS (
        SELECT cutoff, patient_id, count(*) AS features, label,
               1 / (1 + exp(-sum(coalesce(weight, 0) * amount / top))) AS probability
        FROM (SELECT *, max(amount) OVER (PARTITION BY cutoff, idx) AS top FROM cells)
        LEFT JOIN (FROM linear_weights WHERE model_id = 0) USING (idx)
        WHERE top <> 0 GROUP BY ALL),
    areas AS ({build_roc_auc_sql("SELECT *, 0 AS model_id, cutoff AS data_split FROM scores")})
    SELECT scores.*, auc FROM scores JOIN areas ON cutoff = data_split"""

# Max-min formula for isotonic regression: the fit at a score is the maximum, over interval starts
# at or below it, of the minimum positive rate over interval ends at or above it.
CALIBRATED_RISKS = f"""
    WITH scores AS (
        SELECT patient_id, data_split, label, round(probability, 9) AS score
        FROM ({SCORE_ENSEMBLE}) JOIN svmlight_lines USING (patient_id)),
    points AS (
        SELECT score, count(*) AS samples, sum(label) AS ones
        FROM scores WHERE data_split = 'validation' GROUP BY score),
    runs AS (
        SELECT head.score AS start, tail.score,
               sum(tail.ones) OVER run / sum(tail.samples) OVER run AS rate
        FROM points head JOIN points tail ON head.score <= tail.score
        WINDOW run AS (PARTITION BY head.score ORDER BY tail.score)),
    curve AS (
        SELECT score AS knot, max(lowest) AS height
        FROM (SELECT *, min(rate) OVER (PARTITION BY start ORDER BY score DESC) AS lowest FROM runs)
        GROUP BY score)
    SELECT scores.*, coalesce(
               below.height + (above.height - below.height) * (score - below.knot)
                   / nullif(above.knot - below.knot, 0),
               below.height, above.height) AS risk
    FROM scores ASOF LEFT JOIN curve below ON score >= below.knot
    ASOF LEFT JOIN curve above ON score <= above.knot"""
