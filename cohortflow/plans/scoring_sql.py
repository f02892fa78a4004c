"""DuckDB reference queries for :mod:`cohortflow.plans.scoring`."""

from cohortflow.plans.features_sql import DISTINCT_LABELS, TYPED_FEATURES
from cohortflow.plans.samples_sql import SAMPLE_CELLS

MODEL_SCORES = f"""
    SELECT *, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::INTEGER AS prediction
    FROM (
        SELECT model_id, patient_id, data_split, label, coalesce(sum(weight * val), 0) AS margin
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT model_id) FROM linear_weights)) AS model_id
            FROM ({SAMPLE_CELLS}))
        LEFT JOIN linear_weights USING (model_id, idx) GROUP BY ALL)"""

PERSIST_MODEL = """
    SELECT model_id, idx, CASE model_id WHEN 0 THEN 'single' ELSE 'ensemble' END AS stored_as,
           coalesce(weight, 0) AS weight
    FROM (SELECT model_id, unnest(range(3190)) AS idx FROM linear_weights GROUP BY model_id)
    LEFT JOIN linear_weights USING (model_id, idx)"""

SCORE_LINEAR = f"""
    SELECT patient_id, label, probability, prediction FROM ({MODEL_SCORES}) WHERE model_id = 0"""

SCORE_ENSEMBLE = f"""
    SELECT patient_id, label, avg(s.probability) AS probability,
           min(s.probability) AS min_probability, max(s.probability) AS max_probability,
           (avg(s.probability) > 0.5)::INTEGER AS prediction
    FROM ({MODEL_SCORES}) s WHERE model_id > 0 GROUP BY ALL"""

WRITE_PREDICTIONS = f"""
    SELECT patient_id, prediction AS label FROM ({MODEL_SCORES})
    WHERE model_id = 0 AND data_split = 'test'"""

SCORE_PATIENTS = f"""
    SELECT *, row_number() OVER (ORDER BY round(probability, 9) DESC, patient_id) AS risk_rank
    FROM (
        SELECT patient_id, label,
               1 / (1 + exp(-sum(coalesce(weight, 0) * feature_value))) AS probability
        FROM ({TYPED_FEATURES}) JOIN ({DISTINCT_LABELS}) USING (patient_id)
        LEFT JOIN (FROM linear_weights WHERE model_id = 0) USING (idx)
        WHERE feature_value IS NOT NULL GROUP BY ALL)"""

RATES = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_hard,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

CLASSIFICATION_METRICS = f"""
    SELECT *, {RATES}
    FROM (SELECT model_id, data_split, {CONFUSION_COUNTS} FROM ({MODEL_SCORES}) GROUP BY ALL)"""


def build_roc_auc_sql(scores: str) -> str:
    """Build the query for ROC AUC per model and split, using the mean rank of the positives."""
    return f"""
        SELECT model_id, data_split,
               count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
               (avg(middle_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0)
                   AS auc
        FROM (
            SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank
            FROM ({scores})
            WINDOW upwards AS (PARTITION BY model_id, data_split ORDER BY round(probability, 9)))
        GROUP BY model_id, data_split"""


def build_roc_curve_sql(scores: str) -> str:
    """Build the query for the ROC curve per model and split."""
    return f"""
        WITH scores AS ({scores}),
        areas AS ({build_roc_auc_sql("FROM scores")}),
        points AS (
            SELECT model_id, data_split, dense_rank() OVER downwards AS point_no,
                   round(probability, 9) AS threshold,
                   (sum(label) OVER downwards)::BIGINT AS tp,
                   (sum(1 - label) OVER downwards)::BIGINT AS fp
            FROM scores
            WINDOW downwards AS (
                PARTITION BY model_id, data_split ORDER BY round(probability, 9) DESC)
            UNION SELECT model_id, data_split, 0, NULL, 0, 0 FROM areas)
        SELECT points.*, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr, auc
        FROM points JOIN areas USING (model_id, data_split)"""


ROC_AUC = build_roc_auc_sql(MODEL_SCORES)

ROC_CURVE = build_roc_curve_sql(MODEL_SCORES)
