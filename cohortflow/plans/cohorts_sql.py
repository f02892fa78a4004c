"""DuckDB reference queries for :mod:`cohortflow.plans.cohorts`."""

CATEGORY = "nullif(regexp_extract(event_id, '^(DIAG|DRUG|LAB)'), '')"

COHORT_EVENTS = """
    SELECT e.*, CASE WHEN EXISTS (FROM mortality_events m WHERE m.patient_id = e.patient_id)
                     THEN 'dead' ELSE 'alive' END AS cohort
    FROM patient_events e WHERE patient_id IS NOT NULL"""

PROJECT_EVENTS = """
    SELECT patient_id, event_id, event_date,
           CASE WHEN isfinite(event_value) THEN event_value END AS event_value
    FROM patient_events"""

FILTER_CATEGORY = f"SELECT * FROM ({PROJECT_EVENTS}) WHERE {CATEGORY} IS NOT NULL"

DROP_MISSING_VALUES = f"SELECT * FROM ({PROJECT_EVENTS}) WHERE event_value IS NOT NULL"

UNION_COHORTS = (
    f"SELECT patient_id, event_id, event_date, cohort FROM ({COHORT_EVENTS})"
)

DEAD_EVENTS = f"SELECT * EXCLUDE (cohort) FROM ({UNION_COHORTS}) WHERE cohort = 'dead'"

ALIVE_EVENTS = (
    f"SELECT * EXCLUDE (cohort) FROM ({UNION_COHORTS}) WHERE cohort = 'alive'"
)

PATIENT_SUMMARY = f"""
    SELECT patient_id, cohort, count(event_id) AS event_count,
           count(DISTINCT event_date) AS encounter_count,
           min(event_date) AS first_date, max(event_date) AS last_date,
           (max(event_date) - min(event_date))::INTEGER AS record_length
    FROM ({COHORT_EVENTS}) GROUP BY ALL"""

PATIENT_METRICS = f"""
    SELECT cohort, unnest(['event_count', 'encounter_count', 'record_length']) AS metric,
           unnest([event_count, encounter_count, record_length]) AS amount
    FROM ({PATIENT_SUMMARY})"""

COHORT_STATISTICS = f"""
    SELECT metric, cohort, count(amount) AS patients, min(amount) AS min_value,
           max(amount) AS max_value, avg(amount) AS avg_value, median(amount) AS median_value
    FROM ({PATIENT_METRICS}) GROUP BY ALL"""

_METRIC_STATS_PREFIX = (
    f"SELECT * EXCLUDE (metric) FROM ({COHORT_STATISTICS}) WHERE metric ="
)
EVENT_COUNT_STATS = f"{_METRIC_STATS_PREFIX} 'event_count'"
ENCOUNTER_COUNT_STATS = f"{_METRIC_STATS_PREFIX} 'encounter_count'"
RECORD_LENGTH_STATS = f"{_METRIC_STATS_PREFIX} 'record_length'"

CODE_FREQUENCIES = f"""
    WITH cohort_events AS ({COHORT_EVENTS}),
    sizes AS (SELECT cohort, count(DISTINCT patient_id) AS size FROM cohort_events GROUP BY ALL),
    codes AS (
        SELECT cohort, event_id, {CATEGORY} AS category, count(*) AS event_rows,
               count(DISTINCT patient_id) AS patients
        FROM cohort_events GROUP BY ALL)
    SELECT codes.*, patients / size AS patient_share,
           row_number() OVER (PARTITION BY cohort, category ORDER BY event_rows DESC, event_id)
               AS code_rank
    FROM codes JOIN sizes USING (cohort) WHERE category IS NOT NULL"""

TOP_EVENTS = f"""
    SELECT cohort, category, code_rank::INTEGER AS code_rank, event_id, event_rows
    FROM ({CODE_FREQUENCIES}) WHERE code_rank <= 5"""
