"""DuckDB reference queries for :mod:`cohortflow.plans.intake`."""

from cohortflow.plans.cohorts_sql import CATEGORY
from cohortflow.plans.features_sql import (
    EVENT_COUNTS,
    OBSERVED_EVENTS,
    build_index_dates_sql,
    build_observed_events_sql,
)
from cohortflow.plans.samples_sql import build_parse_number_sql
from cohortflow.plans.visits_sql import BUILD_CODEMAP

_FIELD = '("(?:[^"]|"")*"|[^,"]*)'

VALIDATED_LINES = f"""
    WITH split AS (
        SELECT *,
               CASE feed WHEN 'events' THEN regexp_full_match(',' || line_text, '(,{_FIELD}){{5}}')
                    ELSE regexp_full_match(',' || line_text, '(,{_FIELD}){{3}}') END AS complete,
               [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || line_text, ',{_FIELD}', 1)] AS fields
        FROM landing_lines WHERE feed IN ('events', 'mortality')),
    typed AS (
        SELECT *, {build_parse_number_sql("fields[-1]")} AS parsed_number,
               CASE WHEN regexp_full_match(fields[-2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND fields[-2] >= '0001' THEN TRY_CAST(fields[-2] AS DATE) END AS parsed_date
        FROM split)
    SELECT *, CASE
        WHEN starts_with(line_text, 'patient_id,') THEN 'header'
        WHEN NOT complete THEN 'bad_fields'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_patient'
        WHEN fields[-2] <> '' AND parsed_date IS NULL THEN 'bad_date'
        WHEN feed = 'events' AND fields[5] <> '' AND parsed_number IS NULL THEN 'bad_value'
        WHEN feed = 'mortality' AND NOT regexp_full_match(fields[3], '[0-9]{{0,9}}')
            THEN 'bad_value'
        ELSE 'accepted' END AS verdict
    FROM typed"""

READ_EVENTS = f"""
    SELECT line_id, TRY_CAST(fields[1] AS BIGINT) AS patient_id, nullif(fields[2], '') AS event_id,
           nullif(fields[3], '') AS event_description, parsed_date AS event_date,
           parsed_number AS event_value
    FROM ({VALIDATED_LINES}) WHERE feed = 'events' AND verdict = 'accepted'"""

READ_MORTALITY = f"""
    SELECT line_id, TRY_CAST(fields[1] AS BIGINT) AS patient_id, parsed_date AS death_date,
           TRY_CAST(fields[3] AS INTEGER) AS death_label
    FROM ({VALIDATED_LINES}) WHERE feed = 'mortality' AND verdict = 'accepted'"""

PARSE_DATES = f"""
    SELECT line_id, fields[-2] AS date_text, parsed_date
    FROM ({VALIDATED_LINES}) WHERE verdict NOT IN ('header', 'bad_fields')"""

LANDING_FILE_AUDIT = f"""
    SELECT file_name, feed, count(*) AS line_count,
           count(*) FILTER (verdict = 'header') AS headers,
           count(*) FILTER (verdict = 'bad_fields') AS bad_fields,
           count(*) FILTER (verdict = 'bad_patient') AS bad_patient,
           count(*) FILTER (verdict = 'bad_date') AS bad_date,
           count(*) FILTER (verdict = 'bad_value') AS bad_value,
           count(*) FILTER (verdict = 'accepted') AS accepted,
           nullif(first(file_name) OVER (PARTITION BY feed, list(line_text ORDER BY line_id)
                                         ORDER BY min(line_id)), file_name) AS copy_of
    FROM ({VALIDATED_LINES}) GROUP BY file_name, feed"""

DEATH_REGISTRY = """
    SELECT patient_id, min(death_date) AS death_date
    FROM mortality_events WHERE patient_id IS NOT NULL GROUP BY ALL"""

EVENT_QUALITY_REPORT = f"""
    SELECT CASE WHEN event_id IS NULL THEN 'missing' ELSE coalesce({CATEGORY}, 'other') END
               AS category,
           count(*) AS event_rows, count(*) - count(patient_id) AS null_patient,
           count(*) - count(event_date) AS null_date,
           count(*) - count(*) FILTER (isfinite(event_value)) AS missing_value,
           count(*) FILTER (event_date > death_date) AS after_death,
           count(*) - count(DISTINCT (patient_id, event_id, event_description, event_date,
                                      event_value)) AS repeated
    FROM patient_events LEFT JOIN ({DEATH_REGISTRY}) USING (patient_id) GROUP BY ALL"""

VISIT_INTEGRITY_REPORT = """
    SELECT 'no_diagnoses' AS finding, data_split, hadm_id AS entity_id
    FROM admissions ANTI JOIN diagnoses_icd USING (data_split, hadm_id)
    UNION SELECT 'no_admission', data_split, hadm_id
    FROM diagnoses_icd ANTI JOIN admissions USING (data_split, hadm_id)
    UNION SELECT 'no_label', data_split, subject_id FROM admissions
    ANTI JOIN (FROM subject_outcomes WHERE mortality IN (0, 1)) USING (data_split, subject_id)
    UNION SELECT 'conflicting_labels', data_split, subject_id
    FROM subject_outcomes SEMI JOIN admissions USING (data_split, subject_id)
    GROUP BY ALL HAVING count(DISTINCT mortality) > 1
    UNION SELECT 'unordered_visits', data_split, subject_id FROM admissions
    QUALIFY count(*) OVER (PARTITION BY data_split, subject_id, admittime) > 1
         OR (admittime IS NULL AND count(*) OVER (PARTITION BY data_split, subject_id) > 1)
    UNION SELECT 'several_splits', data_split, subject_id FROM admissions
    QUALIFY count(DISTINCT data_split) OVER (PARTITION BY subject_id) > 1"""

APPEND_EVENTS = f"""
    SELECT coalesce(strftime(event_date, '%Y-%m'), 'undated') AS event_month,
           count(*) AS event_rows, count(line_id) AS appended_rows,
           count(DISTINCT patient_id) AS patients
    FROM (FROM patient_events UNION ALL BY NAME FROM ({READ_EVENTS})) GROUP BY ALL"""

COMPACT_EVENT_STORE = f"""
    SELECT patient_id, event_id, event_description, event_date,
           CASE WHEN isfinite(event_value) THEN event_value END AS event_value
    FROM (FROM patient_events UNION ALL BY NAME FROM ({READ_EVENTS}))"""

UPSERT_MORTALITY = f"""
    SELECT merged.*, CASE WHEN known.patient_id IS NULL THEN 'inserted'
                          WHEN merged.death_date IS DISTINCT FROM known.death_date THEN 'updated'
                          ELSE 'unchanged' END AS change_kind
    FROM (
        SELECT patient_id, min(death_date) AS death_date
        FROM (FROM ({DEATH_REGISTRY}) UNION ALL BY NAME FROM ({READ_MORTALITY})) GROUP BY ALL
    ) merged LEFT JOIN ({DEATH_REGISTRY}) known USING (patient_id)"""

REFRESH_COUNT_FEATURES = f"""
    WITH every_event AS (FROM patient_events UNION ALL BY NAME FROM ({READ_EVENTS})),
    every_death AS (FROM mortality_events UNION ALL BY NAME FROM ({READ_MORTALITY})),
    rebuilt AS (
        SELECT patient_id, event_id, count(*) AS recount
        FROM ({build_observed_events_sql("every_event", "every_death")}) GROUP BY ALL)
    SELECT patient_id, event_id, coalesce(event_count, 0) AS old_count,
           coalesce(recount, 0) AS new_count,
           CASE WHEN event_count IS NULL THEN 'inserted' WHEN recount IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_kind
    FROM ({EVENT_COUNTS}) FULL JOIN rebuilt USING (patient_id, event_id)
    WHERE event_count IS DISTINCT FROM recount"""

EXTEND_CODEMAP = f"""
    SELECT icd_root, idx, false AS is_new FROM icd_code_map
    UNION ALL
    SELECT icd_root,
           (SELECT max(idx) FROM icd_code_map) + row_number() OVER (ORDER BY first_row_id), true
    FROM ({BUILD_CODEMAP}) ANTI JOIN icd_code_map USING (icd_root)"""

RISKS_AROUND_DELIVERIES = f"""
    WITH every_event AS (FROM patient_events UNION ALL BY NAME FROM ({READ_EVENTS})),
    every_death AS (FROM mortality_events UNION ALL BY NAME FROM ({READ_MORTALITY})),
    observed AS (
        SELECT false AS delivered, * FROM ({OBSERVED_EVENTS})
        UNION ALL SELECT true, * FROM ({build_observed_events_sql("every_event", "every_death")})),
    cells AS (
        SELECT delivered, patient_id, label, idx,
               sum(CASE WHEN event_id LIKE 'LAB%' THEN 1 ELSE event_value END) AS amount
        FROM observed JOIN event_feature_map USING (event_id)
        WHERE {CATEGORY} IS NOT NULL GROUP BY ALL),
    risks AS (
        SELECT delivered, patient_id,
               1 / (1 + exp(-sum(coalesce(weight, 0) * amount / top))) AS risk
        FROM cells
        JOIN (SELECT idx, max(amount) AS top FROM cells WHERE NOT delivered GROUP BY idx)
            USING (idx)
        LEFT JOIN (FROM linear_weights WHERE model_id = 0) USING (idx)
        WHERE label = 0 AND top <> 0 GROUP BY ALL)
    SELECT patient_id, max(risk) FILTER (NOT delivered) AS old_risk,
           max(risk) FILTER (delivered) AS new_risk
    FROM risks GROUP BY ALL"""

NOTIFIED_TIMELINES = f"""
    WITH every_event AS (FROM patient_events UNION ALL BY NAME FROM ({READ_EVENTS})),
    every_death AS (FROM mortality_events UNION ALL BY NAME FROM ({READ_MORTALITY}))
    SELECT patient_id, event_id, event_date,
           CASE WHEN isfinite(event_value) THEN event_value END AS event_value,
           label, index_date, (index_date - event_date)::INTEGER AS time_difference
    FROM every_event JOIN ({build_index_dates_sql("every_event", "every_death")}) USING (patient_id)
    SEMI JOIN ({READ_MORTALITY}) USING (patient_id)"""
