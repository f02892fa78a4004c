"""DuckDB reference queries for :mod:`cohortflow.plans.features`."""

from cohortflow.plans.cohorts_sql import CATEGORY, PATIENT_SUMMARY


def build_index_dates_sql(events: str, deaths: str, gap_days: int = 30) -> str:
    """Return SQL that selects each patient's label and index date from the given relations."""
    return f"""
        SELECT patient_id, 1 AS label, min(death_date) - {gap_days} AS index_date
        FROM {deaths} WHERE patient_id IS NOT NULL GROUP BY patient_id
        UNION ALL
        SELECT patient_id, 0, max(event_date) FROM {events} ANTI JOIN {deaths} USING (patient_id)
        WHERE patient_id IS NOT NULL GROUP BY patient_id"""


def build_observed_events_sql(
    events: str, deaths: str, gap_days: int = 30, window_days: int = 2000
) -> str:
    """Return SQL that selects the events used to build features from the given relations."""
    return f"""
        SELECT patient_id, label, event_id, event_value
        FROM {events} JOIN ({build_index_dates_sql(events, deaths, gap_days)}) USING (patient_id)
        WHERE event_date BETWEEN index_date - {window_days} AND index_date
          AND event_id IS NOT NULL AND isfinite(event_value)"""


INDEX_DATES = build_index_dates_sql("patient_events", "mortality_events")

OBSERVED_EVENTS = build_observed_events_sql("patient_events", "mortality_events")

DATE_ARITHMETIC = f"""
    SELECT patient_id, index_date - 2000 AS window_start, index_date,
           len(list_filter(range(2001),
               lambda back: index_date - back::INTEGER BETWEEN first_date AND last_date
           ))::INTEGER AS covered_days
    FROM ({INDEX_DATES}) LEFT JOIN ({PATIENT_SUMMARY}) USING (patient_id)"""

ATTACH_INDEX_DATE = f"""
    SELECT patient_id, event_id, event_date, index_date,
           (index_date - event_date)::INTEGER AS time_difference
    FROM patient_events JOIN ({INDEX_DATES}) USING (patient_id)"""

LABEL_EVENTS = f"""
    SELECT patient_id, event_id,
           CASE WHEN isfinite(event_value) THEN event_value END AS event_value,
           label, (index_date - event_date)::INTEGER AS time_difference
    FROM patient_events JOIN ({INDEX_DATES}) USING (patient_id)"""

LABELLED_DEAD_EVENTS = f"SELECT * FROM ({LABEL_EVENTS}) WHERE label = 1"

OBSERVATION_WINDOW = f"""
    SELECT * EXCLUDE (label) FROM ({LABEL_EVENTS}) WHERE time_difference BETWEEN 0 AND 2000"""

DISTINCT_LABELS = f"SELECT DISTINCT patient_id, label FROM ({OBSERVED_EVENTS})"

EVENT_COUNTS = f"""
    SELECT patient_id, event_id, label, count(*) AS event_count
    FROM ({OBSERVED_EVENTS}) GROUP BY ALL"""

BUILD_VOCABULARY = f"""
    SELECT event_id, row_number() OVER (ORDER BY event_id) - 1 AS idx,
           count(*) AS patients, max(event_count) AS max_count
    FROM ({EVENT_COUNTS}) GROUP BY event_id"""

COUNT_FEATURES = f"""
    SELECT patient_id, event_id, dense_rank() OVER (ORDER BY event_id) - 1 AS idx, event_count,
           event_count / max(event_count) OVER (PARTITION BY event_id) AS feature_value
    FROM ({EVENT_COUNTS})"""

MAP_FEATURES = f"""
    SELECT patient_id, idx, event_count
    FROM ({EVENT_COUNTS}) JOIN event_feature_map USING (event_id)"""

TYPED_FEATURES = f"""
    SELECT *, raw_value / nullif(max(raw_value) OVER (PARTITION BY idx), 0) AS feature_value
    FROM (
        SELECT patient_id, idx,
               CASE WHEN event_id LIKE 'LAB%' THEN count(*) ELSE sum(event_value) END AS raw_value
        FROM ({OBSERVED_EVENTS}) JOIN event_feature_map USING (event_id)
        WHERE {CATEGORY} IS NOT NULL GROUP BY patient_id, idx, event_id)"""

SORT_FEATURES = (
    f"SELECT * EXCLUDE (raw_value) FROM ({TYPED_FEATURES}) ORDER BY patient_id, idx"
)

SPARSE_VECTORS = f"""
    SELECT patient_id, label, list(idx ORDER BY idx) AS idxs,
           list(feature_value ORDER BY idx) AS vals
    FROM ({TYPED_FEATURES}) JOIN ({DISTINCT_LABELS}) USING (patient_id)
    WHERE feature_value IS NOT NULL GROUP BY ALL"""

COHORT_ATTRITION = f"""
    WITH survivors AS (
        SELECT * FROM (SELECT *, unnest(range(7)) AS stage FROM ({LABEL_EVENTS}))
        WHERE (stage < 1 OR time_difference IS NOT NULL)
          AND (stage < 2 OR time_difference >= 0)
          AND (stage < 3 OR time_difference <= 2000)
          AND (stage < 4 OR (event_id IS NOT NULL AND event_value IS NOT NULL))
          AND (stage < 5 OR {CATEGORY} IS NOT NULL)
          AND (stage < 6 OR event_id IN (SELECT event_id FROM event_feature_map))),
    stages AS (
        SELECT *, unnest(range(7))::INTEGER AS stage
        FROM (VALUES ('alive', 0), ('dead', 1)) cohorts(cohort, label))
    SELECT cohort, stage, count(patient_id) AS event_rows, count(DISTINCT patient_id) AS patients
    FROM stages LEFT JOIN survivors USING (label, stage) GROUP BY ALL"""

WINDOW_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {gap_days} AS gap_days, {window_days} AS window_days, count(*) AS event_rows,
           count(DISTINCT patient_id) AS samples,
           count(DISTINCT patient_id) FILTER (label = 1) AS dead_samples,
           count(DISTINCT event_id) AS features,
           count(DISTINCT (patient_id, event_id)) AS feature_cells
    FROM ({build_observed_events_sql("patient_events", "mortality_events", gap_days, window_days)})"""
    for gap_days in (0, 30, 90)
    for window_days in (365, 1000, 2000)
)
