"""DuckDB reference queries for :mod:`cohortflow.plans.visits`."""

DIAGNOSES_WITH_ROOTS = r"""
    SELECT *, CASE WHEN icd9_code = '' THEN NULL
                   WHEN regexp_matches(icd9_code, '^\pL') AND icd9_code NOT LIKE 'V%'
                   THEN icd9_code[1:4] ELSE icd9_code[1:3] END AS icd_root
    FROM diagnoses_icd"""

ICD9_ROLLUP = f"""
    SELECT icd9_code, icd_root, count(*) AS code_rows,
           (sum(count(*)) OVER (PARTITION BY icd_root))::BIGINT AS root_rows
    FROM ({DIAGNOSES_WITH_ROOTS}) WHERE icd_root IS NOT NULL GROUP BY icd9_code, icd_root"""

BUILD_CODEMAP = f"""
    SELECT icd_root, row_number() OVER (ORDER BY min(row_id)) - 1 AS idx,
           min(row_id) AS first_row_id, count(*) AS diagnosis_rows
    FROM ({DIAGNOSES_WITH_ROOTS}) WHERE data_split = 'train' AND icd_root IS NOT NULL
    GROUP BY icd_root"""

NUMBER_VISITS = """
    SELECT hadm_id, subject_id, data_split,
           (row_number() OVER (PARTITION BY data_split, subject_id
                               ORDER BY admittime NULLS LAST, hadm_id))::INTEGER AS visit_no
    FROM admissions"""


def _build_encoded_visits_sql(codemap_sql: str) -> str:
    return f"""
        SELECT hadm_id, subject_id, data_split, visit_no,
               coalesce(list(idx ORDER BY row_id) FILTER (idx IS NOT NULL), []) AS codes,
               count(row_id) - count(idx) AS dropped
        FROM ({NUMBER_VISITS})
        LEFT JOIN ({DIAGNOSES_WITH_ROOTS}) USING (hadm_id, data_split)
        LEFT JOIN ({codemap_sql}) USING (icd_root)
        GROUP BY ALL"""


ENCODE_VISITS = _build_encoded_visits_sql("FROM icd_code_map")

VISIT_SEQUENCES = f"""
    SELECT data_split, subject_id, count(*) AS visit_count, list(codes ORDER BY visit_no) AS visits
    FROM ({ENCODE_VISITS}) GROUP BY ALL"""

ATTACH_LABELS = """
    SELECT DISTINCT data_split, subject_id, mortality AS label
    FROM admissions LEFT JOIN (
        FROM subject_outcomes
        QUALIFY row_number() OVER (PARTITION BY data_split, subject_id ORDER BY row_id) = 1
    ) USING (data_split, subject_id)"""

LABELLED_SEQUENCES = f"""
    SELECT data_split, subject_id, label, list(codes ORDER BY visit_no) AS visits
    FROM ({_build_encoded_visits_sql(BUILD_CODEMAP)}) JOIN ({ATTACH_LABELS}) USING (data_split, subject_id)
    GROUP BY ALL"""

FEATURE_DIMENSION = f"""
    WITH encoded AS ({_build_encoded_visits_sql(BUILD_CODEMAP)})
    SELECT data_split,
           (SELECT coalesce(max(list_max(codes)) + 1, 0) FROM encoded WHERE data_split = 'train')
               AS num_features,
           count(DISTINCT subject_id) AS subjects, count(*) AS visits,
           max(visit_no)::BIGINT AS max_visits, sum(len(codes))::BIGINT AS known_codes,
           sum(dropped)::BIGINT AS unknown_codes, count(*) FILTER (codes = []) AS empty_visits
    FROM encoded GROUP BY data_split"""

MULTI_HOT_VISITS = f"""
    SELECT hadm_id, subject_id, (SELECT count(*)::INTEGER FROM icd_code_map) AS width,
           list_sort(list_distinct(codes)) AS hot_idxs
    FROM ({ENCODE_VISITS})"""

PAD_VISIT_BATCHES = f"""
    SELECT data_split, subject_id, batch_id,
           (row_number() OVER (batch ORDER BY visit_count DESC, subject_id) - 1)::INTEGER
               AS batch_pos,
           visit_count::INTEGER AS visit_count,
           list_resize([list_sort(list_distinct(codes)) FOR codes IN visits],
                       max(visit_count) OVER batch, []) AS padded
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY data_split ORDER BY subject_id) - 1) // 32
                      AS batch_id
        FROM ({VISIT_SEQUENCES}))
    WINDOW batch AS (PARTITION BY data_split, batch_id)"""
