"""DuckDB reference queries for :mod:`cohortflow.plans.samples`."""


def build_parse_number_sql(text: str) -> str:
    """Build a SQL expression that parses ``text`` as a finite decimal number, null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


# One row per sample and distinct idx; an empty sample has one row with a null idx.
SAMPLE_CELLS = rf"""
    WITH tokenised AS (
        SELECT patient_id, data_split, regexp_extract_all(line_text, '[^ \t\n\v\f\r]+') AS tokens
        FROM svmlight_lines),
    pairs AS (
        SELECT patient_id, TRY_CAST(regexp_extract(token, '^([0-9]+):', 1) AS BIGINT) AS idx,
               {build_parse_number_sql("regexp_extract(token, ':(.*)', 1)")} AS val
        FROM (SELECT patient_id, unnest(tokens[2:]) AS token FROM tokenised)),
    labelled AS (
        SELECT patient_id, data_split, {build_parse_number_sql("tokens[1]")} AS label FROM tokenised
        WHERE patient_id NOT IN (
            SELECT patient_id FROM pairs WHERE idx IS NULL OR idx > 3189 OR val IS NULL))
    SELECT patient_id, data_split, label::INTEGER AS label, idx,
           CASE WHEN count(*) = 1 THEN min(val) ELSE sum(val) END AS val
    FROM labelled LEFT JOIN pairs USING (patient_id) WHERE label IN (0, 1) GROUP BY ALL"""

READ_SVMLIGHT = f"""
    SELECT patient_id, data_split, label,
           coalesce(list(idx ORDER BY idx) FILTER (idx IS NOT NULL), []) AS idxs,
           coalesce(list(val ORDER BY idx) FILTER (idx IS NOT NULL), []) AS vals
    FROM ({SAMPLE_CELLS}) GROUP BY ALL"""

FORMAT_SVMLIGHT = f"""
    SELECT patient_id, data_split,
           concat(label, string_agg(printf(' %d:%f', idx, val), '' ORDER BY idx)) AS line_text
    FROM ({SAMPLE_CELLS}) GROUP BY patient_id, data_split, label"""

WRITE_SVMLIGHT = f"""
    SELECT patient_id, data_split, patient_id || ' ' || line_text AS line_text
    FROM ({FORMAT_SVMLIGHT})"""

KFOLD_ASSIGN = f"""
    SELECT patient_id, label, row_number() OVER (ORDER BY patient_id) - 1 AS sample_no,
           (ntile(5) OVER (ORDER BY patient_id) - 1)::INTEGER AS fold
    FROM ({READ_SVMLIGHT}) WHERE data_split = 'train'"""
