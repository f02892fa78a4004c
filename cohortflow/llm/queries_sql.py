"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id, row_number() OVER () AS serial,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT side, id, serial,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS shingle
    FROM worded, widths WHERE side = 'document' OR width = least(len(words), 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY serial) AS n_shingles FROM shingles WHERE side = 'item'
)
SELECT d.id AS doc_id, i.id AS item_id, i.n_shingles::INTEGER AS n_shingles,
       count(*) AS n_shared, count(*) / i.n_shingles AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE d.side = 'document'
GROUP BY d.serial, d.id, i.serial, i.id, i.n_shingles
HAVING 5 * count(*) >= 4 * i.n_shingles
"""

REPEATED_PASSAGES = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS serial,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT serial, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT serial, place, word,
           place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT serial, place, word, bool_or(repeats) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM worded LEFT JOIN covered USING (serial)
GROUP BY serial, doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to
FROM judged
"""

EXACT_NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank,
       vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_distance(query.vector, other.vector) AS score
    FROM usable query JOIN usable other
      ON query.vec_id <> other.vec_id AND len(query.vector) = len(other.vector)
    WHERE query.vec_id % 100 = 0)
QUALIFY rank <= 10
"""
