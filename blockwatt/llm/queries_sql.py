"""DuckDB SQL for the corpus queries whose whole result it can state. The tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

from blockwatt.llm.text import WORD_PATTERN

REPEATED_PASSAGE_REMOVAL = f"""
WITH words AS (
        SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS own FROM documents)),
    runs AS (
        SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS run
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    starts AS (
        SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_later
        FROM runs),
    marked AS (
        SELECT *, bool_or(is_later) OVER behind AS is_removed FROM starts
        WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
        SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([array_to_string(own[i:i + 3], ' ')
            FOR i IN range(1, greatest(len(own) - 2, 2))]) AS shingle
        FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS own FROM lowered)
        WHERE len(own) > 0),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM (FROM shingles JOIN sizes USING (doc_id)) a
            JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
