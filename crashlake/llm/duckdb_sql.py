"""Brute-force DuckDB reference queries for the corpus jobs that produce exact results."""

from __future__ import annotations

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW by_merit AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS gram
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(gram) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (gram) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
