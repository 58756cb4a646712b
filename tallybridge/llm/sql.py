"""DuckDB reference queries that tests compare with the exact- and near-duplicate jobs."""

_LOWERED = """
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM ({_LOWERED})
WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERED})),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda place: array_to_string(words[place : place + 4], ' '))) AS shingle
        FROM words WHERE len(words) > 0)),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
meetings AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared
    FROM shingles l JOIN shingles r ON l.shingle = r.shingle AND l.doc_id != r.doc_id
    GROUP BY a, b),
links AS (
    SELECT a, b FROM meetings JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 80 * (l.size + r.size - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""
