"""Brute-force, single-node DuckDB reference queries for the expected output of corpus jobs."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        concat_ws(' ', words[i], words[i + 1], words[i + 2])
        FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingle
    FROM split),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH
pieces AS (
    SELECT doc_id, source, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)),
lines AS (
    SELECT *, regexp_replace(piece, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line
    FROM pieces),
judged AS (
    SELECT line, line <> '' AND count(DISTINCT [source]) >= 5 AS goes FROM lines GROUP BY line),
cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(piece, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
        count(*) FILTER (goes) AS removed
    FROM lines JOIN judged USING (line) GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
