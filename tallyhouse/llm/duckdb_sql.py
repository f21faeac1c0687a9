"""Brute-force DuckDB queries that compute exact reference results for the tests."""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS s
    FROM worded WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(target) AS component_id, doc_id = min(target) AS kept
FROM reached GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH items AS (
    SELECT row_number() OVER () AS number, item_id, words, least(len(words), 5) AS width
    FROM (SELECT item_id,
                 regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
          FROM (SELECT DISTINCT item_id, text FROM benchmark ORDER BY ALL))
    WHERE len(words) > 0),
texts AS (
    SELECT doc_id, width,
           regexp_extract_all(lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents, (SELECT DISTINCT width FROM items)),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY number) AS n
    FROM (SELECT DISTINCT number, item_id,
                 unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS s
          FROM items)),
held AS (
    SELECT DISTINCT doc_id,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS s
    FROM texts),
hits AS (
    SELECT doc_id, item_id, count(*) / n AS share FROM held JOIN wanted USING (s)
    GROUP BY doc_id, number, item_id, n HAVING 100 * count(*) >= 75 * n)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(string_agg(item_id::VARCHAR, ',' ORDER BY item_id), '') AS items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
