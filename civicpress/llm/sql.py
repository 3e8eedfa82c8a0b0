"""DuckDB reference implementations of the queries that can be expressed in SQL."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, words[i:i + 9] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS i FROM worded)
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, i, n, words[i:i + n - 1] AS run
    FROM (
        SELECT *, unnest(range(1, len(words) - n + 2)) AS i
        FROM worded, (SELECT DISTINCT len(run) AS n FROM windows) WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS place
        FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
"""
