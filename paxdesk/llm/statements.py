"""Reference SQL implementations of selected corpus queries, in DuckDB's dialect, for validation on small datasets."""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(1, len(words) - 4))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(13, len(words)) AS width FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, width, unnest(generate_series(1, len(words) - width + 1)) AS place, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS passage
    FROM worded JOIN widths ON NOT is_item OR width = least(13, len(words))
), hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM passages doc JOIN passages item USING (passage) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM worded LEFT JOIN hit_words USING (id) WHERE NOT is_item GROUP BY id, len(words)
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM totals
"""
