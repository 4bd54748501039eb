-- Every passage of a document is compared with every benchmark window of its length.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT row_number() OVER () AS doc, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT doc, is_item, id, size, len(words) AS n_words,
           unnest(range(len(words) - size + 1)) AS start,
           unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
    FROM split, sizes
), hits AS (
    SELECT own.doc, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.size)) AS word
    FROM passages AS own JOIN passages AS item USING (passage)
    WHERE NOT own.is_item AND item.is_item AND item.size = least(item.n_words, 10)
), per_document AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       per_document.doc IS NOT NULL AS contaminated
FROM split LEFT JOIN per_document USING (doc)
WHERE NOT is_item
