-- Every window of 200 bytes is listed and counted. Texts are in hexadecimal, two digits a byte.
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, hex(encode(coalesce(text, ''))) AS digits
    FROM documents
), windows AS (
    SELECT doc, unnest(range(strlen(digits) // 2 - 199)) AS start,
           unnest([digits[2 * i + 1:2 * i + 400] FOR i IN range(strlen(digits) // 2 - 199)]) AS bytes
    FROM texts
), repeated AS (
    SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY bytes) > 1
), stops AS (
    SELECT doc, start, true AS is_repeat FROM repeated
    UNION ALL
    SELECT doc, strlen(digits) // 2, false FROM texts
), gaps AS (
    SELECT *, lag(start + 200) OVER (PARTITION BY doc ORDER BY start) AS reached
    FROM stops
    QUALIFY reached IS NULL OR start > reached
), kept AS (
    SELECT doc, count(*) FILTER (is_repeat) AS n_spans,
           unhex(string_agg(digits[2 * coalesce(reached, 0) + 1:2 * start], '' ORDER BY start)) AS bytes
    FROM gaps JOIN texts USING (doc)
    GROUP BY doc
)
SELECT doc_id, strlen(digits) // 2 AS n_bytes, n_bytes - octet_length(bytes) AS n_removed, n_spans,
       sha256(bytes) AS kept_sha256
FROM texts JOIN kept USING (doc)
