WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item),
windows AS (
    SELECT
        is_item,
        id,
        width,
        unnest(range(len(words) - width + 1)) AS start,
        unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS passage
    FROM worded JOIN widths ON width BETWEEN 1 AND len(words)
    WHERE NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.start, doc.start + width)) AS word
    FROM windows doc JOIN windows item USING (width, passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
