-- Every run of document words with the length of some item window is looked up among those windows.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0),
words AS (
    SELECT doc, id, is_item, len(words) AS n_words, generate_subscripts(words, 1) AS start, unnest(words) AS word
    FROM texts
),
runs AS MATERIALIZED (
    SELECT doc, id, is_item, size, start, string_agg(word, ' ') OVER ahead AS run
    FROM words JOIN sizes ON NOT is_item OR size = least(n_words, 10)
    WINDOW ahead AS (PARTITION BY doc, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = size
),
hits AS (
    SELECT own.doc, item.id AS item_id, unnest(range(own.start, own.start + own.size)) AS place
    FROM runs own JOIN runs item USING (run) WHERE item.is_item AND NOT own.is_item
),
found AS (
    SELECT doc, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY doc
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.doc IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc) WHERE NOT is_item
