-- Every window of 35 words is counted by its words.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeats AS (SELECT doc, place, true AS repeats FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
judged AS (
    SELECT doc, place, word, count(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc) GROUP BY doc, doc_id
