-- Every pair of documents that shares a shingle is measured, and links are followed to their smallest id.
WITH RECURSIVE
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 1
),
sizes AS (SELECT doc, count(*) AS size FROM shingles GROUP BY doc),
shared AS (
    SELECT a.doc AS one, b.doc AS other, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reach(doc, reached) AS (
    SELECT doc, doc FROM docs
    UNION
    SELECT doc, other FROM reach JOIN links ON reached = one
),
components AS (SELECT reach.doc, min(doc_id) AS component_id FROM reach JOIN docs ON docs.doc = reached GROUP BY ALL)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN sizes USING (doc) JOIN components USING (doc)
