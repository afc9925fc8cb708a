-- The records of the last complete response at each offset of each catalog, without stray pages.
SELECT endpoint, page_offset, unnest(items) AS record, unnest(range(len(items))) AS position
FROM (
    SELECT endpoint, page_offset, json_extract(doc, '$.data[*]') AS items,
           (doc ->> '$.pagination.total')::BIGINT AS total
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM catalog_pages)
    WHERE json_type(doc, '$.data') = 'ARRAY' AND total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, page_offset ORDER BY fetched_at DESC, response_id DESC) = 1
)
WHERE page_offset - 100 < total
