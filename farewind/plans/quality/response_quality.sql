WITH landed AS (
    SELECT 'schedule_pages' AS feed, '$.data' AS path, fetched_at, body FROM schedule_pages
    UNION ALL SELECT 'offer_responses', '$.data', fetched_at, body FROM offer_responses
    UNION ALL SELECT 'forecast_responses', '$.daily', fetched_at, body FROM forecast_responses
    UNION ALL SELECT 'fx_responses', '$', fetched_at, body FROM fx_responses
    UNION ALL SELECT 'catalog_pages', '$.data', fetched_at, body FROM catalog_pages
)
SELECT feed, fetched_at::DATE AS fetch_date,
       CASE WHEN body IS NULL OR body = '' THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc, path) IS DISTINCT FROM 'ARRAY' THEN 'no_array'
            WHEN json_array_length(doc, path) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       count(*) AS responses, coalesce(sum(json_array_length(doc, path)), 0)::BIGINT AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM landed)
GROUP BY ALL
