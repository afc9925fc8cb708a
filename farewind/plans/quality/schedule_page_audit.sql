WITH landed AS (
    SELECT batch_id, origin, count(*) AS responses, count(*) FILTER (items IS NULL) AS unreadable,
           max(page_offset) AS highest
    FROM {{schedule_arrays}}
    GROUP BY ALL
),
paged AS (
    SELECT batch_id, origin, max(last_offset) AS last_offset, count(*) FILTER (is_used) AS used,
           count(*) FILTER (NOT is_used) AS stray, sum(item_count) FILTER (is_used) AS listed,
           list(page_offset) AS offsets
    FROM {{run_pages}}
    GROUP BY ALL
)
SELECT batch_id, origin, responses, unreadable, last_offset, coalesce(used, 0) AS used_pages,
       coalesce(stray, 0) AS stray_pages,
       len(list_filter(generate_series(0, coalesce(last_offset, highest), 100),
                       lambda wanted: NOT list_contains(coalesce(offsets, []), wanted))) AS missing_pages,
       coalesce(listed, 0)::BIGINT AS item_count,
       last_offset IS NOT NULL AND missing_pages = 0 AS complete
FROM landed
LEFT JOIN paged USING (batch_id, origin)
