-- The last readable response at each offset of each run, and whether it lies within the run.
SELECT *, coalesce(page_offset <= last_offset, true) AS is_used
FROM (
    SELECT *, min(page_offset) FILTER (item_count < 100) OVER (PARTITION BY batch_id, origin) AS last_offset
    FROM (
        SELECT batch_id, origin, page_offset, response_id, len(items) AS item_count
        FROM {{schedule_arrays}}
        WHERE items IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY batch_id, origin, page_offset ORDER BY fetched_at DESC, response_id DESC) = 1
    )
)
