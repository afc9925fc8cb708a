WITH runs AS (
    SELECT batch_id, origin, max(last_offset) AS last_offset, list(page_offset) AS offsets,
           max(page_offset) FILTER (page_offset >= 0 AND page_offset % 100 = 0) AS highest
    FROM (SELECT DISTINCT batch_id, origin FROM schedule_pages)
    LEFT JOIN (FROM {{run_pages}} WHERE is_used) USING (batch_id, origin)
    GROUP BY ALL
),
absent AS (
    SELECT *, wanted - 100 * row_number() OVER (PARTITION BY batch_id, origin ORDER BY wanted) AS stretch
    FROM (SELECT *, unnest(generate_series(0, coalesce(last_offset, highest), 100)) AS wanted FROM runs)
    WHERE NOT list_contains(offsets, wanted)
)
SELECT batch_id, origin, min(wanted) AS first_missing, max(wanted) AS last_missing
FROM absent
GROUP BY batch_id, origin, stretch
UNION ALL
SELECT batch_id, origin, coalesce(highest + 100, 0), NULL FROM runs WHERE last_offset IS NULL
