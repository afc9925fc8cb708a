SELECT DISTINCT batch_id, origin, arrival_city AS destination, departure_sched_time::DATE AS departure_date,
       'KRW' AS currency_code, 1 AS adults, true AS non_stop
FROM (
    SELECT * FROM {{run_flights}}
    QUALIFY departure_sched_time::DATE
          = first(departure_sched_time::DATE) OVER (PARTITION BY batch_id, origin ORDER BY page_offset, item_position)
)
WHERE arrival_city IS NOT NULL
