-- The identified flights on the pages that make up each run.
SELECT *
FROM {{listed_flights}}
WHERE flight_iata IS NOT NULL AND departure_sched_time IS NOT NULL
  AND response_id IN (SELECT response_id FROM {{run_pages}} WHERE is_used)
