SELECT response_id, item_position, flight_iata, departure_sched_time, fetched_at,
       lag(arrival_city) OVER sightings AS old_city, arrival_city AS new_city,
       lag(arrival_sched_time) OVER sightings AS old_arrival, arrival_sched_time AS new_arrival
FROM {{listed_flights}}
WHERE flight_iata IS NOT NULL AND departure_sched_time IS NOT NULL
WINDOW sightings AS (PARTITION BY flight_iata, departure_sched_time ORDER BY fetched_at, response_id, item_position)
QUALIFY row_number() OVER sightings > 1
    AND (old_city IS DISTINCT FROM new_city OR old_arrival IS DISTINCT FROM new_arrival)
