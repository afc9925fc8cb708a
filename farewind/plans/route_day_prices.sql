-- The lowest price per route and departure date.
SELECT origin, arrival_city AS city_code, departure_sched_time::DATE AS departure_date, min(price) AS price
FROM flight_history
JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
WHERE arrival_city IS NOT NULL
GROUP BY ALL
