-- Each flight's cheapest complete fare.
SELECT flight_iata, departure_sched_time, price, cabin
FROM fare_history
WHERE price IS NOT NULL AND cabin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_iata, departure_sched_time ORDER BY price, cabin) = 1
