SELECT * EXCLUDE (copies), (sum(copies) OVER flight)::BIGINT AS stored_rows, count(*) OVER flight AS versions
FROM (SELECT *, count(*) AS copies FROM flight_history GROUP BY ALL)
WINDOW flight AS (PARTITION BY flight_iata, departure_sched_time)
QUALIFY row_number() OVER (
    flight ORDER BY arrival_city, arrival_airport, departure_airport, arrival_sched_time, created_date, origin) = 1
