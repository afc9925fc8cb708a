SELECT origin, departure_date,
       (row_number() OVER (PARTITION BY origin, departure_date ORDER BY price, city_code))::INT AS price_rank,
       city_code, flight_iata, departure_sched_time, price, cabin
FROM (
    SELECT origin, departure_sched_time::DATE AS departure_date, arrival_city AS city_code, flight_iata,
           departure_sched_time, price, cabin
    FROM flight_history
    JOIN fare_history USING (flight_iata, departure_sched_time)
    WHERE arrival_city IS NOT NULL AND price IS NOT NULL AND cabin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, departure_date, city_code ORDER BY price, departure_sched_time, flight_iata, cabin) = 1
)
QUALIFY price_rank <= 5
