SELECT *, median(price::DOUBLE) OVER route AS median_price, count(*) OVER route AS group_size,
       CASE WHEN price::DOUBLE > 3 * median_price THEN 'high' WHEN price::DOUBLE * 3 < median_price
            THEN 'low' END AS direction
FROM (
    SELECT DISTINCT origin, arrival_city AS city_code, flight_iata, departure_sched_time, cabin, price
    FROM flight_history
    JOIN fare_history USING (flight_iata, departure_sched_time)
    WHERE arrival_city IS NOT NULL AND cabin IS NOT NULL AND price IS NOT NULL
)
WINDOW route AS (PARTITION BY origin, city_code, cabin)
QUALIFY group_size >= 10 AND direction IS NOT NULL
