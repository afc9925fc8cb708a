SELECT origin, arrival_city AS city_code, departure_sched_time, arrival_sched_time,
       list(DISTINCT flight_iata ORDER BY flight_iata) AS flight_numbers,
       first(flight_iata ORDER BY price, flight_iata) FILTER (price IS NOT NULL) AS cheapest_flight,
       min(price) AS min_price
FROM flight_history
LEFT JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
WHERE arrival_city IS NOT NULL AND arrival_sched_time IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT flight_iata) > 1
