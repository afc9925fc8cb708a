SELECT departure_sched_time::DATE AS departure_date, country_code,
       count(DISTINCT (flight_iata, departure_sched_time)) AS flights,
       min(departure_sched_time) AS first_departure, max(departure_sched_time) AS last_departure
FROM flight_history
LEFT JOIN city_codes ON city_code = arrival_city
GROUP BY ALL
