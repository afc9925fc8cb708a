SELECT a.flight_iata, a.departure_sched_time, city_code, arrival_sched_time,
       count(d.origin) AS connections, min(d.departure_sched_time) AS first_connection
FROM (SELECT DISTINCT flight_iata, departure_sched_time, arrival_city AS city_code, arrival_sched_time
    FROM flight_history) a
LEFT JOIN (SELECT DISTINCT origin, flight_iata, departure_sched_time FROM flight_history) d
  ON d.origin = city_code
 AND d.departure_sched_time BETWEEN arrival_sched_time + INTERVAL 60 MINUTE AND arrival_sched_time + INTERVAL 360 MINUTE
WHERE city_code IS NOT NULL AND arrival_sched_time IS NOT NULL
GROUP BY ALL
