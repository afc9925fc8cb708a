SELECT origin, b.city_code, a.lat AS departure_lat, a.lon AS departure_lon, b.lat AS arrival_lat, b.lon AS arrival_lon,
       2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km,
       count(DISTINCT (flight_iata, departure_sched_time)) AS flights,
       count(DISTINCT departure_sched_time::DATE) AS service_days
FROM flight_history
JOIN {{code_points}} a ON a.city_code = origin
JOIN {{code_points}} b ON b.city_code = arrival_city
GROUP BY ALL
