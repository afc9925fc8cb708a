WITH origins AS (
    SELECT city_code AS origin, min(lat) AS departure_lat, min(lon) AS departure_lon
    FROM {{city_coordinates}}
    GROUP BY ALL
    HAVING count(DISTINCT (lat, lon)) = 1
)
SELECT flight_iata, departure_sched_time, city_code, s.country_code, lat AS arrival_lat, lon AS arrival_lon, today,
       departure_lat, departure_lon
FROM {{schedule_rows}} s
JOIN {{city_coordinates}} USING (city_code)
LEFT JOIN origins USING (origin)
