SELECT city_code, (row_number() OVER (PARTITION BY city_code ORDER BY distance_km, nearby_code))::INT AS nearby_rank,
       nearby_code, distance_km
FROM (
    SELECT a.city_code, b.city_code AS nearby_code,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_km
    FROM {{code_points}} a
    JOIN {{code_points}} b ON b.lat BETWEEN a.lat - 3 AND a.lat + 3 AND b.city_code <> a.city_code
)
WHERE distance_km <= 300
QUALIFY nearby_rank <= 3
