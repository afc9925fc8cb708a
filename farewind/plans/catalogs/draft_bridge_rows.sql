WITH directory AS ({{city_directory}}),
missing AS (
    SELECT city_code, count(DISTINCT (flight_iata, departure_sched_time)) AS flights
    FROM (SELECT *, unnest([origin, arrival_city]) AS city_code FROM flight_history)
    ANTI JOIN city_codes USING (city_code)
    WHERE city_code IS NOT NULL
    GROUP BY ALL
),
usual_names AS (
    SELECT country_code, country_kor FROM city_codes WHERE country_kor IS NOT NULL
    GROUP BY country_code, country_kor
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(DISTINCT city_code) DESC, country_kor) = 1
)
SELECT m.city_code, d.city_code IS NOT NULL AS in_catalog, d.country_code, city_name, country_name, currency,
       city AS weather_city, country_kor, flights
FROM missing m
LEFT JOIN directory d ON m.city_code = d.city_code
LEFT JOIN (SELECT DISTINCT country, city FROM locations) ON country = d.country_code AND city = city_name
LEFT JOIN usual_names u ON u.country_code = d.country_code
