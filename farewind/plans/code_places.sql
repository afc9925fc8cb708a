-- One weather place per airport code.
SELECT city_code, country_code AS country, weather_city AS city
FROM city_codes
WHERE weather_city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY country_code, weather_city) = 1
