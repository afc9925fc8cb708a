-- One point per airport code.
SELECT city_code, lat, lon
FROM city_codes
JOIN locations ON country = country_code AND city = weather_city
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY lat, lon) = 1
