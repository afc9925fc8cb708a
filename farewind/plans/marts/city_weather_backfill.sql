SELECT weather_date AS date, country_code, city_code, weather_condition, max_temp, min_temp, rain_amount
FROM {{newest_forecasts}}
JOIN city_codes ON country = country_code AND city = weather_city
WHERE length(country_code) <= 2 AND length(city_code) <= 3 AND length(weather_condition) <= 32
