SELECT country_code, city_code, lat, lon
FROM locations JOIN city_codes ON country = country_code AND city = weather_city
