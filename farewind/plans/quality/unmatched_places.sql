SELECT source_table, country_code, place, count(*) AS lost_rows
FROM (
    SELECT 'flight_history', NULL::VARCHAR, arrival_city FROM flight_history
    ANTI JOIN city_codes ON city_code = arrival_city
    UNION ALL
    SELECT 'weather_history', country, city FROM weather_history
    ANTI JOIN city_codes ON country = country_code AND city = weather_city
    UNION ALL
    SELECT 'locations', country, city FROM locations
    ANTI JOIN city_codes ON country = country_code AND city = weather_city
    UNION ALL
    SELECT 'fx_history', NULL, country FROM fx_history ANTI JOIN city_codes ON country = country_kor
) lost(source_table, country_code, place)
GROUP BY ALL
