WITH keys(table_name, copies, versions) AS (
    SELECT 'flight_history', count(*),
           count(DISTINCT (arrival_city, arrival_airport, departure_airport, arrival_sched_time, origin))
    FROM flight_history GROUP BY flight_iata, departure_sched_time
    UNION ALL
    SELECT 'fare_history', count(*), count(DISTINCT row(price))
    FROM fare_history GROUP BY flight_iata, departure_sched_time, cabin
    UNION ALL
    SELECT 'weather_history', count(*), count(DISTINCT (weather_condition, max_temp, min_temp, rain_amount))
    FROM weather_history GROUP BY weather_date, country, city
    UNION ALL
    SELECT 'fx_history', count(*), count(DISTINCT (exchange_rate, currency_unit))
    FROM fx_history GROUP BY exchange_date, country
    UNION ALL
    SELECT 'city_codes', count(*), count(DISTINCT (country_code, country_name, city_name, weather_city, country_kor))
    FROM city_codes GROUP BY city_code
    UNION ALL
    SELECT 'locations', count(*), count(DISTINCT (lat, lon))
    FROM locations GROUP BY country, city
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(max(copies), 0) AS max_rows_per_key
FROM unnest(['flight_history', 'fare_history', 'weather_history', 'fx_history', 'city_codes',
    'locations']) names(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY ALL
