WITH days AS (
    SELECT departure_sched_time::DATE AS departure_date, arrival_city AS city_code, count(*) AS flights,
           count(price) AS priced_flights, min(price) AS min_price, avg(price::DOUBLE) AS avg_price
    FROM (SELECT DISTINCT flight_iata, departure_sched_time, arrival_city FROM flight_history)
    LEFT JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
    GROUP BY ALL
),
codes AS (FROM city_codes
    QUALIFY row_number() OVER (PARTITION BY city_code ORDER BY country_code, weather_city, country_kor) = 1)
SELECT departure_date, city_code, country_code, flights, priced_flights, min_price, avg_price, max_temp, rain_amount,
       exchange_rate
FROM days
JOIN codes USING (city_code)
LEFT JOIN {{newest_forecasts}} w ON w.country = country_code AND w.city = weather_city AND weather_date = departure_date
ASOF LEFT JOIN {{newest_rates}} r ON r.country = country_kor AND departure_date >= exchange_date
