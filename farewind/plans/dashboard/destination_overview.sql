SELECT DISTINCT flight_iata, departure_sched_time AS departure_datetime, origin, city_code, country_code, city_name,
       country_kor, price, cabin, weather_condition, max_temp, min_temp, rain_amount, exchange_rate, currency_unit
FROM flight_history
JOIN city_codes ON city_code = arrival_city
JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
LEFT JOIN {{newest_forecasts}} w ON w.country = country_code AND w.city = weather_city
  AND weather_date = DATE '2024-01-15'
LEFT JOIN (FROM {{newest_rates}} WHERE exchange_date = (SELECT max(exchange_date) FROM fx_history)) r
  ON r.country = country_kor
WHERE departure_sched_time::DATE = DATE '2024-01-15'
