SELECT departure_date, ['city', 'country', NULL, 'all'][grouping(country_code, city_code) + 1] AS rollup_level,
       country_code, city_code,
       count(DISTINCT (flight_iata, departure_sched_time)) AS flights, count(DISTINCT arrival_city) AS destinations,
       count(DISTINCT left(flight_iata, 2)) AS carriers, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, departure_sched_time::DATE AS departure_date FROM flight_history)
JOIN city_codes ON city_code = arrival_city
LEFT JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
GROUP BY departure_date, ROLLUP (country_code, city_code)
