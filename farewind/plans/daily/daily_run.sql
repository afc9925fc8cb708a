WITH flights AS ({{ingest_flights}}),
fares AS ({{ingest_fares}}),
weather AS ({{ingest_weather}}),
rates AS ({{ingest_fx}}),
schedule AS (
    SELECT flight_iata, departure_sched_time, city_code
    FROM flights
    JOIN city_codes ON city_code = arrival_city
    WHERE departure_sched_time::DATE = DATE '2024-01-17'
)
SELECT 'ingest_flights' AS job, count(*) AS row_count, max(departure_sched_time)::DATE AS newest_day FROM flights
UNION ALL
SELECT 'ingest_fares', count(*), max(departure_sched_time)::DATE FROM fares
UNION ALL
SELECT 'ingest_weather', count(*), max(weather_date) FROM weather
UNION ALL
SELECT 'ingest_fx', count(*), max(exchange_date) FROM rates
UNION ALL
SELECT 'city_coordinates', count(*), NULL FROM {{city_coordinates}}
UNION ALL
SELECT 'latest_fx', count(*), max(exchange_date)
FROM rates
JOIN (SELECT DISTINCT country_code, country_kor FROM city_codes) ON country = country_kor
WHERE exchange_date = (SELECT max(exchange_date) FROM rates)
UNION ALL
SELECT 'city_weather', count(*), max(weather_date)
FROM weather
JOIN city_codes ON country = country_code AND city = weather_city
WHERE weather_date = DATE '2024-01-17' AND length(country_code) <= 2 AND length(city_code) <= 3
  AND length(weather_condition) <= 32
UNION ALL
SELECT 'route_map', count(*), max(departure_sched_time)::DATE FROM schedule JOIN {{city_coordinates}} USING (city_code)
UNION ALL
SELECT 'priced_departures', count(*), max(departure_sched_time)::DATE
FROM schedule
SEMI JOIN (FROM fares WHERE price IS NOT NULL AND cabin IS NOT NULL) USING (flight_iata, departure_sched_time)
