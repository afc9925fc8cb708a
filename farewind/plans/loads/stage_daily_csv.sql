SELECT 'flights' AS kind, departure_sched_time::DATE AS load_date, nullif(flight_iata, '') AS flight_iata,
       departure_sched_time, nullif(arrival_city, '') AS arrival_city, nullif(arrival_airport, '') AS arrival_airport,
       nullif(departure_airport, '') AS departure_airport, arrival_sched_time,
       nullif(created_date, '') AS created_date, nullif(origin, '') AS origin
FROM flight_history
UNION ALL BY NAME
SELECT 'fares' AS kind, departure_sched_time::DATE AS load_date, nullif(flight_iata, '') AS flight_iata,
       departure_sched_time, nullif(created_date, '') AS created_date, price, nullif(cabin, '') AS cabin
FROM fare_history
