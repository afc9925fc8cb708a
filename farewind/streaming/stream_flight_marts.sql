-- The loaded tables take the place of the stored ones in the statements of the two marts.
WITH loaded_flights AS MATERIALIZED (FROM flight_history UNION ALL FROM {{stream_flights}}),
loaded_fares AS MATERIALIZED (FROM fare_history UNION ALL FROM {{stream_fares}})
FROM (
    WITH flight_history AS (FROM loaded_flights),
    fare_history AS (FROM loaded_fares)
    SELECT mart, flight_iata, departure_sched_time, city_code, country_code, today, departure_datetime, arrival_country,
           arrival_city, arrival_airport, arrival_sched_time, price, cabin, arrival_lat, arrival_lon, departure_lat,
           departure_lon
    FROM (
        SELECT 'route_map' AS mart, * FROM {{mapped_flights}}
        UNION ALL BY NAME
        SELECT 'priced_departures' AS mart, * FROM {{priced_departures_backfill}}
    )
    WHERE today = '2024-01-17'
)
