SELECT flight_iata, departure_sched_time, arrival_city, arrival_airport, departure_airport, arrival_sched_time,
       strftime(departure_sched_time, '%Y-%m-%d') AS created_date, origin
FROM {{run_flights}}
ANTI JOIN flight_history USING (flight_iata, departure_sched_time)
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, departure_sched_time ORDER BY fetched_at, response_id, item_position) = 1
