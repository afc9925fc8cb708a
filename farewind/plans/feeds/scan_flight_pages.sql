SELECT response_id, item_position, fetched_at, batch_id, origin, page_offset, flight_iata, departure_sched_time,
       arrival_city, arrival_airport, departure_airport, arrival_sched_time
FROM {{run_flights}}
