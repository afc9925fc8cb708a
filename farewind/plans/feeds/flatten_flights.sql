SELECT response_id, item_position, batch_id, origin, flight_iata, departure_sched_time,
       arrival_city, arrival_airport, departure_airport, arrival_sched_time
FROM {{listed_flights}}
