SELECT (row_number() OVER (ORDER BY fetched_at, response_id, item_position))::INT AS row_no,
       origin, flight_iata, departure_scheduled, arrival_city, arrival_airport
FROM {{listed_flights}}
QUALIFY row_no <= 10
