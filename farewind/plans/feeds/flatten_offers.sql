SELECT response_id, offer_position, origin, destination, flight_iata, departure_sched_time, price, offer_total, cabin,
       reject_reason
FROM {{listed_offers}}
