SELECT o.flight_iata, o.departure_sched_time, o.price, o.cabin, departure_date::VARCHAR AS created_date
FROM {{listed_offers}} o
SEMI JOIN {{fare_requests}} USING (batch_id, origin, destination, departure_date)
ANTI JOIN fare_history s
  ON s.flight_iata = o.flight_iata AND s.departure_sched_time = o.departure_sched_time
 AND s.cabin IS NOT DISTINCT FROM o.cabin
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY o.flight_iata, o.departure_sched_time, o.cabin ORDER BY fetched_at, response_id, offer_position) = 1
