SELECT flight_iata, departure_sched_time, cabin, stored_price, price AS latest_price,
       price - stored_price AS price_change, fetched_at
FROM {{listed_offers}}
JOIN (SELECT flight_iata, departure_sched_time, cabin, min(price) AS stored_price FROM fare_history GROUP BY ALL)
USING (flight_iata, departure_sched_time, cabin)
WHERE reject_reason IS NULL AND stored_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, departure_sched_time, cabin ORDER BY fetched_at DESC, response_id DESC, offer_position)
        = 1
