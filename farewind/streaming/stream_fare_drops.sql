SELECT flight_iata, departure_sched_time, cabin,
       first(price ORDER BY fetched_at, response_id, price) AS first_price,
       first(price ORDER BY fetched_at DESC, response_id DESC, price) AS latest_price,
       max(fetched_at) AS latest_at
FROM {{listed_offers}}
WHERE reject_reason IS NULL AND cabin IS NOT NULL
GROUP BY ALL
HAVING first_price > 0 AND latest_price * 10 <= first_price * 9
