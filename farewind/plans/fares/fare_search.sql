WITH answers AS (
    SELECT response_id, items FROM {{offer_arrays}}
    WHERE items IS NOT NULL AND destination IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, destination, departure_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT origin, destination, departure_date,
       (row_number() OVER (PARTITION BY response_id ORDER BY offer_total, offer_position))::INT AS price_rank,
       response_id, offer_position, flight_iata, departure_sched_time,
       json_array_length(items[offer_position + 1], '$.itineraries[0].segments')::INT - 1 AS stops, cabin, offer_total
FROM {{listed_offers}} JOIN answers USING (response_id)
WHERE flight_iata IS NOT NULL AND departure_sched_time IS NOT NULL AND offer_total IS NOT NULL
QUALIFY price_rank <= 10
