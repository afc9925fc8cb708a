WITH runs AS (SELECT batch_id, origin, min(fetched_at)::DATE AS load_date FROM schedule_pages GROUP BY ALL),
offers AS (
    SELECT * REPLACE (nullif(cabin, '') AS cabin)
    FROM {{listed_offers}}
    SEMI JOIN {{fare_requests}} USING (batch_id, origin, destination, departure_date)
    JOIN runs USING (batch_id, origin)
    WHERE reject_reason IS NULL AND flight_iata <> ''
)
SELECT 'flights' AS kind, load_date, flight_iata, departure_sched_time, nullif(arrival_city, '') AS arrival_city,
       nullif(arrival_airport, '') AS arrival_airport, nullif(departure_airport, '') AS departure_airport,
       arrival_sched_time, strftime(departure_sched_time, '%Y-%m-%d') AS created_date, nullif(origin, '') AS origin
FROM {{run_flights}} JOIN runs USING (batch_id, origin)
WHERE flight_iata <> ''
UNION ALL BY NAME
SELECT 'fares' AS kind, load_date, flight_iata, departure_sched_time, departure_date::VARCHAR AS created_date, price, cabin
FROM offers o
ANTI JOIN fare_history h ON o.flight_iata = h.flight_iata AND o.departure_sched_time = h.departure_sched_time
    AND o.cabin IS NOT DISTINCT FROM h.cabin
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, departure_sched_time, cabin ORDER BY load_date, fetched_at, response_id, offer_position) = 1
