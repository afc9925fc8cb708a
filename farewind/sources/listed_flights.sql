-- Every item of every readable schedule response. A time is valid if it reads the same when written back.
SELECT * EXCLUDE (departs, arrives),
       CASE WHEN strftime(try_cast(departs AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = departs AND departs >= '0001'
            THEN try_cast(departs AS TIMESTAMP) END AS departure_sched_time,
       CASE WHEN strftime(try_cast(arrives AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = arrives AND arrives >= '0001'
            THEN try_cast(arrives AS TIMESTAMP) END AS arrival_sched_time
FROM (
    SELECT response_id, fetched_at, batch_id, origin, page_offset, item_position::INT AS item_position,
           item ->> '$.flight.iata' AS flight_iata,
           item ->> '$.arrival.iata' AS arrival_city,
           item ->> '$.arrival.airport' AS arrival_airport,
           item ->> '$.departure.airport' AS departure_airport,
           item ->> '$.departure.scheduled' AS departure_scheduled,
           left(item ->> '$.departure.scheduled', 19) AS departs,
           left(item ->> '$.arrival.scheduled', 19) AS arrives
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS item_position
        FROM {{schedule_arrays}})
)
