-- Every offer of every readable response.
SELECT *, CASE WHEN flight_iata IS NULL THEN 'no_flight'
               WHEN departure_sched_time IS NULL THEN 'bad_time'
               WHEN price IS NULL THEN 'bad_price' END AS reject_reason
FROM (
    SELECT * EXCLUDE (departs, fare, total),
           CASE WHEN strftime(try_cast(departs AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = departs AND departs >= '0001'
                THEN try_cast(departs AS TIMESTAMP) END AS departure_sched_time,
           CASE WHEN regexp_full_match(fare, '-?[0-9]{1,30}(\.[0-9]+)?')
                THEN try_cast(fare AS DECIMAL(38, 0)) END AS price,
           CASE WHEN regexp_full_match(total, '-?[0-9]{1,30}(\.[0-9]+)?')
                THEN try_cast(total AS DECIMAL(38, 0)) END AS offer_total
    FROM (
        SELECT response_id, fetched_at, batch_id, origin, destination, departure_date,
               offer_position::INT AS offer_position,
               (item ->> '$.itineraries[0].segments[0].carrierCode') || (item ->> '$.itineraries[0].segments[0].number')
                   AS flight_iata,
               left(item ->> '$.itineraries[0].segments[0].departure.at', 19) AS departs,
               item ->> '$.travelerPricings[0].price.total' AS fare,
               item ->> '$.price.total' AS total,
               item ->> '$.travelerPricings[0].fareDetailsBySegment[0].cabin' AS cabin
        FROM (SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS offer_position
            FROM {{offer_arrays}})
    )
)
