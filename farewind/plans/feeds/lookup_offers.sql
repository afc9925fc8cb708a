SELECT batch_id, origin, destination, departure_date, count(response_id) AS attempts, count(items) > 0 AS answered,
       coalesce(sum(len(items)), 0)::BIGINT AS offers
FROM {{fare_requests}}
LEFT JOIN {{offer_arrays}} USING (batch_id, origin, destination, departure_date)
GROUP BY ALL
