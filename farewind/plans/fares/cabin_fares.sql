SELECT flight_iata, departure_sched_time,
       min(price) FILTER (cabin = 'ECONOMY') AS economy_price,
       min(price) FILTER (cabin = 'PREMIUM_ECONOMY') AS premium_economy_price,
       min(price) FILTER (cabin = 'BUSINESS') AS business_price,
       min(price) FILTER (cabin = 'FIRST') AS first_price,
       count(DISTINCT cabin) AS cabins,
       business_price::DOUBLE / nullif(economy_price, 0)::DOUBLE AS business_ratio
FROM fare_history
WHERE price IS NOT NULL AND cabin IS NOT NULL
GROUP BY flight_iata, departure_sched_time
