SELECT origin, arrival_city AS city_code, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM flight_history
WHERE arrival_city IS NOT NULL
GROUP BY origin, arrival_city
QUALIFY approx_rows * 500 >= total_rows
