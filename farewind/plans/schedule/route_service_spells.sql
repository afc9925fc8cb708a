SELECT origin, city_code, min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT (flight_iata, departure_sched_time)) AS flights,
       (min(day) - lag(max(day)) OVER (PARTITION BY origin, city_code ORDER BY min(day)) - 1)::INT AS idle_days_before
FROM (
    SELECT *, arrival_city AS city_code, departure_sched_time::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY origin, arrival_city ORDER BY day))::INT AS spell
    FROM flight_history
    WHERE arrival_city IS NOT NULL
)
GROUP BY origin, city_code, spell
