SELECT origin, departure_sched_time::DATE AS departure_date, count(*) AS day_flights,
       first(departure_sched_time ORDER BY held DESC, departure_sched_time) AS window_start, max(held) AS peak_flights
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY origin ORDER BY epoch_us(departure_sched_time) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING)
            AS held
    FROM (SELECT DISTINCT origin, flight_iata, departure_sched_time FROM flight_history)
)
GROUP BY ALL
