SELECT o.*, f.departure_sched_time AS nearest_departure,
       (epoch_us(o.departure_sched_time) - epoch_us(f.departure_sched_time)) / 60e6 AS gap_minutes
FROM (
    SELECT flight_iata, departure_sched_time, count(*) AS fare_rows
    FROM fare_history
    ANTI JOIN flight_history USING (flight_iata, departure_sched_time)
    GROUP BY ALL
) o
LEFT JOIN flight_history f
  ON f.flight_iata = o.flight_iata
 AND f.departure_sched_time BETWEEN o.departure_sched_time - INTERVAL 60 MINUTE
     AND o.departure_sched_time + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY o.flight_iata, o.departure_sched_time ORDER BY abs(gap_minutes), nearest_departure) = 1
