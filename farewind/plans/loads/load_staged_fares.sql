SELECT * FROM fare_history
UNION ALL
SELECT f[1], times[2], try_cast(f[3] AS DECIMAL(38, 0)), f[4], f[5]
FROM {{staged_lines}}
ANTI JOIN fare_history ON flight_iata = f[1] AND departure_sched_time = times[2] AND cabin IS NOT DISTINCT FROM f[4]
WHERE kind = 'fares' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY f[1], times[2], f[4] ORDER BY load_date, file_id, line_no) = 1
