SELECT kind, load_date, file_id, line_no, f[1] AS flight_iata, times[2] AS departure_sched_time, f[3] AS arrival_city,
       f[4] AS arrival_airport, f[5] AS departure_airport, times[6] AS arrival_sched_time, f[7] AS created_date,
       f[8] AS origin
FROM {{staged_lines}} WHERE kind = 'flights' AND reason IS NULL
UNION ALL BY NAME
SELECT kind, load_date, file_id, line_no, f[1] AS flight_iata, times[2] AS departure_sched_time,
       try_cast(f[3] AS DECIMAL(38, 0)) AS price, f[4] AS cabin, f[5] AS created_date
FROM {{staged_lines}} WHERE kind = 'fares' AND reason IS NULL
