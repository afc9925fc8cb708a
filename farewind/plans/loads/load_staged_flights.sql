SELECT * FROM flight_history
UNION ALL
SELECT f[1], times[2], f[3], f[4], f[5], times[6], f[7], f[8] FROM {{staged_lines}}
WHERE kind = 'flights' AND reason IS NULL
