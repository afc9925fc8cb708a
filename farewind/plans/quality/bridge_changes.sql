WITH stored AS (SELECT DISTINCT coalesce(COLUMNS(*), '') AS '\0' FROM city_codes),
uploaded AS (SELECT DISTINCT coalesce(COLUMNS(*), '') AS '\0' FROM {{load_city_codes}}),
differing AS (SELECT DISTINCT city_code
    FROM ((FROM stored EXCEPT FROM uploaded) UNION ALL (FROM uploaded EXCEPT FROM stored)))
SELECT city_code,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       old_rows, new_rows, flights
FROM (
    SELECT city_code,
           (SELECT count(*) FROM stored WHERE city_code = d.city_code) AS old_rows,
           (SELECT count(*) FROM uploaded WHERE city_code = d.city_code) AS new_rows,
           (SELECT count(DISTINCT (flight_iata, departure_sched_time)) FROM flight_history
               WHERE arrival_city = d.city_code) AS flights
    FROM differing d
)
