WITH flights AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM flight_history),
fares AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM fare_history),
weather AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM weather_history),
rates AS (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\0' FROM fx_history)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] + least(null_count, 1) AS distinct_count
FROM (
    SELECT 'flight_history' AS table_name, * FROM (UNPIVOT flights ON COLUMNS(*))
    UNION ALL SELECT 'fare_history', * FROM (UNPIVOT fares ON COLUMNS(*))
    UNION ALL SELECT 'weather_history', * FROM (UNPIVOT weather ON COLUMNS(*))
    UNION ALL SELECT 'fx_history', * FROM (UNPIVOT rates ON COLUMNS(*))
)
