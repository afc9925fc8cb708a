SELECT * EXCLUDE (row_id), count(*) OVER forecast AS versions
FROM weather_history
WINDOW forecast AS (PARTITION BY weather_date, country, city)
QUALIFY row_number() OVER (forecast ORDER BY created_date DESC, row_id DESC) = 1
