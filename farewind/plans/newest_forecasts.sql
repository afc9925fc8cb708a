-- The last fetched forecast of each date and place.
SELECT *
FROM weather_history
QUALIFY row_number() OVER (PARTITION BY weather_date, country, city ORDER BY created_date DESC, row_id DESC) = 1
