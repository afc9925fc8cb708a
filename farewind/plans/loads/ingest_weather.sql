SELECT weather_date, country, city, weather_condition, max_temp, min_temp, rain_amount, created_date
FROM (
    SELECT * FROM weather_history
    UNION ALL BY NAME
    SELECT *, fetched_at AS created_date FROM {{listed_forecasts}}
    QUALIFY NOT bool_or(is_invalid) OVER (PARTITION BY batch_id)
)
QUALIFY row_number() OVER (
    PARTITION BY weather_date, country, city
    ORDER BY created_date DESC, response_id DESC NULLS LAST, day_position DESC, row_id DESC) = 1
