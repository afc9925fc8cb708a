SELECT * FROM {{city_weather_backfill}} WHERE date = DATE '2024-01-15'
