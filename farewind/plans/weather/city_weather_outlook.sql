WITH days AS (
    SELECT city_code, w.*, count(*) OVER (PARTITION BY city_code, weather_condition) AS days_alike
    FROM (
        FROM weather_history
        WHERE isfinite(max_temp) AND isfinite(min_temp) AND isfinite(rain_amount)
          AND weather_date BETWEEN DATE '2024-01-15' AND DATE '2024-01-22'
        QUALIFY row_number() OVER (PARTITION BY weather_date, country, city ORDER BY created_date DESC, row_id DESC) = 1
    ) w
    JOIN {{code_places}} USING (country, city)
)
SELECT city_code, country AS country_code, count(*) AS forecast_days, count(*) FILTER (rain_amount > 0) AS wet_days,
       max(max_temp) AS high_temp, min(min_temp) AS low_temp, sum(rain_amount) AS total_rain,
       list(weather_condition ORDER BY weather_date) AS conditions,
       first(weather_condition ORDER BY days_alike DESC, weather_condition) FILTER (weather_condition <> '')
           AS main_condition
FROM days
GROUP BY ALL
