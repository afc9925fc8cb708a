WITH kept AS (
    SELECT *, (weather_date - created_date::DATE)::INT AS lead_days
    FROM weather_history
    WHERE isfinite(max_temp) AND isfinite(rain_amount)
    QUALIFY row_number() OVER (
        PARTITION BY weather_date, country, city, lead_days ORDER BY created_date DESC, row_id DESC) = 1
)
SELECT country, f.lead_days, count(*) AS pairs, avg(f.max_temp - o.max_temp) AS mean_error,
       avg(abs(f.max_temp - o.max_temp)) AS mean_abs_error, sqrt(avg((f.max_temp - o.max_temp) ** 2)) AS rms_error,
       avg(((f.rain_amount > 0) = (o.rain_amount > 0))::INT) AS rain_agreement
FROM kept f
JOIN kept o USING (weather_date, country, city)
WHERE f.lead_days BETWEEN 1 AND 7 AND o.lead_days = 0
GROUP BY ALL
