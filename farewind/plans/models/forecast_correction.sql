WITH kept AS (
    SELECT *, (weather_date - created_date::DATE)::INT AS lead_days
    FROM weather_history
    WHERE isfinite(max_temp)
    QUALIFY row_number() OVER (
        PARTITION BY weather_date, country, city, lead_days ORDER BY created_date DESC, row_id DESC) = 1
),
fitted AS (
    SELECT f.lead_days, f.max_temp AS x, o.max_temp AS y,
           if(min(x) OVER lead < max(x) OVER lead, regr_intercept(y, x) OVER lead, NULL) AS a,
           if(min(x) OVER lead < max(x) OVER lead, regr_slope(y, x) OVER lead, NULL) AS b
    FROM kept f
    JOIN kept o USING (weather_date, country, city)
    WHERE f.lead_days BETWEEN 1 AND 7 AND o.lead_days = 0
    WINDOW lead AS (PARTITION BY f.lead_days)
)
SELECT lead_days, count(*) AS pairs, min(a) AS intercept, min(b) AS slope,
       sqrt(avg((y - x) ** 2)) AS rms_before, sqrt(avg((y - a - b * x) ** 2)) AS rms_after
FROM fitted
GROUP BY ALL
