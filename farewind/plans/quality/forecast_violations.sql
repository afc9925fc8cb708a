SELECT batch_id, count(response_id) AS candidate_rows,
       count(response_id) FILTER (weather_date IS NULL) AS no_date,
       count(response_id) FILTER (max_temp IS NULL) AS no_max_temp,
       count(response_id) FILTER (min_temp IS NULL) AS no_min_temp,
       count(*) FILTER (length(country) > 2) AS long_country,
       count(*) FILTER (length(city) > 32) AS long_city,
       count(*) FILTER (length(weather_condition) > 32) AS long_condition,
       count(*) FILTER (is_invalid) = 0 AS passed
FROM (SELECT DISTINCT batch_id FROM forecast_responses)
LEFT JOIN {{listed_forecasts}} USING (batch_id)
GROUP BY ALL
