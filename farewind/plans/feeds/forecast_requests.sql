SELECT run_date, country, city, l.lat, l.lon, printf('lat=%.5f&lon=%.5f&units=metric', l.lat, l.lon) AS request,
       count(response_id) AS attempts,
       coalesce(bool_or(json_array_length(CASE WHEN json_valid(body) THEN body END, '$.daily') > 0), false) AS answered
FROM (
    SELECT *, unnest((SELECT list(DISTINCT fetched_at::DATE) FROM forecast_responses)) AS run_date
    FROM (SELECT DISTINCT country, city, if(lat = 0, 0, lat) AS lat, if(lon = 0, 0, lon) AS lon FROM locations)
) l
LEFT JOIN forecast_responses r ON r.lat = l.lat AND r.lon = l.lon AND fetched_at::DATE = run_date
GROUP BY run_date, country, city, l.lat, l.lon
