-- Every day of every readable forecast, once per location at its point.
SELECT *, weather_date IS NULL OR max_temp IS NULL OR min_temp IS NULL
          OR length(country) > 2 OR length(city) > 32 OR length(weather_condition) > 32 AS is_invalid
FROM (
    SELECT response_id, day_position::INT AS day_position, fetched_at, batch_id, country, city,
           DATE '1970-01-01' + floor((item ->> '$.dt')::DOUBLE / 86400)::INT AS weather_date,
           coalesce(item ->> '$.weather[0].main', '') AS weather_condition,
           (item ->> '$.temp.max')::DOUBLE AS max_temp,
           (item ->> '$.temp.min')::DOUBLE AS min_temp,
           coalesce((item ->> '$.rain')::DOUBLE, 0) AS rain_amount
    FROM (
        SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items))) AS day_position
        FROM (SELECT * EXCLUDE (body), json_extract(CASE WHEN json_valid(body) THEN body END, '$.daily[*]') AS items
            FROM forecast_responses)
    )
    JOIN locations USING (lat, lon)
)
