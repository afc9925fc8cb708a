WITH fetched AS (
    FROM weather_history
    QUALIFY row_number() OVER (PARTITION BY weather_date, country, city, created_date ORDER BY row_id DESC) = 1
),
periods AS (
    SELECT weather_date, country, city, weather_condition, min(created_date) AS valid_from, count(*) AS versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY weather_date, country, city ORDER BY created_date)
                - row_number() OVER (PARTITION BY weather_date, country, city, weather_condition ORDER BY created_date)
                    AS period
        FROM fetched
    )
    GROUP BY weather_date, country, city, weather_condition, period
)
SELECT weather_date, country, city, valid_from,
       lead(valid_from) OVER (PARTITION BY weather_date, country, city ORDER BY valid_from) AS valid_to,
       weather_condition, versions
FROM periods
