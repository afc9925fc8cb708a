SELECT origin, city_code, departure_date, price AS min_price, lag(price) OVER by_date AS previous_price,
       min(price) OVER (by_date RANGE INTERVAL 6 DAY PRECEDING) AS week_low,
       avg(price::DOUBLE) OVER (by_date RANGE INTERVAL 6 DAY PRECEDING) AS week_avg
FROM {{route_day_prices}}
WINDOW by_date AS (PARTITION BY origin, city_code ORDER BY departure_date)
