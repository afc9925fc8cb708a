WITH dry AS (
    SELECT origin, departure_date, city_code, price, max_temp
    FROM {{route_day_prices}}
    JOIN {{code_places}} p USING (city_code)
    JOIN {{newest_forecasts}} w ON w.country = p.country AND w.city = p.city AND weather_date = departure_date
    WHERE rain_amount = 0 AND isfinite(max_temp)
)
SELECT *
FROM dry a
WHERE NOT EXISTS (
    FROM dry b
    WHERE b.origin = a.origin AND b.departure_date = a.departure_date
      AND b.price <= a.price AND b.max_temp >= a.max_temp AND (b.price < a.price OR b.max_temp > a.max_temp)
)
