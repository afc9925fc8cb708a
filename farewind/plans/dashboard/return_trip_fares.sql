SELECT there.origin, there.city_code, there.departure_date, back.departure_date AS return_date,
       there.price AS outbound_price, back.price AS return_price, there.price + back.price AS total_price
FROM {{route_day_prices}} there
JOIN {{route_day_prices}} back
  ON back.origin = there.city_code AND back.city_code = there.origin
 AND back.departure_date - there.departure_date BETWEEN 2 AND 7
QUALIFY row_number() OVER (
    PARTITION BY there.origin, there.city_code, there.departure_date ORDER BY total_price, return_date) = 1
