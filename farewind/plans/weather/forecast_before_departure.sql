SELECT flight_iata, departure_sched_time, city_code, w.created_date AS forecast_at, weather_condition, max_temp,
       rain_amount
FROM flight_history
JOIN {{code_places}} p ON city_code = arrival_city
LEFT JOIN weather_history w
  ON w.country = p.country AND w.city = p.city AND weather_date = departure_sched_time::DATE
 AND w.created_date <= departure_sched_time - INTERVAL 72 HOUR
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, departure_sched_time, city_code ORDER BY w.created_date DESC, row_id DESC) = 1
