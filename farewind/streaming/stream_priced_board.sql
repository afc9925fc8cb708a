SELECT DISTINCT flight_iata, departure_sched_time, origin, city_code, country_code, price, cabin
FROM flight_history
JOIN city_codes ON city_code = arrival_city
JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
