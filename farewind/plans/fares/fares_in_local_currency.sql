SELECT f.*, exchange_date AS rate_date, exchange_rate, currency_unit, price::DOUBLE / exchange_rate AS local_price
FROM (
    SELECT DISTINCT flight_iata, departure_sched_time, country_kor, price
    FROM flight_history
    JOIN city_codes ON city_code = arrival_city
    JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
    WHERE country_kor IS NOT NULL
) f
ASOF LEFT JOIN {{newest_usable_rates}} r ON country = country_kor AND departure_sched_time::DATE >= exchange_date
