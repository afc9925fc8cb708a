SELECT departure_date, count(*) AS flights, count(price) AS priced,
       count(*) FILTER (named) AS named, count(*) FILTER (mapped) AS mapped,
       count(*) FILTER (with_weather) AS with_weather, count(*) FILTER (with_rate) AS with_rate
FROM (
    SELECT *,
           EXISTS (FROM city_codes WHERE city_code = arrival_city) AS named,
           EXISTS (FROM {{city_coordinates}} WHERE city_code = arrival_city) AS mapped,
           EXISTS (FROM city_codes JOIN weather_history ON country = country_code AND city = weather_city
                   WHERE city_code = arrival_city AND weather_date = departure_date) AS with_weather,
           EXISTS (FROM city_codes JOIN {{newest_rates}} ON country = country_kor
                   WHERE city_code = arrival_city AND exchange_date <= departure_date) AS with_rate
    FROM (
        SELECT DISTINCT flight_iata, departure_sched_time, departure_sched_time::DATE AS departure_date, arrival_city
        FROM flight_history
    )
)
LEFT JOIN {{cheapest_fares}} USING (flight_iata, departure_sched_time)
GROUP BY departure_date
