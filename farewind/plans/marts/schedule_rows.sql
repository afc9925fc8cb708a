-- The day schedule of every day, with each flight's origin.
SELECT flight_iata, f.departure_sched_time AS departure_datetime,
       strftime(f.departure_sched_time, '%H:%M:%S') AS departure_sched_time,
       city_code, country_code, country_kor AS arrival_country, city_name AS arrival_city, arrival_airport,
       strftime(f.arrival_sched_time, '%H:%M:%S') AS arrival_sched_time,
       strftime(f.departure_sched_time, '%Y-%m-%d') AS today, origin
FROM flight_history f
JOIN city_codes ON city_code = f.arrival_city
