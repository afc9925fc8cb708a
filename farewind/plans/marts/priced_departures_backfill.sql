SELECT s.* EXCLUDE (origin), price, cabin
FROM {{schedule_rows}} s
JOIN {{cheapest_fares}} f ON f.flight_iata = s.flight_iata AND f.departure_sched_time = s.departure_datetime
