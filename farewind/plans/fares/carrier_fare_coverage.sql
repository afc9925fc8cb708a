SELECT left(flight_iata, 2) AS carrier, departure_sched_time::DATE AS departure_date,
       count(scheduled) AS scheduled_flights, count(scheduled + offered) AS priced_flights,
       count(*) - count(scheduled) AS unscheduled_flights, priced_flights / nullif(scheduled_flights, 0) AS coverage
FROM (SELECT DISTINCT flight_iata, departure_sched_time, 1 AS scheduled FROM flight_history)
FULL JOIN (SELECT flight_iata, departure_sched_time, 1 AS offered FROM {{cheapest_fares}})
  USING (flight_iata, departure_sched_time)
GROUP BY carrier, departure_date
