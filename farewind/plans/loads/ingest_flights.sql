SELECT * FROM flight_history
UNION ALL
SELECT * FROM {{pending_flights}}
