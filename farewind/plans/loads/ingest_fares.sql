SELECT * FROM fare_history
UNION ALL
SELECT * FROM {{pending_fares}}
