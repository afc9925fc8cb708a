SELECT * FROM {{mapped_flights}} WHERE today = '2024-01-15'
