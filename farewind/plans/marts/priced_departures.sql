SELECT * FROM {{priced_departures_backfill}} WHERE today = '2024-01-15'
