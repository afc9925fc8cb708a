SELECT * EXCLUDE (origin) FROM {{schedule_rows}} WHERE today = '2024-01-15'
