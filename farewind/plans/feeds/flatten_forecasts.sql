SELECT * EXCLUDE (batch_id, is_invalid) FROM {{listed_forecasts}}
