-- The last positive, finite rate of each date and country.
SELECT *
FROM fx_history
WHERE exchange_rate > 0 AND isfinite(exchange_rate)
QUALIFY row_number() OVER (PARTITION BY exchange_date, country ORDER BY created_date DESC, row_id DESC) = 1
