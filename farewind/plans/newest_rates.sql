-- The last polled rate of each date and country.
SELECT *
FROM fx_history
QUALIFY row_number() OVER (PARTITION BY exchange_date, country ORDER BY created_date DESC, row_id DESC) = 1
