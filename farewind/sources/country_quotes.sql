-- The quotes of wholly valid responses, per country.
SELECT *
FROM {{aliased_quotes}}
QUALIFY bool_and(label IS NOT NULL AND exchange_rate IS NOT NULL) OVER (PARTITION BY response_id)
