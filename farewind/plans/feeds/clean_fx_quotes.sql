SELECT * EXCLUDE (fetched_at), label IS NOT NULL AND exchange_rate IS NOT NULL AS is_valid FROM {{listed_quotes}}
