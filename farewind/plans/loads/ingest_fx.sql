SELECT exchange_date, country, exchange_rate, currency_unit, created_date
FROM (SELECT * FROM fx_history UNION ALL BY NAME SELECT *, fetched_at AS created_date FROM {{country_quotes}})
QUALIFY row_number() OVER (
    PARTITION BY exchange_date, country
    ORDER BY created_date DESC, response_id DESC NULLS LAST, quote_position DESC, row_id DESC) = 1
