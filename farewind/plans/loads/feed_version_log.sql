SELECT feed, CASE WHEN response_id IS NULL THEN 'stored' ELSE 'landed' END AS source,
       coalesce(response_id, row_id) AS source_id, item_position, country, city,
       coalesce(weather_date, exchange_date) AS business_date, created_date, weather_condition, max_temp, min_temp,
       rain_amount, exchange_rate, currency_unit,
       row_number() OVER (
           PARTITION BY feed, business_date, country, city
           ORDER BY created_date DESC, response_id DESC NULLS LAST, item_position DESC, row_id DESC) = 1 AS is_current
FROM (
    SELECT 'forecast' AS feed, * FROM weather_history
    UNION ALL BY NAME
    SELECT 'rate' AS feed, * FROM fx_history
    UNION ALL BY NAME
    SELECT 'rate' AS feed, *, fetched_at AS created_date, quote_position AS item_position FROM {{country_quotes}}
    UNION ALL BY NAME
    SELECT DISTINCT 'forecast' AS feed, *, fetched_at AS created_date, day_position AS item_position
    FROM {{listed_forecasts}}
    QUALIFY NOT bool_or(is_invalid) OVER (PARTITION BY batch_id)
)
