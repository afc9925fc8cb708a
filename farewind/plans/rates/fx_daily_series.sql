SELECT d.country, calendar_date, exchange_date AS quote_date, exchange_rate, currency_unit,
       (calendar_date - exchange_date)::INT AS age_days
FROM (
    SELECT country,
           unnest(generate_series(min(exchange_date), (SELECT max(exchange_date) FROM fx_history),
               INTERVAL 1 DAY))::DATE AS calendar_date
    FROM fx_history
    GROUP BY country
) d
ASOF JOIN {{newest_rates}} q ON q.country = d.country AND calendar_date >= exchange_date
