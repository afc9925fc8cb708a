SELECT exchange_date AS date, country_code, country_kor, exchange_rate, currency_unit
FROM {{newest_rates}}
JOIN (SELECT DISTINCT country_code, country_kor FROM city_codes) ON country = country_kor
WHERE exchange_date = (SELECT max(exchange_date) FROM fx_history)
