SELECT exchange_date AS date, country_code, country_kor, exchange_rate, currency_unit
FROM (SELECT * FROM {{ingest_fx}} QUALIFY exchange_date = max(exchange_date) OVER ())
JOIN (SELECT DISTINCT country_code, country_kor FROM city_codes) ON country = country_kor
