SELECT country, quote_days, exp(b) AS daily_factor, exp(a) AS fitted_rate, exp(a + 7 * b) AS projected_rate
FROM (
    SELECT country, count(*) AS quote_days,
           if(count(*) > 1, regr_slope(y, x), NULL) AS b, if(count(*) > 1, regr_intercept(y, x), NULL) AS a
    FROM (SELECT country, ln(exchange_rate) AS y, exchange_date - max(exchange_date) OVER () AS x
        FROM {{newest_usable_rates}})
    GROUP BY country
)
