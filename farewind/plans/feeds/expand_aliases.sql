SELECT label, country, count(*) AS quotes, max(exchange_date) AS last_quoted
FROM {{aliased_quotes}}
WHERE label IS NOT NULL
GROUP BY ALL
