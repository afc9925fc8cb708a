SELECT *, close_rate / lag(close_rate) OVER by_date AS change_ratio,
       avg(close_rate) OVER (by_date ROWS 4 PRECEDING) AS avg_close_5
FROM (
    SELECT country, exchange_date, count(*) AS polls, first(exchange_rate ORDER BY created_date, row_id) AS open_rate,
           max(exchange_rate) AS high_rate, min(exchange_rate) AS low_rate,
           last(exchange_rate ORDER BY created_date, row_id) AS close_rate
    FROM fx_history
    WHERE exchange_rate > 0 AND isfinite(exchange_rate)
    GROUP BY ALL
)
WINDOW by_date AS (PARTITION BY country ORDER BY exchange_date)
