SELECT country_code, scheduled_rows, coalesce(mapped, 0) AS mapped_rows, coalesce(priced, 0) AS priced_rows, min_price
FROM (SELECT country_code, count(*) AS scheduled_rows FROM {{day_schedule}} GROUP BY ALL)
LEFT JOIN (SELECT country_code, count(*) AS mapped FROM {{route_map}} GROUP BY ALL) USING (country_code)
LEFT JOIN (SELECT country_code, count(*) AS priced, min(price) AS min_price FROM {{priced_departures}} GROUP BY ALL)
  USING (country_code)
