-- Every quote of every readable exchange response.
SELECT response_id, quote_position::INT AS quote_position, fetched_at,
       (fetched_at + INTERVAL 9 HOUR)::DATE AS exchange_date,
       words[1] AS label,
       coalesce(words[2], words[1]) AS currency_unit,
       CASE WHEN regexp_full_match(rate, '-?[0-9]{1,30}(\.[0-9]+)?') THEN try_cast(rate AS DOUBLE) END AS exchange_rate
FROM (
    SELECT *, regexp_extract_all(item ->> '$.cur_nm', '[^\p{Z}\t-\r\x{85}]+') AS words,
           replace(item ->> '$.deal_bas_r', ',', '') AS rate
    FROM (
        SELECT response_id, fetched_at, unnest(items) AS item, unnest(range(len(items))) AS quote_position
        FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS items FROM fx_responses)
    )
)
