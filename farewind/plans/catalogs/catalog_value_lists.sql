SELECT field_name, if(field_name = 'country_name', regexp_replace(raw, '[\r\n]', '', 'g'), raw) AS field_value,
       count(*) AS records
FROM (
    SELECT field_name, record ->> ('$.' || field_name) AS raw
    FROM (
        SELECT record, unnest(['country_name', 'airport_name', 'city_iata_code']) AS field_name
        FROM {{catalog_records}}
        WHERE endpoint = 'airports'
    )
)
WHERE raw IS NOT NULL OR field_name <> 'country_name'
GROUP BY ALL
