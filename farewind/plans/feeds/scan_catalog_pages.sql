SELECT endpoint, page_offset, position::INT AS position, record ->> '$.country_name' AS country_name,
       record ->> '$.airport_name' AS airport_name, record ->> '$.city_iata_code' AS city_iata_code
FROM {{catalog_records}} WHERE endpoint = 'airports'
UNION ALL BY NAME
SELECT endpoint, page_offset, position::INT AS position, record ->> '$.iata_code' AS iata_code,
       record ->> '$.city_name' AS city_name, record ->> '$.country_iso2' AS country_iso2
FROM {{catalog_records}} WHERE endpoint = 'cities'
UNION ALL BY NAME
SELECT endpoint, page_offset, position::INT AS position, record ->> '$.country_iso2' AS country_iso2,
       record ->> '$.country_name' AS country_name, record ->> '$.currency_name' AS currency_name
FROM {{catalog_records}} WHERE endpoint = 'countries'
